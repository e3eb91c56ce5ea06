"""Approximate aggregates checked against exact answers and their error bounds."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import approx
from shelfwise.plans import approx_jobs as jobs

WHICH = ["small_dir", "odd_dir", "large_dir"]


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", WHICH)
def test_distinct_reviewers(spark, request, which):
    d = request.getfixturevalue(which)
    groups = defaultdict(set)
    for p in _table(d, "catalog_product"):
        groups[p["id"]].add(p["product_group"])
    exact = defaultdict(set)
    for r in _table(d, "product_review"):
        for g in groups.get(r["product_id"], ()):
            exact[g].add(r["customer_id"])
    got = {r.product_group: r.approx_reviewers
           for r in jobs.approx_distinct_reviewers_by_group(spark, d).collect()}
    assert set(got) == set(exact)
    for g, ids in exact.items():
        n = len(ids)
        assert abs(got[g] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("which", WHICH)
def test_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    values = defaultdict(list)
    for p in _table(d, "catalog_product"):
        if p["salesrank"] is not None:
            values[p["product_group"]].append(p["salesrank"])
    got = {r.product_group: r for r in jobs.approx_salesrank_quantiles_by_group(spark, d).collect()}
    assert set(got) == set(values)
    for g, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[g][col]
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", WHICH)
def test_top_reviewers(spark, request, which):
    d = request.getfixturevalue(which)
    rows = _table(d, "product_review")
    n, k = len(rows), 100
    exact = Counter(r["customer_id"] for r in rows)
    got = {r.customer_id: r.est_count for r in jobs.approx_top_reviewers(spark, d, k).collect()}
    assert len(got) <= k
    for cid, c in exact.items():
        if c > n / k:
            assert cid in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= n / (10 * k)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_by_reviewers_finds_pairs_at_the_threshold(spark, threshold):
    # Made-up products in pairs: 120 reviewers between them, just enough in common.
    rows, union = [], 120
    common = math.ceil(threshold * union)
    for pair in range(60):
        own = (union - common) // 2
        for n in range(union):
            if n < common + own:
                rows.append((2 * pair, f"{pair}-{n}"))
            if n < common or n >= common + own:
                rows.append((2 * pair + 1, f"{pair}-{n}"))
    review = spark.createDataFrame(rows, "product_id long, customer_id string")
    got = approx.approx_similar_by_reviewers(review, threshold).collect()
    assert all(r.other_id == r.product_id + 1 and r.product_id % 2 == 0 for r in got)
    assert len(got) >= 54 and all(abs(r.est_jaccard - common / union) < 1e-9 for r in got)


def test_busy_reviewers_do_not_make_every_product_a_candidate(spark):
    # Made-up products: three customers review all 600 of them, four more only one each;
    # the last two products share those four as well.
    rows = [(p, f"all-{n}") for p in range(600) for n in range(3)]
    rows += [(p, f"{min(p, 598)}-{n}") for p in range(600) for n in range(4)]
    review = spark.createDataFrame(rows, "product_id long, customer_id string")
    assert [tuple(r) for r in approx.approx_similar_by_reviewers(review).collect()] == [(598, 599, 1.0)]
    sets = review.withColumn("n", F.lit(7))
    assert [(r.a, r.b) for r in approx.candidate_pairs(sets, 0.5).collect()] == [(598, 599)]
