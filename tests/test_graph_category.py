"""Graph and category-tree jobs compared with plain Python versions."""

import os
from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.operators import category as C
from shelfwise.operators import graph as G
from shelfwise.plans import graph_category as jobs
from tests.conftest import assert_same_rows, canon, duck


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _graph(d):
    products = _table(d, "catalog_product")
    verts = {p["id"] for p in products if p["id"] is not None}
    by_code = defaultdict(set)
    for p in products:
        if p["id"] is not None and p["asin"] is not None:
            by_code[p["asin"]].add(p["id"])
    edges = set()
    for s in _table(d, "similar_link"):
        if s["product_id"] in verts:
            for t in by_code.get(s["similar_asin"], ()):
                edges.add((s["product_id"], t))
    return verts, edges


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components(spark, request, which):
    d = request.getfixturevalue(which)
    verts, edges = _graph(d)
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in verts:
        members[find(v)].append(v)
    expected = [(v, min(m), len(m)) for m in members.values() for v in m]
    assert canon(tuple(r) for r in jobs.similar_components(spark, d).collect()) == canon(expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pagerank_fixed_point(spark, request, which):
    d = request.getfixturevalue(which)
    verts, edges = _graph(d)
    ids = sorted(verts)
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = defaultdict(list)
    for a, b in edges:
        if a != b:
            out[a].append(b)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        y = np.zeros(n)
        dangling = sum(x[index[v]] for v in ids if not out[v])
        for a, targets in out.items():
            for b in targets:
                y[index[b]] += x[index[a]] / len(targets)
        y = 0.15 / n + 0.85 * (y + dangling / n)
        if np.max(np.abs(y - x) / y) < 1e-13:
            x = y
            break
        x = y
    got = {r.id: r.score for r in jobs.similar_pagerank(spark, d).collect()}
    assert set(got) == verts
    assert max(abs(got[v] - x[index[v]]) / x[index[v]] for v in ids) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hops_and_reciprocal(spark, request, which):
    d = request.getfixturevalue(which)
    verts, edges = _graph(d)
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    hops = {}
    if 2 in verts:
        hops[2] = 0
        queue = deque([2])
        while queue:
            u = queue.popleft()
            for v in out[u]:
                if v not in hops:
                    hops[v] = hops[u] + 1
                    queue.append(v)
    assert canon(tuple(r) for r in jobs.similar_hops_from_product(spark, d).collect()) == \
        canon(hops.items())
    cols, rows = duck(d, G.RECIPROCAL_PAIRS_SQL)
    assert_same_rows(jobs.similar_reciprocal_pairs(spark, d), rows)
    pairs = {(a, b) for a, b in edges if a < b and (b, a) in edges}
    assert canon(rows) == canon(pairs)


def _lineage(d):
    rows = _table(d, "category_node")
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        key = (r["name"] is None, r["name"] or "", r["parent_id"] is None, r["parent_id"] or 0)
        if r["id"] not in best or key < best[r["id"]][0]:
            best[r["id"]] = (key, r["name"], r["parent_id"])
    out = {}
    for node in best:
        chain, names, cur, status = [node], [best[node][1] or ""], node, None
        while status is None:
            parent = best[cur][2]
            if parent is None:
                status = "ok"
            elif parent not in best:
                status = "dangling"
            elif parent in chain:
                status = "loop"
            else:
                chain.append(parent)
                names.append(best[parent][1] or "")
                cur = parent
        out[node] = (chain, names, status)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_category_lineage(spark, request, which):
    d = request.getfixturevalue(which)
    expected = []
    for node, (chain, names, status) in _lineage(d).items():
        ok = status == "ok"
        expected.append((node, chain[-1] if ok else None, len(chain) - 1 if ok else None,
                         "|".join(reversed(names)) if ok else None, status))
    got = [tuple(r) for r in jobs.category_lineage(spark, d).collect()]
    assert canon(got) == canon(expected)
    assert {"ok", "dangling", "loop"} <= {r[4] for r in got} or which == "small_dir"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_category_rollup(spark, request, which):
    d = request.getfixturevalue(which)
    lin = _lineage(d)
    links = {(r["product_id"], r["category_id"]) for r in _table(d, "product_category")}
    members = defaultdict(set)
    for pid, cid in links:
        if cid in lin:
            chain, _, status = lin[cid]
            for a in (chain if status == "ok" else [cid]):
                members[a].add(pid)
    reviews = defaultdict(list)
    for r in _table(d, "product_review"):
        reviews[r["product_id"]].append(r["rating"])
    expected = []
    for node in lin:
        ps = members.get(node, set())
        rs = [x for p in ps for x in reviews.get(p, [])]
        rated = [x for x in rs if x is not None]
        expected.append((node, len(ps), len(rs), sum(rated) / len(rated) if rated else None))
    got = [tuple(r) for r in jobs.category_review_rollup(spark, d).collect()]
    assert canon(got) == canon(expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_sellers_by_category(spark, request, which):
    d = request.getfixturevalue(which)
    cols, rows = duck(d, C.TOP_SELLERS_BY_CATEGORY_SQL)
    df = jobs.top_sellers_by_category(spark, d)
    assert df.columns == cols
    assert_same_rows(df, rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_similar_group_mix_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    cols, rows = duck(d, G.SIMILAR_GROUP_MIX_SQL)
    df = jobs.similar_group_mix(spark, d)
    assert df.columns == cols
    assert_same_rows(df, rows)


def test_similar_group_mix_kinds(spark):
    # Invented catalog: product 1 (group A) lists a code in group A, a code
    # only in group B, a missing code, and the group-A code twice more.
    product = spark.createDataFrame(
        [(1, "c1", "A"), (2, "c2", "A"), (3, "c3", "B"), (4, "c4", None), (4, "c4", None)],
        "id long, asin string, product_group string")
    similar = spark.createDataFrame(
        [(1, "c2"), (1, "c3"), (1, "zz"), (1, "c2"), (1, "c2"), (4, "c4"), (9, "c1")],
        "product_id long, similar_asin string")
    out = {(r.product_group, r.link_kind): (r.links, round(r.share, 6))
           for r in G.similar_group_mix(product, similar).collect()}
    assert out == {("A", "same_group"): (3, 0.6), ("A", "other_group"): (1, 0.2),
                   ("A", "no_product"): (1, 0.2), (None, "same_group"): (1, 1.0)}


def test_pagerank_rounds_read_links_and_scores_in_place(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    with G._partitions_kept(spark):
        scores = G._checkpoint(spark.range(100).repartition("id").groupBy("id").count())
        scores.join(scores.groupBy("id").count().hint("merge"), "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
