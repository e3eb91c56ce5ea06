"""Vector searches against brute force, with odd vectors among the rows."""

import numpy as np
import pytest

from shelfwise.llm import exact_search, graph_search

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def table(spark):
    pick = np.random.default_rng(11)
    vectors = pick.normal(size=(1500, 24)).astype(np.float32)
    vectors[40:70] = vectors[40]
    rows = [(i, v.tolist(), 0, 0.5) for i, v in enumerate(vectors)]
    rows += [(100, vectors[7].tolist(), 0, 0.5), (2000, None, 0, 0.5), (2100, [], 0, 0.5),
             (2200, [float("nan")] * 24, 0, 0.5), (2300, [None] * 24, 0, 0.5),
             (2400, [1.0] * 23, 0, 0.5), (2500, [0.0] * 24, 0, 0.5)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def usable(rows, zero):
    rows = [(i, np.array(v, float)) for i, v, *_ in rows
            if v and len(v) == 24 and None not in v and np.isfinite(v).all()]
    return [(i, v) for i, v in rows if zero or v.any()]


def test_exact_search_matches_all_products(table):
    rows, df = table
    own = usable(rows, zero=True)
    ids, whole = np.array([i for i, _ in own]), np.floor(1024 * np.array([v for _, v in own]))
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:10]
        want += [(int(ids[q]), n, int(ids[k]), int(scores[k])) for n, k in enumerate(best, 1)]
    got = [tuple(r) for r in exact_search.top_inner_products(df).collect()]
    assert sorted(got) == sorted(want)


def test_graph_search_finds_the_nearest(table):
    rows, df = table
    own = usable(rows, zero=False)
    ids, vectors = np.array([i for i, _ in own]), np.array([v for _, v in own])
    got = graph_search.nearest_neighbours(df).collect()
    found = {(r.query_id, round(r.score, 9), r.vec_id) for r in got}
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((ids, far)) if k != q][:10]
        want |= {(int(ids[q]), round(float(far[k]), 9), int(ids[k])) for k in best}
    assert len(found & want) >= 0.95 * len(want)
    assert {r.rank for r in got} == set(range(1, 11))


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], 0, 0.1), (1, [2.0, 1.0], 0, 0.1)], SCHEMA)
    assert [tuple(r) for r in exact_search.top_inner_products(two).collect()] == [
        (0, 1, 1, 4 * 1024 ** 2)]
    assert [r.vec_id for r in graph_search.nearest_neighbours(two).collect()] == [1]
    none = two.limit(0)
    assert exact_search.top_inner_products(none).isEmpty()
    assert graph_search.nearest_neighbours(none).isEmpty()
