"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  A shard's graph has levels: every
vector is on the lowest, one in LEVEL_RATIO of each level also on the next.  On a
level a vector links to near but mutually distant ones and is linked back.  A graph is
stored as flat neighbour arrays.  Searches descend from the highest level and widen on
the lowest; the results of all shards are merged and carry exact distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.vectors import (embeddings, matrix, query_blocks, ranked, search_blocks,
                                   usable_vectors)

SHARD_ROWS = 4096
LINKS = 24
CONSIDERED = 64
LEVEL_RATIO = 16
WIDTH = 200


def near_and_spread(vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Up to LINKS outgoing links for each of ``nodes``, -1 where there are fewer.

    Candidates come nearest first; one is taken if it is nearer to the node than to
    every link taken before, which keeps links to other regions.
    """
    points = vectors[nodes]
    squares = (points ** 2).sum(axis=1)
    chosen = np.full((len(nodes), LINKS), -1)
    width = min(CONSIDERED, len(nodes) - 1)
    if width < 1:
        return chosen
    for start in range(0, len(nodes), 256):
        mine = np.arange(start, min(start + 256, len(nodes)))
        far = squares - 2 * points[mine] @ points.T
        far[np.arange(len(mine)), mine] = np.inf
        near = np.argpartition(far, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(axis=1), 1)
        to_node = np.take_along_axis(far, near, 1) + squares[mine, None]
        among = points[near]
        between = (squares[near][:, :, None] + squares[near][:, None, :]
                   - 2 * among @ among.transpose(0, 2, 1))
        taken, count = np.zeros(near.shape, bool), np.zeros(len(mine), int)
        for c in range(width):
            closest = np.where(taken, between[:, c], np.inf).min(axis=1)
            take = np.flatnonzero((to_node[:, c] <= closest) & (count < LINKS))
            chosen[mine[take], count[take]] = nodes[near[take, c]]
            taken[take, c] = True
            count[take] += 1
    return chosen


def with_links_back(links: np.ndarray, nodes: np.ndarray, total: int) -> np.ndarray:
    """Flat neighbour array of a level: 2 * LINKS places for each of ``total`` vectors."""
    both = np.full((total, 2 * LINKS), -1)
    both[nodes, :LINKS] = links
    count = np.full(total, LINKS)
    for source, target in zip(np.repeat(nodes, LINKS).tolist(), links.ravel().tolist()):
        if target >= 0 and count[target] < 2 * LINKS:
            both[target, count[target]] = source
            count[target] += 1
    return both


def build_levels(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays from the lowest level up; order in the shard is random."""
    levels, step = [], 1
    while step == 1 or len(vectors) // step >= 2:
        nodes = np.arange(0, len(vectors), step)
        levels.append(with_links_back(near_and_spread(vectors, nodes), nodes, len(vectors)))
        step *= LEVEL_RATIO
    return levels


def widen(queries, vectors, squares, links, pool, width):
    """Best ``width`` vectors per query reached over ``links`` from ``pool``.

    All queries take a step together: each opens its nearest unopened vector.
    """
    every = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[every, pool] = True
    far = squares[pool] - 2 * np.einsum("qd,qnd->qn", queries, vectors[pool])
    opened = np.zeros(pool.shape, bool)
    while True:
        waiting = np.where(opened, np.inf, far)
        nearest = waiting.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[every[:, 0], nearest]))
        if not len(active):
            return pool
        opened[active, nearest[active]] = True
        new = np.full((len(queries), links.shape[1]), -1)
        new[active] = links[pool[active, nearest[active]]]
        fresh = ~seen[every, new]
        seen[every, new] = True
        distance = np.full(new.shape, np.inf)
        q, n = np.nonzero(fresh)
        points = new[q, n]
        distance[q, n] = squares[points] - 2 * np.einsum("nd,nd->n", queries[q], vectors[points])
        pool, far = np.hstack([pool, new]), np.hstack([far, distance])
        opened = np.hstack([opened, ~fresh])
        best = np.argpartition(far, min(width, far.shape[1]) - 1, axis=1)[:, :width]
        pool, far, opened = (np.take_along_axis(x, best, 1) for x in (pool, far, opened))


def search_shard(k: int, pair: dict):
    """The ``k`` nearest vectors found in a shard for every query of a block."""
    rows, ids = np.frombuffer(pair["rows"], np.int64), np.frombuffer(pair["ids"], np.int64)
    first = np.frombuffer(pair["first_rows"], np.int64)
    vectors = np.frombuffer(pair["vectors"]).reshape(len(first) - 1, -1)
    queries = np.frombuffer(pair["queries"]).reshape(-1, vectors.shape[1])
    levels = np.frombuffer(pair["links"], np.int32).reshape(-1, len(vectors), 2 * LINKS)
    squares = (vectors ** 2).sum(axis=1)
    pool = np.zeros((len(queries), 1), np.int64)
    for links in levels[:0:-1]:
        pool = widen(queries, vectors, squares, links, pool, LINKS)
        # A level may have fewer vectors than places; those repeat the entry point.
        pool = np.where(pool < 0, 0, pool)
    pool = np.sort(pool, axis=1)
    pool = widen(queries, vectors, squares, levels[0], pool, WIDTH)
    own = np.frombuffer(pair["query_rows"], np.int64)
    found = [], [], [], []
    for nth, query in enumerate(queries):
        at = np.unique(pool[nth][pool[nth] >= 0])
        distance = np.repeat(np.sqrt(((vectors[at] - query) ** 2).sum(axis=1)),
                             first[at + 1] - first[at])
        at = np.concatenate([np.arange(first[v], first[v + 1]) for v in at])
        other = rows[at] != own[nth]
        at, distance = at[other], distance[other]
        order = np.lexsort((ids[at], distance))[:k]
        for column, values in zip(found, (np.full(len(order), nth), rows[at][order],
                                          ids[at][order], distance[order])):
            column.append(values)
    return tuple(np.concatenate(c) for c in found)


def shard_graphs(rows: DataFrame, k: int) -> DataFrame:
    """Stored index: one row per shard with vectors and flat neighbour arrays.

    Equal vectors are one point of a graph that lists its rows.  Only the first
    k + 1 of them by id can be among ``k`` neighbours of anything, so a vector that a
    large part of the table repeats doesn't fill its shard.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id", "row")
    rows = stored(rows.withColumn("_nth", F.row_number().over(copies))
                  .where(F.col("_nth") <= k + 1).select("row", "vec_id", "embedding"),
                  "graph-rows")
    shards = -(-rows.count() // SHARD_ROWS) or 1

    def build(key, table):
        table = table.combine_chunks()
        vectors, point = np.unique(matrix(table["embedding"].combine_chunks()), axis=0,
                                   return_inverse=True)
        # Levels take every so many vectors, so these must not be in any order.
        mixed = np.random.default_rng(len(vectors)).permutation(len(vectors))
        point = np.argsort(mixed)[point.ravel()]
        vectors, order = vectors[mixed], np.argsort(point, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(point))])
        columns = [table["row"].to_numpy()[order], table["vec_id"].to_numpy()[order], first,
                   vectors, np.stack(build_levels(vectors)).astype(np.int32)]
        return pa.table([pa.array([c.tobytes()], pa.binary()) for c in columns],
                        ["rows", "ids", "first_rows", "vectors", "links"])

    return stored(rows.groupBy(F.pmod(F.xxhash64("embedding"), F.lit(shards))).applyInArrow(
        build, "rows binary, ids binary, first_rows binary, vectors binary, links binary"),
        "shard-graphs")


def nearest_neighbours(table: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found per query.

    Queries are the rows whose vec_id is divisible by 100, candidates all other rows;
    a repeated id is a row of its own.  ``score`` is the exact Euclidean distance; ties
    go to the smaller vec_id.  Zero vectors and vectors that cannot be compared take no
    part; extra columns are ignored.
    """
    rows = usable_vectors(table).where("exists(embedding, x -> x != 0)")
    graphs = shard_graphs(rows, k)
    found = search_blocks(query_blocks(rows), graphs, lambda pair: search_shard(k, pair))
    return ranked(found, k, F.asc("score")).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every query."""
    return nearest_neighbours(embeddings(spark, tables_dir))
