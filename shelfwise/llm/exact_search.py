"""Exact top-k inner products with norm-sorted blocks.

Candidates are sorted by descending length and cut into blocks.  An orthogonal
rotation (the singular vectors of all candidates) moves most of every product into
the first few coordinates.  Each query first searches the longest candidates, which
gives it a score to beat; elsewhere a candidate is dropped as soon as the
Cauchy-Schwarz inequality shows that it cannot reach that score, first by lengths
alone, then by the partial product plus the lengths of what remains.  Survivors are
scored in whole numbers, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.vectors import (embeddings, matrix, query_blocks, ranked, search_blocks,
                                   usable_vectors)

BLOCK_ROWS = 2048
HEAD = 16
STEPS = 1024
SLACK = 1e-9


def quantized(rows: DataFrame) -> DataFrame:
    """Components as whole numbers, floor(STEPS * x), and the vector's length."""
    return (rows.withColumn("embedding", F.expr(
        f"transform(embedding, x -> double(floor(x * {STEPS})))"))
        .withColumn("norm", F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))")))


def rotation(rows: DataFrame) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first.

    Tasks add up their products of components; the sum has one entry per pair of
    components however many vectors there are.
    """
    def products(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["embedding"])
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = rows.select("embedding").mapInArrow(products, "at long, value double").groupBy(
        "at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy()
    size = int(round(len(sums) ** 0.5))
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1]


def norm_sorted_blocks(rows: DataFrame) -> DataFrame:
    """Candidates by descending length, at most BLOCK_ROWS to a row."""
    def block(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(part["norm"][0].as_py())]),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (
                         part["row"].to_numpy(), part["vec_id"].to_numpy(),
                         matrix(part["embedding"])))],
                    ["longest", "rows", "ids", "vectors"])

    return stored(rows.select("row", "vec_id", "embedding", "norm")
                  .repartitionByRange(F.desc("norm"), "row")
                  .sortWithinPartitions(F.desc("norm"), "row")
                  .mapInArrow(block, "longest double, rows binary, ids binary, vectors binary"),
                  "norm-blocks")


def best_in_block(turn: np.ndarray, k: int, pair: dict):
    """Up to ``k`` candidates per query that reach the query's score to beat."""
    size = len(turn)
    queries = np.frombuffer(pair["queries"]).reshape(-1, size)
    vectors = np.frombuffer(pair["vectors"]).reshape(-1, size)
    rows, ids = np.frombuffer(pair["rows"], np.int64), np.frombuffer(pair["ids"], np.int64)
    own = np.frombuffer(pair["query_rows"], np.int64)
    beat = np.frombuffer(pair["beat"]) if "beat" in pair else np.full(len(queries), -np.inf)
    q_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    least = beat - SLACK * (np.abs(beat) + q_norms * norms[0] + 1)
    open_queries = np.flatnonzero(q_norms * norms[0] >= least)
    found = [], [], [], []
    if len(open_queries):
        q, v = queries[open_queries] @ turn, vectors @ turn
        rest = np.outer(np.linalg.norm(q[:, HEAD:], axis=1), np.linalg.norm(v[:, HEAD:], axis=1))
        possible = q[:, :HEAD] @ v[:, :HEAD].T + rest >= least[open_queries, None]
        possible &= np.outer(q_norms[open_queries], norms) >= least[open_queries, None]
        for nth, mask in zip(open_queries.tolist(), possible):
            at = np.flatnonzero(mask & (rows != own[nth]))
            scores = vectors[at] @ queries[nth]
            order = np.lexsort((rows[at], ids[at], -scores))[:k]
            order = order[scores[order] >= beat[nth]]
            for column, values in zip(found, (np.full(len(order), nth), rows[at][order],
                                              ids[at][order], scores[order])):
                column.append(values)
    return tuple(np.concatenate(c) if c else np.empty(0, t)
                 for c, t in zip(found, (np.int64, np.int64, np.int64, np.float64)))


def top_inner_products(table: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores.

    Queries are the rows whose vec_id is divisible by 100, candidates all other rows;
    a repeated id is a row of its own.  Ties go to the smaller vec_id.  Vectors
    that cannot be compared take no part; extra columns are ignored.
    """
    rows = quantized(usable_vectors(table))
    if rows.isEmpty():
        return table.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long")
    turn, blocks = rotation(rows), norm_sorted_blocks(rows)

    def find(pair):
        return best_in_block(turn, k, pair)

    # The longest candidates alone give every query a score that k rows reach.
    first = blocks.orderBy(F.desc("longest")).limit(1)
    seeds = ranked(search_blocks(query_blocks(rows), first, find), k, F.desc("score"))
    beat = seeds.where(F.col("rank") == k).select(
        F.col("query_row").alias("row"), F.col("score").alias("beat"))
    queries = rows.where("is_query").join(beat, "row", "left").fillna(float("-inf"), ["beat"])
    found = search_blocks(query_blocks(queries, ("beat",)), blocks, find)
    return ranked(found, k, F.desc("score")).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every query among the embeddings."""
    return top_inner_products(embeddings(spark, tables_dir))
