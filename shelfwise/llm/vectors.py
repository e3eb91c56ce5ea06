"""Preparing vector tables for block-wise search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

QUERY_BLOCK = 512


def usable_vectors(table: DataFrame) -> DataFrame:
    """Stored (row, vec_id, embedding, is_query) of vectors that can be compared.

    Null vectors, vectors with null or non-finite components, and those whose
    length is not the table's most frequent one take no part.  ``row`` tells
    repeated ids apart.  Every vec_id divisible by 100 is also a query.
    """
    finite = F.expr("embedding IS NOT NULL AND size(embedding) > 0 AND forall(embedding, "
                    "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = stored(table.where(finite & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        (F.col("vec_id") % 100 == 0).alias("is_query")), "vectors")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def query_blocks(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stored queries, about QUERY_BLOCK to a row: (query_rows, query_ids, queries, *extra)."""
    queries = rows.where("is_query").select("row", "vec_id", "embedding", *extra)
    blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def block(part):
        part = part.combine_chunks()
        columns = [part["row"].to_numpy(), part["vec_id"].to_numpy(),
                   matrix(part["embedding"].combine_chunks()),
                   *(part[c].to_numpy().astype(float) for c in extra)]
        return pa.table([pa.array([c.tobytes()], pa.binary()) for c in columns],
                        ["query_rows", "query_ids", "queries", *extra])

    more = "".join(f", {c} binary" for c in extra)
    return stored(queries.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks))).applyInArrow(
        block, "query_rows binary, query_ids binary, queries binary" + more), "query-blocks")


def search_blocks(queries: DataFrame, blocks: DataFrame, find: Callable) -> DataFrame:
    """Run ``find(pair)`` for every block of queries and every block of candidates.

    ``find`` gets the columns of both as a dict and returns (number of the query in
    its block, candidate row, candidate id, score) arrays.  A pair is one row, so
    tasks hold one pair at a time; each block must have a bounded size.
    """
    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                pair = {k: v[0] for k, v in batch.slice(at, 1).to_pydict().items()}
                nth, rows, ids, scores = find(pair)
                q_rows = np.frombuffer(pair["query_rows"], np.int64)[nth]
                q_ids = np.frombuffer(pair["query_ids"], np.int64)[nth]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_rows), pa.array(q_ids), pa.array(rows), pa.array(ids),
                     pa.array(scores.astype(float))],
                    ["query_row", "query_id", "row", "vec_id", "score"])

    return queries.crossJoin(blocks).mapInArrow(
        search, "query_row long, query_id long, row long, vec_id long, score double")


def ranked(found: DataFrame, k: int, best_first) -> DataFrame:
    """The first ``k`` rows of each query by ``best_first``, then smaller vec_id."""
    order = Window.partitionBy("query_row").orderBy(best_first, "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
