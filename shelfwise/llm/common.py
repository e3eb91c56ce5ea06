"""Helpers that several operators share: stored intermediate tables, Arrow
columns from byte strings, and running totals over task-numbered rows."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_work_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


# Removes a job's shuffle files when it ends instead of at some later collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that the running step has stored tables in.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def stored(df: DataFrame, purpose: str, **options) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs read files instead of recomputing, and a lost executor costs
    only its running tasks.  Nothing reads the job's shuffle files again, so
    they go at once.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**{"compression": "zstd", **options}).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    if (folders := _folders.get()) is not None:
        folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(purpose: str) -> Callable:
    """Decorator: stores the DataFrame that a function returns, then removes the
    tables that the function stored on the way to it."""
    def wrap(step):
        @functools.wraps(step)
        def run(*args, **kwargs):
            outer, folders = _folders.get(), []
            token = _folders.set(folders)
            try:
                result = stored(step(*args, **kwargs), purpose)
            finally:
                _folders.reset(token)
            *passing, own = folders
            spark = result.sparkSession
            for folder in passing:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            if outer is not None:
                outer.append(own)
            return result
        return run
    return wrap


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_of(df: DataFrame, text_col: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(df[text_col], F.lit(""))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row_key): the key finds a row's text again in another pass."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text")
                       ).withColumn("row_key", F.xxhash64("doc_id", "text"))


def slices(batches: Iterator[pa.RecordBatch], size_col: str,
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the strings of ``size_col`` stay near ``limit``
    bytes; a single longer row is a batch of its own.

    Python processes outlive their tasks, and Arrow keeps the memory it has freed.  It
    goes back to the system after the last batch, for the steps that follow.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[size_col]), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in itertools.pairwise(cuts):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def list_array(parts: list[np.ndarray] | np.ndarray, sizes: np.ndarray, kind: pa.DataType):
    """An Arrow list column from joined values and the length of each list."""
    values = np.concatenate(parts) if isinstance(parts, list) and parts else np.asarray(parts)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
