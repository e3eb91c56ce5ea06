"""Token ids in Parquet files that can be read selectively.

Documents are range-partitioned and sorted by id, tokenized whole, and written
as one list column beside small integer columns.  Token ids are dictionary
encoded, the ordered integers delta encoded; bounded row groups and pages with
page indexes let a reader fetch a few documents, or the counts alone, without
decoding the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, list_array, slices, text_of
from shelfwise.llm.tokens import BATCH_BYTES, tokenizer_file, with_end, word_encoder
from shelfwise.session import fresh_work_dir

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
}
FILE_SCHEMA = ("doc_id long, part int, start_in_part long, n_tokens long, "
               "token_ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write every document's token ids, then ``end_id``, in ascending id order.

    Null texts count as empty and give the end id alone.  Rows with a null
    doc_id come first; repeated ids are all kept, next to each other.  Other
    columns of ``docs`` are ignored.
    """
    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids, sizes = with_end(*encoder.encode_column(batch["text"]), end_id)
            ends = start + np.cumsum(sizes)
            tokens = list_array(ids.view(np.int32), sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(sizes), part, np.int32)),
                 pa.array(ends - sizes), pa.array(sizes), tokens],
                ["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
            start = int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``: the ids of all documents before them.

    Positions in a file become global ones by adding the totals of the files
    before it.  That table has one row per file, so it is small enough to send
    to every task.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return files.join(F.broadcast(totals), "part").select(
        "doc_id", (F.col("_before") + F.col("start_in_part")).alias("start"),
        "n_tokens", "token_ids")


def with_ids_crc32(df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
    """Replace the id list by ``ids_crc32``, the unsigned CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    kept = [f for f in df.schema.fields if f.name != ids_col]

    def digest(batches):
        for batch in batches:
            ids = batch[ids_col]
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(), np.int32)).cast("B")
            cuts = (ids.offsets.to_numpy().astype(np.int64) * 4).tolist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(crc, pa.int64())],
                [*(f.name for f in kept), "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return df.mapInArrow(digest, f"{schema}, ids_crc32 long")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: position, count and checksum of each."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), 1)
    return with_ids_crc32(read_token_files(spark, path))
