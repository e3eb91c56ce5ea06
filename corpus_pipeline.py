"""Turning raw documents into packed training sequences.

Each stage is a function of (spark, docs, tables_dir) and works on everything the
stage before it kept.  All stages but the last return the columns of documents;
``run`` stores every stage's result, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing, near_duplicates, packing, quality, repeated_passages
from shelfwise.llm.common import DOCUMENT_COLUMNS, documents, stored
from shelfwise.llm.tokens import tokenizer_file

# Shared passages of more than 50 words are cut.
SHARED_WORDS = 51


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table calls poor."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = quality.score_quality(docs.select(*DOCUMENT_COLUMNS), quality.train(docs, labels))
    return scored.where(F.col("score") >= quality.KEEP_SCORE).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same runs of five words."""
    return near_duplicates.one_of_each_group(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that several documents share out of all of them."""
    left = repeated_passages.without_repeats(docs.select(*DOCUMENT_COLUMNS), SHARED_WORDS)
    return (left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text"))
                            .otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights.

    A document taken twice becomes two rows.
    """
    return (mixing.mix(docs).where("repeats > 0")
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), "repeats")))
            .select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
