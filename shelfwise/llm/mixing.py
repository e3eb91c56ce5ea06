"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place on a 40-bit line.  A source's
share is met by taking the documents below one threshold, so nothing is sorted
and a larger share always contains a smaller one.  The threshold comes from
histograms: tokens are summed by source and hash bucket, running totals find the
bucket where the budget runs out, and only that bucket is summed again in finer
buckets until one place is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import DOCUMENT_COLUMNS, documents, stored, text_of

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
LEVELS, LEVEL_BITS = 4, 10
WORD = r"[^\x20\x09-\x0D]+"


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``_place`` (40 hash bits of id and text)."""
    bits = F.xxhash64("doc_id", "text")
    return (docs.withColumn("size", F.regexp_count(text_of(docs), F.lit(WORD)).cast("long"))
            .withColumn("_place", F.shiftrightunsigned(bits, 64 - LEVELS * LEVEL_BITS)))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows with ``source`` and ``size``.

    Sources in code point order, null last, carry the weights in turn and split
    ``share`` of all sizes.  No target exceeds ``most`` times its source; what
    is above goes to the others by weight.  Ordered by how soon a source fills
    up, the sources that end full are exactly those that their weight's part of
    what is left at their turn would overfill.  One row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    per = (per.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
           .withColumn("_cap", F.col("source_size") * float(most)))
    fills = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").isNull(), "source")
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    later = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("source_size").over(Window.partitionBy()) * share
            - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
    per = per.withColumn("_level", left / F.sum("_w").over(later))
    full = F.col("_level") * F.col("_w") >= F.col("_cap")
    level = F.max(F.when(~full, F.col("_level"))).over(Window.partitionBy())
    return per.select("source", "source_size", F.when(full, F.col("_cap")).otherwise(
        level * F.col("_w")).alias("target"))


def thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats of everything, and the place below which
    documents come once more.

    ``_open`` is the running budget inside the bucket that is being refined.
    The last place is taken when that leaves the total nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    state = targets.select(
        F.col("source").alias("_s"), "source_size", "target",
        F.coalesce(whole, F.lit(0)).cast("int").alias("_repeats"),
        F.lit(0).cast("long").alias("_prefix")).withColumn(
        "_open", F.col("target") - F.col("_repeats") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * LEVEL_BITS
        buckets = (places.join(state.select("_s", "_prefix"), F.expr("source <=> _s"))
                   .where(F.shiftright("_place", shift + LEVEL_BITS) == F.col("_prefix"))
                   .groupBy("_s", F.shiftright("_place", shift).alias("_b"))
                   .agg(F.sum("size").alias("_n")))
        upto = Window.partitionBy("_s").orderBy("_b")
        buckets = (buckets.withColumn("_sum", F.sum("_n").over(upto))
                   .withColumnRenamed("_s", "_k"))
        found = (state.join(buckets, F.expr("_s <=> _k AND _sum > _open"), "left")
                 .groupBy("_s").agg(F.min(F.struct("_b", "_sum", "_n")).alias("_f"))
                 .withColumnRenamed("_s", "_k"))
        nothing = F.col("_prefix") * (1 << LEVEL_BITS) + (1 << LEVEL_BITS)
        state = stored(state.join(found, F.expr("_s <=> _k")).select(
            "_s", "source_size", "target", "_repeats",
            F.coalesce("_f._b", nothing).alias("_prefix"),
            F.coalesce(F.col("_open") - F.col("_f._sum") + F.col("_f._n"), F.lit(0.0))
            .alias("_open"), F.coalesce("_f._n", F.lit(0)).alias("_last")), "mix-level")
    return state.withColumn("_below", F.col("_prefix") + (
        F.col("_open") * 2 > F.col("_last")).cast("int"))


def mix(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` with size, source_size, target and ``repeats``: how often the
    mix takes each document (0 to 2).

    A null text has size 0.  Rows that share id and text stay together.  Input
    columns named like the added ones are replaced.
    """
    docs = sized(docs.select(*DOCUMENT_COLUMNS))
    places = stored(docs.select("source", "size", "_place"), "mix-places")
    limits = thresholds(places, source_targets(places, **targets))
    more = (F.col("_place") < F.col("_below")).cast("int")
    return docs.join(limits, F.expr("source <=> _s")).select(
        *DOCUMENT_COLUMNS, "size", "source_size", "target",
        (F.col("_repeats") + more).alias("repeats"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"))
