"""Merging newly arrived JSON product records into the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import strict_int
from shelfwise.operators.records import parse_bodies

PRODUCT_COLUMNS = ["title", "id", "asin", "product_group", "salesrank"]


def upsert_products(product: DataFrame, record_lines: DataFrame) -> DataFrame:
    """New ids are inserted and ids already present are replaced.

    Records are bodies that parse as JSON objects with a decimal integer
    ``id``; per id the record with the greatest (source, line_no) wins.
    Product rows of other ids stay unchanged, repeats included.  The result
    depends only on the inputs, so a rerun gives the same table.
    """
    parsed = parse_bodies(record_lines).where(F.col("_is_object"))
    rid = strict_int(F.col("_j.id"), "bigint")
    candidates = parsed.where(rid.isNotNull()).select(
        rid.alias("id"),
        F.struct("source", "line_no", F.col("_j.title").alias("title"),
                 F.col("_j.ASIN").alias("asin"), F.col("_j.`group`").alias("product_group"),
                 strict_int(F.col("_j.salesrank"), "bigint").alias("salesrank")).alias("r"))
    winners = candidates.groupBy("id").agg(F.max("r").alias("r")).select(
        F.col("r.title").alias("title"), "id", F.col("r.asin").alias("asin"),
        F.col("r.product_group").alias("product_group"), F.col("r.salesrank").alias("salesrank"))
    kept = product.join(winners.select("id"), "id", "left_anti").select(*PRODUCT_COLUMNS)
    return kept.unionByName(winners)
