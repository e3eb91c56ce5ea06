"""Approximate aggregate jobs over a folder of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx as A
from shelfwise.sources.tables import PRODUCT, REVIEW, read_table


def approx_distinct_reviewers_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_reviewers_by_group(read_table(spark, tables_dir, PRODUCT),
                                                read_table(spark, tables_dir, REVIEW))


def approx_salesrank_quantiles_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_salesrank_quantiles_by_group(read_table(spark, tables_dir, PRODUCT))


def approx_top_reviewers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return A.approx_top_reviewers(read_table(spark, tables_dir, REVIEW), k)


def approx_similar_by_reviewers(spark: SparkSession, tables_dir: str,
                                threshold: float = 0.5) -> DataFrame:
    return A.approx_similar_by_reviewers(read_table(spark, tables_dir, REVIEW), threshold)
