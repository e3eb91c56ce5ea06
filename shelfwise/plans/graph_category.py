"""Similarity-graph and category-tree jobs over a folder of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import category as C
from shelfwise.operators import graph as G
from shelfwise.sources.tables import CATEGORY, PRODUCT, PRODUCT_CATEGORY, REVIEW, SIMILAR, read_table


def similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.connected_components(read_table(spark, tables_dir, PRODUCT),
                                  read_table(spark, tables_dir, SIMILAR))


def similar_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank(read_table(spark, tables_dir, PRODUCT), read_table(spark, tables_dir, SIMILAR))


def similar_hops_from_product(spark: SparkSession, tables_dir: str, product_id: int = 2) -> DataFrame:
    return G.hops_from(read_table(spark, tables_dir, PRODUCT),
                       read_table(spark, tables_dir, SIMILAR), product_id)


def similar_reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reciprocal_pairs(read_table(spark, tables_dir, PRODUCT),
                              read_table(spark, tables_dir, SIMILAR))


def category_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_lineage(read_table(spark, tables_dir, CATEGORY))


def category_review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_review_rollup(read_table(spark, tables_dir, CATEGORY),
                                    read_table(spark, tables_dir, PRODUCT_CATEGORY),
                                    read_table(spark, tables_dir, REVIEW))


def top_sellers_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return C.top_sellers_by_category(read_table(spark, tables_dir, PRODUCT),
                                     read_table(spark, tables_dir, PRODUCT_CATEGORY), k)


def similar_group_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.similar_group_mix(read_table(spark, tables_dir, PRODUCT),
                               read_table(spark, tables_dir, SIMILAR))
