"""Report jobs over a folder of catalog tables.

Each function takes a Spark session and the folder holding the stored
tables, reads only the tables it needs and returns the report as a lazy
DataFrame.  Parameters keep the dashboard's defaults (product 2, fixed k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import reports as R
from shelfwise.sources.tables import (CATEGORY, PRODUCT, PRODUCT_CATEGORY, REVIEW, SIMILAR,
                                      read_table)


def review_highlights(spark: SparkSession, tables_dir: str, product_id: int = 2,
                      k: int = 5) -> DataFrame:
    return R.review_highlights(read_table(spark, tables_dir, REVIEW), product_id, k)


def review_highlights_all_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.review_highlights_all_products(read_table(spark, tables_dir, REVIEW), k)


def better_selling_similar(spark: SparkSession, tables_dir: str, product_id: int = 2) -> DataFrame:
    return R.better_selling_similar(read_table(spark, tables_dir, PRODUCT),
                                    read_table(spark, tables_dir, SIMILAR), product_id)


def better_selling_similar_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.better_selling_similar_all(read_table(spark, tables_dir, PRODUCT),
                                        read_table(spark, tables_dir, SIMILAR))


def daily_rating(spark: SparkSession, tables_dir: str, product_id: int = 2) -> DataFrame:
    return R.daily_rating(read_table(spark, tables_dir, PRODUCT),
                          read_table(spark, tables_dir, REVIEW), product_id)


def daily_rating_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_rating_all_products(read_table(spark, tables_dir, REVIEW))


def daily_rating_calendar(spark: SparkSession, tables_dir: str, product_id: int = 2) -> DataFrame:
    return R.daily_rating_calendar(read_table(spark, tables_dir, REVIEW), product_id)


def top_sellers_by_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_sellers_by_group(read_table(spark, tables_dir, PRODUCT), k)


def top_titles_by_helpfulness(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_titles_by_helpfulness(read_table(spark, tables_dir, PRODUCT),
                                       read_table(spark, tables_dir, REVIEW), k)


def top_categories_id_match(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_categories_id_match(read_table(spark, tables_dir, CATEGORY),
                                     read_table(spark, tables_dir, REVIEW), k)


def top_products_positive(spark: SparkSession, tables_dir: str, k: int = 10,
                          min_rating: int = 4) -> DataFrame:
    return R.top_products_positive(read_table(spark, tables_dir, PRODUCT),
                                   read_table(spark, tables_dir, REVIEW), k, min_rating)


def top_categories_positive(spark: SparkSession, tables_dir: str, k: int = 5,
                            min_rating: int = 4) -> DataFrame:
    return R.top_categories_positive(read_table(spark, tables_dir, CATEGORY),
                                     read_table(spark, tables_dir, PRODUCT_CATEGORY),
                                     read_table(spark, tables_dir, REVIEW), k, min_rating)


def top_reviewers_by_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_reviewers_by_group(read_table(spark, tables_dir, PRODUCT),
                                    read_table(spark, tables_dir, REVIEW), k)
