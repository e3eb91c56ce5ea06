"""Review analytics jobs over a folder of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import coordination as C
from shelfwise.operators import review_analytics as A
from shelfwise.sources.tables import CUSTOMER, PRODUCT, REVIEW, SIMILAR, read_table


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_review_summary(read_table(spark, tables_dir, REVIEW))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reviewer_activity(read_table(spark, tables_dir, REVIEW))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.helpfulness_by_rating(read_table(spark, tables_dir, REVIEW))


def monthly_rating_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_rating_by_group(read_table(spark, tables_dir, PRODUCT),
                                     read_table(spark, tables_dir, REVIEW))


def rating_distribution_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rating_distribution_by_group(read_table(spark, tables_dir, PRODUCT),
                                          read_table(spark, tables_dir, REVIEW))


def reviewer_group_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reviewer_group_affinity(read_table(spark, tables_dir, PRODUCT),
                                     read_table(spark, tables_dir, REVIEW))


def rolling_rating_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_rating_30d(read_table(spark, tables_dir, REVIEW))


def reviewer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reviewer_cohort_retention(read_table(spark, tables_dir, REVIEW))


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_reviews(read_table(spark, tables_dir, REVIEW))


def products_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.products_without_reviews(read_table(spark, tables_dir, PRODUCT),
                                      read_table(spark, tables_dir, REVIEW))


def dangling_similar_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dangling_similar_targets(read_table(spark, tables_dir, PRODUCT),
                                      read_table(spark, tables_dir, SIMILAR))


def customer_id_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_id_near_matches(read_table(spark, tables_dir, REVIEW),
                                      read_table(spark, tables_dir, CUSTOMER))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_titles(read_table(spark, tables_dir, PRODUCT))


def reviewer_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reviewer_rating_bias(read_table(spark, tables_dir, REVIEW))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.review_bursts(read_table(spark, tables_dir, REVIEW))


def rating_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rating_before_review(read_table(spark, tables_dir, REVIEW))


def salesrank_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.salesrank_vs_rating(read_table(spark, tables_dir, PRODUCT),
                                 read_table(spark, tables_dir, REVIEW))


def coordinated_reviewers(spark: SparkSession, tables_dir: str, min_products: int = 2) -> DataFrame:
    return C.coordinated_reviewers(read_table(spark, tables_dir, REVIEW), min_products)
