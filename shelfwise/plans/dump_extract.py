"""Dump framing, extraction and checking jobs over the stored line table.

The ``dump_lines`` table holds raw dump files line by line
``(source, line_no, line)``; ``shelfwise.sources.dump_files`` produces the
same table from dump files on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dump_records as D
from shelfwise.sources.tables import DUMP_LINES, read_table


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.classify_lines(read_table(spark, tables_dir, DUMP_LINES))


def frame_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.frame_records(_classified(spark, tables_dir))


def extract_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_attributes(_classified(spark, tables_dir))


def extract_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_similar(_classified(spark, tables_dir))


def extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_reviews(_classified(spark, tables_dir))


def extract_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_category_paths(_classified(spark, tables_dir))


def extract_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_review_stats(_classified(spark, tables_dir))


def check_dump_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.check_review_lines(_classified(spark, tables_dir))


def check_dump_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.check_review_stats(_classified(spark, tables_dir))


def nested_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.nested_records(_classified(spark, tables_dir))
