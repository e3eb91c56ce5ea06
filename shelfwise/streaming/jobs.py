"""Streaming jobs over a folder of catalog tables.

The review table is read as a stream of arriving files, whether it is one file or a
folder of them; every run writes its state and output under a new folder of the
shared work area.  Callers that want restarts to resume pass their own
``out_root`` to the functions in ``shelfwise.streaming.reviews``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import fresh_work_dir
from shelfwise.sources.snapshot import is_folder
from shelfwise.sources.tables import REVIEW, table_path
from shelfwise.streaming import reviews as S


def review_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The folder that holds the review table's files, and the pattern of their names."""
    path = table_path(tables_dir, REVIEW)
    if is_folder(spark, path):
        return path, "*"
    folder, name = path.rsplit("/", 1)
    return folder, name


def stream_daily_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, names = review_files(spark, tables_dir)
    return S.stream_daily_rating_into(spark, folder, fresh_work_dir(spark, "daily-rating"), names)


def stream_weekly_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, names = review_files(spark, tables_dir)
    return S.stream_weekly_group_counts_into(spark, folder, S.product_table(spark, tables_dir),
                                             fresh_work_dir(spark, "weekly-groups"), names)


def stream_top_reviewers_by_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    folder, names = review_files(spark, tables_dir)
    return S.stream_top_reviewers_into(spark, folder, S.product_table(spark, tables_dir),
                                       fresh_work_dir(spark, "top-reviewers"), k, names)


def stream_late_reviews(spark: SparkSession, tables_dir: str, delay_days: int = 30) -> DataFrame:
    return S.stream_late_reviews(spark, tables_dir, delay_days)
