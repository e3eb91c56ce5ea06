"""Reading folders of JSON Lines files into a line table ``(source, line_no, body)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.dump_files import read_dump_lines


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the plain or gzip files under ``path``, unparsed."""
    return read_dump_lines(spark, path).select(
        "source", "line_no", F.col("line").cast("string").alias("body"))
