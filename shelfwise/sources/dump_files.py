"""Reading raw dump files into a line table ``(source, line_no, line)``.

Files may be plain text or gzip (by extension), with LF or CRLF endings; a
CRLF line keeps its trailing CR, which the extractors strip.  ``source`` is
the file's path relative to the folder that was read.

Line numbers come from the scan itself: within one file split the rows of a
task are read in order, so ``monotonically_increasing_id`` minus the split's
smallest id is the row's position in the split, and a running sum of the
per-split line counts (a small table, one row per split) gives each split's
first line number.  Splittable plain files are therefore read by many tasks;
only a gzip file, which cannot be split, is read by one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    root = path.rstrip("/")
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(root))
    return number_lines(text.select("value", "_metadata"), root)


def number_lines(text: DataFrame, root: str) -> DataFrame:
    """Line table from a text scan with its ``_metadata`` column selected.

    Must be applied directly on the scan (no shuffle in between), because
    the row ids are taken in each task's read order.
    """
    scan = text.select(F.col("value").cast("binary").alias("line"),
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_mid"))
    blocks = scan.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_mid").alias("_first_mid"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first_mid",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = scan.join(offsets, ["_path", "_block"])
    return numbered.select(
        _relative_source(F.col("_path"), root).alias("source"),
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).alias("line_no"),
        "line")


def _relative_source(file_path: F.Column, root: str) -> F.Column:
    """File path relative to the folder read (URI scheme ignored), or the whole path
    when ``root`` is a pattern, so that files of the same name stay apart."""
    tail = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).lstrip("/")
    tail = tail.replace("%", "%25").replace(" ", "%20")
    stripped = F.regexp_replace(file_path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    relative = stripped.substr(F.lit(len(tail) + 2), F.lit(1 << 30))
    return F.when(stripped.startswith(tail + "/"), relative).otherwise(
        file_path)
