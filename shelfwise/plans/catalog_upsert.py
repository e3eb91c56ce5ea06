"""Upsert job: write the merged product table as a new version.

The merged table is written to ``<root>/versions/<id>`` (the id derived
from the inputs) and then named current in ``<root>/_CURRENT``; a rerun
after a stop rewrites the same version, and readers never see a half
written table because they follow the pointer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.upsert import upsert_products
from shelfwise.session import lasting_dir
from shelfwise.sources import snapshot as S
from shelfwise.sources.tables import PRODUCT, RECORD_LINES, read_table


def write_product_version(merged: DataFrame, root: str, version: str) -> DataFrame:
    spark = merged.sparkSession
    path = f"{root.rstrip('/')}/versions/{version}"
    if not S.exists(spark, f"{path}/_SUCCESS"):
        merged.write.mode("overwrite").parquet(path)
    S.write_text_file(spark, f"{root.rstrip('/')}/_CURRENT", version)
    return spark.read.parquet(path)


def current_products(spark: SparkSession, root: str) -> DataFrame:
    version = S.read_text_file(spark, f"{root.rstrip('/')}/_CURRENT").strip()
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}")


def catalog_upsert_from_records(spark: SparkSession, tables_dir: str,
                                root: str | None = None) -> DataFrame:
    product = read_table(spark, tables_dir, PRODUCT)
    lines = read_table(spark, tables_dir, RECORD_LINES)
    root = root or lasting_dir(spark, "product")
    version = S.snapshot_id_for([product, lines], "upsert")
    return write_product_version(upsert_products(product, lines), root, version)
