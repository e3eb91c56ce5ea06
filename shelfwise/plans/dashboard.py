"""The dashboard job: the seven fixed reports against a catalog.

The catalog is the latest published snapshot under ``published_root`` when
one is given, otherwise the stored tables in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.dashboard import dashboard_reports as _reports
from shelfwise.operators.dashboard import report_rows
from shelfwise.sources.snapshot import load_published
from shelfwise.sources.tables import Catalog, load_catalog


def _catalog(spark: SparkSession, tables_dir: str, published_root: str | None) -> Catalog:
    if published_root is not None:
        catalog = load_published(spark, published_root)
        if catalog is None:
            raise FileNotFoundError(f"no published catalog under {published_root}")
        return catalog
    return load_catalog(spark, tables_dir)


def dashboard(spark: SparkSession, tables_dir: str, product_id: int = 2,
              published_root: str | None = None) -> dict[str, DataFrame]:
    """Each report as its own DataFrame, keyed by report name."""
    return _reports(_catalog(spark, tables_dir, published_root), product_id)


def dashboard_reports(spark: SparkSession, tables_dir: str, product_id: int = 2,
                      published_root: str | None = None) -> DataFrame:
    """All seven reports stacked as (report, row_no, row_json)."""
    return report_rows(dashboard(spark, tables_dir, product_id, published_root))
