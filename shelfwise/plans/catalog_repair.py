"""Repair job: publish what is left of a catalog without the rows that break it.

The removed rows are stored beside the snapshot, in ``quarantine/<table>``, each with the
reason why it went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.integrity import catalog_integrity_report
from shelfwise.operators.repair import INVALID, ORPHANED, REPEATED, repair
from shelfwise.session import lasting_dir
from shelfwise.sources import snapshot as S
from shelfwise.sources.tables import BUILT_NAMES, Catalog, load_catalog

RESULT_SCHEMA = ("table_name string, rows_in bigint, invalid bigint, repeated bigint, orphaned bigint, "
                 "rows_kept bigint")


def publish_repaired(catalog: Catalog, root: str, snapshot_id: str | None = None) -> DataFrame:
    """Repair, check again and publish all six tables; one result row per table.

    Nothing is published if the check still finds a violation.
    """
    spark = catalog.product.sparkSession
    snapshot_id = S.attempt(spark, root, snapshot_id or S.snapshot_id_for(
        list(catalog.tables().values()), "repair"))
    removed_dir = f"{S.snapshot_dir(root, snapshot_id)}/quarantine"
    if not S.is_published(spark, root, snapshot_id):
        kept, removed = repair(catalog)
        for role, rows in removed.items():
            rows.write.parquet(f"{removed_dir}/{BUILT_NAMES[role]}")
        staged = S.stage_catalog(kept, root, snapshot_id)
        if not catalog_integrity_report(staged).isEmpty():
            raise RuntimeError(f"snapshot {snapshot_id} still breaks constraints and is not published")
    S.publish(spark, root, snapshot_id)
    published = S.read_snapshot(spark, root, snapshot_id, catalog.names)
    rows = []
    for role, name in BUILT_NAMES.items():
        left = dict(spark.read.parquet(f"{removed_dir}/{name}").groupBy("reason").count().collect())
        steps = [left.get(reason, 0) for reason in (INVALID, REPEATED, ORPHANED)]
        kept_rows = getattr(published, role).count()
        rows.append((catalog.names[role], kept_rows + sum(steps), *steps, kept_rows))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def catalog_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish a valid catalog from the stored tables."""
    return publish_repaired(load_catalog(spark, tables_dir), root or lasting_dir(spark, "repaired-catalog"))
