"""Load jobs: records (JSON Lines or raw dump) to a checked, published catalog.

A load builds the six tables, writes them as an unpublished snapshot, runs
the four integrity checks on the written tables and publishes the snapshot
only when there is no violation.  The previous published snapshot stays the
one readers see whenever a load fails or stops part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import dump_records as D
from shelfwise.operators import integrity as I
from shelfwise.operators import normalize as N
from shelfwise.operators import records as REC
from shelfwise.session import lasting_dir
from shelfwise.sources import snapshot as S
from shelfwise.sources.dump_files import read_dump_lines
from shelfwise.sources.jsonl_files import read_record_files
from shelfwise.sources.tables import RECORD_LINES, Catalog, read_table

RESULT_SCHEMA = "table_name string, row_count bigint, violations bigint, published boolean"


def default_catalog_root(spark: SparkSession) -> str:
    """Where published catalogs live unless the caller names a folder."""
    return lasting_dir(spark, "catalog")


def load_tables(catalog: Catalog, root: str, snapshot_id: str) -> DataFrame:
    """Stage, check and (when clean) publish; one result row per table."""
    spark = catalog.product.sparkSession
    staged = S.stage_catalog(catalog, root, snapshot_id)
    tables = staged.tables()
    if S.is_published(spark, root, snapshot_id):
        violations = {}
    else:
        report = I.violations_per_table(I.catalog_integrity_report(staged))
        violations = {r.table_name: int(r.violations) for r in report.collect()}
    clean = sum(violations.values()) == 0
    if clean:
        S.publish(spark, root, snapshot_id)
    rows = [(name, df.count(), violations.get(name, 0), clean) for name, df in tables.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def jsonl_lines_to_catalog(lines: DataFrame, root: str, snapshot_id: str | None = None) -> DataFrame:
    """Load from a JSON Lines line table ``(source, line_no, body)``.

    Lines that cannot be loaded are kept in the snapshot's ``quarantine`` table.
    """
    sid = S.attempt(lines.sparkSession, root, snapshot_id or S.snapshot_id_for([lines], "jsonl"))
    if not S.is_published(lines.sparkSession, root, sid):
        REC.quarantine(lines).write.parquet(
            f"{S.snapshot_dir(root, sid)}/quarantine")
    return load_tables(N.build_catalog(REC.read_records(lines)), root, sid)


def dump_lines_to_catalog(lines: DataFrame, root: str, snapshot_id: str | None = None) -> DataFrame:
    """Load from a raw dump line table ``(source, line_no, line)``.

    Review lines become review rows directly, so a product with very many reviews
    is never one row.
    """
    sid = S.attempt(lines.sparkSession, root, snapshot_id or S.snapshot_id_for([lines], "dump"))
    classified = D.classify_lines(lines)
    records = D.nested_records(classified.where("NOT kind <=> 'review'"))
    catalog = N.build_catalog(REC.records_from_dump(records), D.extract_reviews(classified))
    return load_tables(catalog, root, sid)


def dump_files_to_catalog(spark: SparkSession, dump_path: str, root: str | None = None) -> DataFrame:
    """End-to-end: dump files (plain or gzip) straight to a published catalog."""
    lines = read_dump_lines(spark, dump_path)
    return dump_lines_to_catalog(lines, root or default_catalog_root(spark))


def records_to_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored ``record_lines`` table into a published catalog."""
    lines = read_table(spark, tables_dir, RECORD_LINES)
    return jsonl_lines_to_catalog(lines, root or default_catalog_root(spark))


def record_files_to_catalog(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load a folder of JSON Lines files into a published catalog."""
    return jsonl_lines_to_catalog(read_record_files(spark, path), root or default_catalog_root(spark))


# ------------------------------------------------------------- dump to JSON

JSONL_SCHEMA = (
    "source string, line_no bigint, id string, ASIN string, title string, `group` string, "
    "salesrank string, similar_items array<string>, categories array<string>, "
    "reviews array<struct<_date:string,customer_id:string,rating:int,votes:int,helpful:int>>, "
    "review_stats string, extra map<string,string>")


def write_records_jsonl(nested: DataFrame, out_path: str) -> None:
    """One JSON object per record with the record format's own keys; NULL
    fields are omitted.  The record's source and opening line travel along so
    that first-occurrence rules still have an order after the round trip."""
    out = nested.select(
        "source", "line_no", "id", F.col("asin").alias("ASIN"), "title",
        F.col("product_group").alias("group"), "salesrank", "similar_items", "categories",
        F.transform("reviews", lambda r: F.struct(
            r["review_date"].alias("_date"), r["customer_id"], r["rating"], r["votes"],
            r["helpful"])).alias("reviews"),
        "review_stats", "extra")
    out.write.json(out_path)


def read_records_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_records_jsonl`` wrote, in the nested record columns."""
    df = spark.read.schema(JSONL_SCHEMA).json(path)
    return df.select(
        "source", "line_no", "id", F.col("ASIN").alias("asin"), "title",
        F.col("`group`").alias("product_group"), "salesrank", "similar_items", "categories",
        F.transform("reviews", lambda r: F.struct(
            r["_date"].alias("review_date"), r["customer_id"], r["rating"], r["votes"],
            r["helpful"])).alias("reviews"),
        "review_stats", "extra")


def dump_files_to_jsonl(spark: SparkSession, dump_path: str, out_path: str) -> DataFrame:
    """Extract job: dump files to JSON Lines records; returns what was written."""
    nested = D.nested_records(D.classify_lines(read_dump_lines(spark, dump_path)))
    write_records_jsonl(nested, out_path)
    return read_records_jsonl(spark, out_path)
