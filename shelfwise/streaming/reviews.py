"""Structured Streaming jobs over arriving review files and dump files.

Streaming aggregations keep their running state in the state store under a
checkpoint location, so a restart resumes from the last committed batch:
nothing is lost and nothing is counted twice.  Each micro-batch writes the
rows it changed to ``<out>/changes/batch=<id>`` (overwriting that batch's
folder, so a replayed batch replaces itself); the current table is the
latest change of every key.  Late rows of any age update their key because
no watermark ever drops state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import strict_int, ymd_date
from shelfwise.operators import dump_records as D
from shelfwise.operators.ordered_scan import running_max
from shelfwise.sources.dump_files import number_lines
from shelfwise.sources.snapshot import exists
from shelfwise.sources.tables import PRODUCT, REVIEW, read_table, table_path

# ---------------------------------------------------------------- plumbing


def review_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Review rows of the Parquet files arriving in ``folder``."""
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_changes(out_root: str):
    changes = f"{out_root.rstrip('/')}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
    return write


def run_to_completion(stream: DataFrame, out_root: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable)."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{out_root.rstrip('/')}/checkpoint")
             .foreachBatch(_write_changes(out_root))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_state(spark: SparkSession, out_root: str, keys: list[str], schema: str) -> DataFrame:
    """The latest change of every key across all written batches."""
    changes = f"{out_root.rstrip('/')}/changes"
    if not exists(spark, changes):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(changes)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _mean(sum_col: str, count_col: str) -> F.Column:
    return F.when(F.col(count_col) > 0, F.col(sum_col).cast("double") / F.col(count_col))


# ------------------------------------------------------------ daily rating

DAILY_SCHEMA = "product_id bigint, review_date date, review_count bigint, _s bigint, _c bigint"


def daily_rating_stream(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id", "review_date").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_s"),
        F.count("rating").alias("_c"))


def stream_daily_rating_into(spark: SparkSession, folder: str, out_root: str,
                             name_glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    stream = review_stream(spark, folder, name_glob, max_files_per_trigger)
    run_to_completion(daily_rating_stream(stream), out_root)
    state = current_state(spark, out_root, ["product_id", "review_date"], DAILY_SCHEMA)
    return state.select("product_id", "review_date", "review_count",
                        _mean("_s", "_c").alias("avg_rating"))


# ------------------------------------------------------- weekly group counts

WEEKLY_SCHEMA = "product_group string, week_start date, n_reviews bigint, _s bigint, _c bigint"


def weekly_group_stream(reviews: DataFrame, product: DataFrame) -> DataFrame:
    groups = product.select(F.col("id").alias("product_id"), "product_group").distinct()
    dated = reviews.where(F.col("review_date").isNotNull())
    return (dated.join(groups, "product_id")
            .groupBy("product_group", F.to_date(F.date_trunc("week", "review_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("_s"),
                 F.count("rating").alias("_c")))


def stream_weekly_group_counts_into(spark: SparkSession, folder: str, product: DataFrame,
                                    out_root: str, name_glob: str = "*.parquet",
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    stream = review_stream(spark, folder, name_glob, max_files_per_trigger)
    run_to_completion(weekly_group_stream(stream, product), out_root)
    state = current_state(spark, out_root, ["product_group", "week_start"], WEEKLY_SCHEMA)
    return state.select("product_group", "week_start", "n_reviews",
                        _mean("_s", "_c").alias("avg_rating"))


# The final weekly table in plain SQL over the stored tables: weeks start on
# Mondays, and every dated review counts in its own week.
WEEKLY_GROUP_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT id, product_group FROM catalog_product)
SELECT g.product_group, CAST(date_trunc('week', r.review_date) AS DATE) AS week_start,
       count(*) AS n_reviews, avg(r.rating) AS avg_rating
FROM product_review r JOIN g ON g.id = r.product_id
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2
"""


# ------------------------------------------------------ top reviewers by group

COUNTS_SCHEMA = "product_group string, customer_id string, review_count bigint"


def reviewer_count_stream(reviews: DataFrame, product: DataFrame) -> DataFrame:
    groups = product.select(F.col("id").alias("product_id"), "product_group")
    return (reviews.select("product_id", "customer_id").join(groups, "product_id")
            .groupBy("product_group", "customer_id").agg(F.count(F.lit(1)).alias("review_count")))


def leaderboard(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("product_group").orderBy(F.col("review_count").desc(),
                                                    F.col("customer_id").asc())
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .select("product_group", "review_count", "customer_id"))


def stream_top_reviewers_into(spark: SparkSession, folder: str, product: DataFrame,
                              out_root: str, k: int = 10, name_glob: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts are kept current by the stream; the top k per group is read
    from the current counts whenever the leaderboard is asked for."""
    stream = review_stream(spark, folder, name_glob, max_files_per_trigger)
    run_to_completion(reviewer_count_stream(stream, product), out_root)
    counts = current_state(spark, out_root, ["product_group", "customer_id"], COUNTS_SCHEMA)
    return leaderboard(counts, k)


# --------------------------------------------------------- dump file ingest

INGEST_SCHEMA = ("source string, line_no bigint, product_id bigint, customer_id string, "
                 "rating int, votes int, helpful int, review_date date")


def reviews_from_dump_lines(lines: DataFrame) -> DataFrame:
    """Review table rows from a dump line table."""
    reviews = D.extract_reviews(D.classify_lines(lines))
    return reviews.select(
        "source", "line_no", strict_int(F.col("id"), "bigint").alias("product_id"),
        "customer_id", "rating", "votes", "helpful",
        ymd_date(F.col("review_date")).alias("review_date"))


def ingest_dump_folder(spark: SparkSession, watched: str, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every new dump file of ``watched`` and append its reviews.

    The file source records which files were taken in its checkpoint, so a
    restart picks up only files not yet committed; each batch's output
    folder is overwritten on replay, so every file lands exactly once.
    """
    root = watched.rstrip("/")
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = reader.text(root).select("value", "_metadata")
    out = f"{out_root.rstrip('/')}/reviews"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = reviews_from_dump_lines(number_lines(batch, root))
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (text.writeStream.option("checkpointLocation", f"{out_root.rstrip('/')}/checkpoint")
             .foreachBatch(append).trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(spark, out):
        return spark.createDataFrame([], INGEST_SCHEMA)
    return spark.read.parquet(out).drop("batch")


# ------------------------------------------------------------- late arrivals

LATE_COLUMNS = ["rating", "votes", "review_date", "helpful", "product_id", "customer_id"]


def late_reviews(reviews_with_position: DataFrame, delay_days: int = 30) -> DataFrame:
    """Rows dated more than ``delay_days`` before the newest date read before
    them, given a global arrival position ``_pos``."""
    scanned = running_max(reviews_with_position, [], "_pos", F.col("review_date"),
                          "_newest_before", inclusive=False)
    lag = F.datediff("_newest_before", "review_date")
    return (scanned.where(F.col("review_date").isNotNull() & (lag > F.lit(delay_days)))
            .select(*LATE_COLUMNS, lag.cast("int").alias("lag_days")))


def arrival_order(spark: SparkSession, path: str) -> DataFrame:
    """Review rows with ``_pos``: files by name, then rows in file order."""
    rows = spark.read.parquet(path).select(
        *LATE_COLUMNS, F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return rows.join(offsets, "_file").withColumn(
        "_pos", F.col("_off") + F.col("_row")).drop("_off", "_file", "_row")


def stream_late_reviews(spark: SparkSession, tables_dir: str, delay_days: int = 30) -> DataFrame:
    return late_reviews(arrival_order(spark, table_path(tables_dir, REVIEW)), delay_days)


def product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT)
