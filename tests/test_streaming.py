"""Streaming jobs: final state equals the batch answer, restarts neither
lose nor double-count, and late rows are flagged in arrival order."""

import os

import pyarrow.parquet as pq
import pytest

from shelfwise.operators import reports as R
from shelfwise.streaming import reviews as S
from shelfwise.streaming import jobs
from shelfwise.streaming.jobs import stream_late_reviews
from tests.conftest import assert_same_rows, canon, duck
from tests.test_dump_extract import _write_files


def _split_reviews(spark, tables_dir, folder, parts=3):
    df = spark.read.parquet(os.path.join(tables_dir, "product_review.parquet"))
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, folder):
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(folder, os.path.basename(p) + ".parquet"))


def test_daily_rating_restart(spark, odd_dir, tmp_path):
    staged, incoming = tmp_path / "staged", tmp_path / "incoming"
    staged.mkdir()
    incoming.mkdir()
    parts = _split_reviews(spark, odd_dir, str(staged))
    out = str(tmp_path / "out")
    _move_in(parts[:2], str(incoming))
    S.stream_daily_rating_into(spark, str(incoming), out, max_files_per_trigger=1).count()
    _move_in(parts[2:], str(incoming))
    final = S.stream_daily_rating_into(spark, str(incoming), out, max_files_per_trigger=1)
    _, expected = duck(odd_dir, R.DAILY_RATING_ALL_PRODUCTS_SQL)
    assert canon(tuple(r) for r in final.collect()) == canon(expected)


def _folders_of_files(spark, folder):
    """A few made-up reviews and products, each table a folder of files."""
    reviews = spark.createDataFrame(
        [(4, 1, "2001-05-07", 1, 1, "A"), (2, 1, "2001-05-07", 0, 1, "B"), (5, 1, "2001-05-09", 0, 2, "A")],
        "rating bigint, votes bigint, review_date string, helpful bigint, product_id bigint, customer_id string")
    (reviews.withColumn("review_date", reviews.review_date.cast("date")).repartition(3)
     .write.parquet(f"{folder}/product_review.parquet"))
    spark.createDataFrame([(1, "Book"), (2, "DVD")], "id bigint, product_group string").write.parquet(
        f"{folder}/catalog_product.parquet")
    return str(folder)


def test_daily_rating_of_a_folder_of_review_files(spark, tmp_path):
    daily = jobs.stream_daily_rating(spark, _folders_of_files(spark, tmp_path)).collect()
    assert sorted((r.product_id, r.review_count, r.avg_rating) for r in daily) == [(1, 2, 3.0), (2, 1, 5.0)]


def test_leaderboard_of_a_folder_of_review_files(spark, tmp_path):
    top = jobs.stream_top_reviewers_by_group(spark, _folders_of_files(spark, tmp_path)).collect()
    assert sorted(tuple(r) for r in top) == [("Book", 1, "A"), ("Book", 1, "B"), ("DVD", 1, "A")]


def test_weekly_counts_of_a_folder_of_review_files(spark, tmp_path):
    weekly = jobs.stream_weekly_group_counts(spark, _folders_of_files(spark, tmp_path)).collect()
    assert sorted((r.product_group, r.n_reviews, r.avg_rating) for r in weekly) == [("Book", 2, 3.0), ("DVD", 1, 5.0)]


def test_weekly_and_leaderboard_match_batch(spark, odd_dir, tmp_path):
    product = spark.read.parquet(os.path.join(odd_dir, "catalog_product.parquet"))
    weekly = S.stream_weekly_group_counts_into(spark, odd_dir, product, str(tmp_path / "w"),
                                               "product_review.parquet")
    _, expected = duck(odd_dir, """
        WITH g AS (SELECT DISTINCT id, product_group FROM catalog_product)
        SELECT g.product_group, CAST(date_trunc('week', r.review_date) AS DATE), count(*),
               avg(r.rating)
        FROM product_review r JOIN g ON g.id = r.product_id
        WHERE r.review_date IS NOT NULL GROUP BY 1, 2""")
    assert canon(tuple(r) for r in weekly.collect()) == canon(expected)
    board = S.stream_top_reviewers_into(spark, odd_dir, product, str(tmp_path / "t"), 10,
                                        "product_review.parquet")
    _, expected = duck(odd_dir, R.TOP_REVIEWERS_BY_GROUP_SQL)
    assert canon(tuple(r) for r in board.collect()) == canon(expected)


def test_late_reviews_in_stored_order(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "product_review.parquet")).to_pylist()
    newest, expected = None, []
    for r in rows:
        d = r["review_date"]
        if d is not None:
            if newest is not None and (newest - d).days > 30:
                expected.append((r["rating"], r["votes"], d, r["helpful"], r["product_id"],
                                 r["customer_id"], (newest - d).days))
            newest = d if newest is None or d > newest else newest
    got = [tuple(r) for r in stream_late_reviews(spark, odd_dir).collect()]
    assert len(expected) > 0
    assert canon(got) == canon(expected)


def test_dump_ingest_restart_takes_each_file_once(spark, odd_dir, tmp_path):
    from shelfwise.streaming.reviews import reviews_from_dump_lines
    rows = pq.read_table(os.path.join(odd_dir, "dump_lines.parquet")).to_pylist()
    rows = [(r["source"], r["line_no"], r["line"]) for r in rows]
    sources = sorted({r[0] for r in rows})
    watched, out = tmp_path / "watched", str(tmp_path / "out")
    _write_files([r for r in rows if r[0] in sources[:2]], str(watched))
    S.ingest_dump_folder(spark, str(watched), out).count()
    _write_files([r for r in rows if r[0] in sources[2:]], str(watched))
    final = S.ingest_dump_folder(spark, str(watched), out)
    table = spark.read.parquet(os.path.join(odd_dir, "dump_lines.parquet"))
    expected = reviews_from_dump_lines(table)
    assert final.count() == expected.count()
    assert canon(tuple(r) for r in final.collect()) == canon(tuple(r) for r in expected.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weekly_stream_matches_sql(spark, request, which):
    from shelfwise.streaming import jobs
    d = request.getfixturevalue(which)
    cols, rows = duck(d, S.WEEKLY_GROUP_COUNTS_SQL)
    weekly = jobs.stream_weekly_group_counts(spark, d)
    assert weekly.columns == cols
    assert_same_rows(weekly, rows)
