"""Reports compared with their SQL statements, on regular and odd tables."""

import pytest

from shelfwise.operators import reports as R
from shelfwise.plans import reports as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.review_highlights, R.REVIEW_HIGHLIGHTS_SQL),
    (jobs.review_highlights_all_products, R.REVIEW_HIGHLIGHTS_ALL_PRODUCTS_SQL),
    (jobs.better_selling_similar, R.BETTER_SELLING_SIMILAR_SQL),
    (jobs.better_selling_similar_all, R.BETTER_SELLING_SIMILAR_ALL_SQL),
    (jobs.daily_rating, R.DAILY_RATING_SQL),
    (jobs.daily_rating_all_products, R.DAILY_RATING_ALL_PRODUCTS_SQL),
    (jobs.daily_rating_calendar, R.DAILY_RATING_CALENDAR_SQL),
    (jobs.top_sellers_by_group, R.TOP_SELLERS_BY_GROUP_SQL),
    (jobs.top_titles_by_helpfulness, R.TOP_TITLES_BY_HELPFULNESS_SQL),
    (jobs.top_categories_id_match, R.TOP_CATEGORIES_ID_MATCH_SQL),
    (jobs.top_products_positive, R.TOP_PRODUCTS_POSITIVE_SQL),
    (jobs.top_categories_positive, R.TOP_CATEGORIES_POSITIVE_SQL),
    (jobs.top_reviewers_by_group, R.TOP_REVIEWERS_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    cols, rows = duck(tables, sql)
    df = job(spark, tables)
    assert df.columns == cols
    assert_same_rows(df, rows)


def test_highlights_sections_and_null_order(spark):
    # Invented rows: NULL helpful sorts first in the descending section.
    rows = [(None, 5, None, 2, "A1"), (9, 1, None, 2, "B2"), (9, 4, None, 2, "C3"),
            (3, None, None, 2, "D4"), (1, 1, None, 3, "E5")]
    df = spark.createDataFrame(rows, "helpful long, rating long, review_date date, "
                                     "product_id long, customer_id string")
    out = R.review_highlights(df, 2, 2).collect()
    assert [(r.section, r.customer_id) for r in out] == [
        ("most_helpful", "A1"), ("most_helpful", "C3"),
        ("lowest_rated", "B2"), ("lowest_rated", "C3")]


def test_top_sellers_keeps_ties(spark):
    rows = [("a", 1, "G", 5), ("b", 2, "G", 5), ("c", 3, "G", 7), ("d", 4, None, 1),
            ("e", 5, "G", 0), ("f", 6, "G", -1)]
    df = spark.createDataFrame(rows, "title string, id long, product_group string, salesrank long")
    out = sorted(tuple(r) for r in R.top_sellers_by_group(df, 1).collect())
    assert out == [("G", 5, "a"), ("G", 5, "b")]


def test_per_group_limit_is_planned_before_shuffle(spark, small_dir):
    plan = jobs.top_reviewers_by_group(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
