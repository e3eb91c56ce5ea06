"""Review analytics compared with SQL, plus a brute-force title-key check."""

import itertools
import random
import unicodedata
from datetime import date

import pytest

from shelfwise.operators import coordination as C
from shelfwise.operators import review_analytics as A
from shelfwise.plans import review_analytics as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.product_review_summary, A.PRODUCT_REVIEW_SUMMARY_SQL),
    (jobs.reviewer_activity, A.REVIEWER_ACTIVITY_SQL),
    (jobs.helpfulness_by_rating, A.HELPFULNESS_BY_RATING_SQL),
    (jobs.monthly_rating_by_group, A.MONTHLY_RATING_BY_GROUP_SQL),
    (jobs.rating_distribution_by_group, A.RATING_DISTRIBUTION_BY_GROUP_SQL),
    (jobs.reviewer_group_affinity, A.REVIEWER_GROUP_AFFINITY_SQL),
    (jobs.rolling_rating_30d, A.ROLLING_RATING_30D_SQL),
    (jobs.reviewer_cohort_retention, A.REVIEWER_COHORT_RETENTION_SQL),
    (jobs.duplicate_reviews, A.DUPLICATE_REVIEWS_SQL),
    (jobs.products_without_reviews, A.PRODUCTS_WITHOUT_REVIEWS_SQL),
    (jobs.dangling_similar_targets, A.DANGLING_SIMILAR_TARGETS_SQL),
    (jobs.customer_id_near_matches, A.CUSTOMER_ID_NEAR_MATCHES_SQL),
    (jobs.reviewer_rating_bias, A.REVIEWER_RATING_BIAS_SQL),
    (jobs.review_bursts, A.REVIEW_BURSTS_SQL),
    (jobs.rating_before_review, A.RATING_BEFORE_REVIEW_SQL),
    (jobs.salesrank_vs_rating, A.SALESRANK_VS_RATING_SQL),
    (jobs.coordinated_reviewers, C.COORDINATED_REVIEWERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    cols, rows = duck(tables, sql)
    df = job(spark, tables)
    assert df.columns == cols
    assert_same_rows(df, rows)


def _key(title):
    text = unicodedata.normalize("NFKD", title)
    text = "".join(c for c in text if not unicodedata.combining(c))
    return " ".join(text.casefold().split())


def test_duplicate_titles_brute_force(spark):
    # Invented titles that differ only in case, accents and spacing.
    rows = [("Crème  Brûlée", 1), ("creme brulee", 2), (" CREME BRULEE ", 3), ("Other", 4),
            ("other", 4), (None, 5), ("Straße", 6), ("STRASSE", 7), ("x́", 8)]
    df = spark.createDataFrame(rows, "title string, id long")
    got = sorted(tuple(r) for r in A.duplicate_titles(df).collect())
    groups = {}
    for title, pid in rows:
        if title is not None:
            groups.setdefault(_key(title), set()).add(pid)
    expected = sorted((k, len(v), min(v), max(v)) for k, v in groups.items() if len(v) > 1)
    assert got == expected
    assert ("creme brulee", 3, 1, 3) in got and ("strasse", 2, 6, 7) in got


def test_duplicate_titles_on_tables(spark, odd_dir):
    from pyspark.sql import functions as F
    df = jobs.duplicate_titles(spark, odd_dir)
    assert df.columns == ["title_key", "n_products", "min_id", "max_id"]
    assert df.where(F.col("n_products") < 2).count() == 0


def test_salesrank_deciles_do_not_depend_on_blocks(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("catalog_product", "product_review")]
    _, rows = duck(small_dir, A.SALESRANK_VS_RATING_SQL)
    assert_same_rows(A.salesrank_vs_rating(*tables, ranks_per_task=100), rows)


@pytest.mark.parametrize("min_products", [1, 2, 3])
def test_crowds_are_compared_in_blocks(spark, monkeypatch, min_products):
    monkeypatch.setattr(C, "BLOCK", 7)
    pick = random.Random(min_products)
    # Invented visits: one crowded product and day, and a few that the same customers share.
    visits = [(f"c{k}", 1, date(2001, 1, 1)) for k in range(60)]
    visits += [(f"c{pick.randrange(60)}", pick.randint(2, 12), date(2001, 1, pick.randint(1, 3)))
               for _ in range(250)]
    met = {}
    for a, b in itertools.product(set(visits), repeat=2):
        if a[0] < b[0] and a[1:] == b[1:]:
            met.setdefault((a[0], b[0]), []).append(a[1:])
    expected = [(*pair, len({p for p, _ in on}), min(d for _, d in on), max(d for _, d in on))
                for pair, on in met.items() if len({p for p, _ in on}) >= min_products]
    df = spark.createDataFrame(visits + visits[:9] + [("c1", 3, None)],
                               "customer_id string, product_id long, review_date date")
    assert sorted(map(tuple, C.coordinated_reviewers(df, min_products).collect())) == sorted(expected)


def test_visits_set_aside_are_found_once(spark, small_dir, capsys):
    C.coordinated_reviewers(spark.read.parquet(f"{small_dir}/product_review.parquet")).explain()
    # One for each of the two directions in which a pair's visits are looked up.
    assert capsys.readouterr().out.count("LeftSemi") == 2


def test_visits_that_meet_nobody_leave_first(spark, monkeypatch):
    seen, most_crowded = [], C._most_crowded
    monkeypatch.setattr(C, "_most_crowded", lambda visits, crowds: seen.append(visits) or most_crowded(visits, crowds))
    day, other = date(2001, 1, 1), date(2001, 1, 2)
    # Invented visits: a and b meet on two products, c has its products and days to itself.
    shared = [(c, p, day) for c in "ab" for p in (1, 2)]
    alone = [("c", 1, other), ("c", 3, day), (None, 4, day), ("c", 4, day), ("c", None, day), ("b", None, day),
             ("a", 5, None), ("b", 5, None)]
    df = spark.createDataFrame(shared + shared[:2] + alone,
                               "customer_id string, product_id long, review_date date")
    assert C.coordinated_reviewers(df).collect() == [("a", "b", 2, day, day)]
    assert sorted(map(tuple, seen[0].collect())) == sorted(shared)
