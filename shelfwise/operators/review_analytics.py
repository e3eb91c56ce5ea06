"""Review analytics: per-product and per-reviewer summaries, group trends,
rating spreads, trailing means, cohorts and data-quality listings.

Joins of reviews with products go through the distinct (id, product_group)
pairs of the product table after the reviews have been reduced per product
where the result allows it, so a product holding a large share of reviews
never concentrates in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _mean(sum_col: str, count_col: str) -> F.Column:
    return F.when(F.col(count_col) > 0, F.col(sum_col).cast("double") / F.col(count_col))


def _group_pairs(product: DataFrame) -> DataFrame:
    """Distinct (product_id, product_group) pairs; NULL groups kept."""
    return product.select(F.col("id").alias("product_id"), "product_group").distinct()


# ------------------------------------------------------------------ summaries

def product_review_summary(review: DataFrame) -> DataFrame:
    """One row per reviewed product: volume, reviewers, rating, votes, dates."""
    return review.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).alias("total_votes"),
        F.coalesce(F.sum("helpful"), F.lit(0)).alias("total_helpful"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT product_id, count(*) AS n_reviews, count(DISTINCT customer_id) AS n_customers,
       avg(rating) AS avg_rating, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       coalesce(sum(helpful), 0)::BIGINT AS total_helpful,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM product_review GROUP BY product_id
"""


def reviewer_activity(review: DataFrame) -> DataFrame:
    """One row per customer id (exact text): volume, products, rating, period."""
    return review.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("product_id").alias("n_products"),
        F.avg("rating").alias("avg_rating"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


REVIEWER_ACTIVITY_SQL = """
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       avg(rating) AS avg_rating, min(review_date) AS first_date, max(review_date) AS last_date
FROM product_review GROUP BY customer_id
"""


def helpfulness_by_rating(review: DataFrame) -> DataFrame:
    """Votes, helpful votes and their ratio at each star rating."""
    rows = review.where(F.col("votes").isNotNull() & F.col("helpful").isNotNull())
    agg = rows.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("votes").alias("total_votes"),
        F.sum("helpful").alias("total_helpful"))
    return agg.withColumn("helpful_ratio", _mean("total_helpful", "total_votes"))


HELPFULNESS_BY_RATING_SQL = """
SELECT rating, count(*) AS n_reviews, sum(votes)::BIGINT AS total_votes,
       sum(helpful)::BIGINT AS total_helpful,
       CASE WHEN sum(votes) <> 0 THEN sum(helpful)::DOUBLE / sum(votes) END AS helpful_ratio
FROM product_review WHERE votes IS NOT NULL AND helpful IS NOT NULL GROUP BY rating
"""


# ------------------------------------------------------------- group trends

def monthly_rating_by_group(product: DataFrame, review: DataFrame) -> DataFrame:
    """Review count and mean rating per product group and calendar month."""
    per_product = (review.where(F.col("review_date").isNotNull())
                   .groupBy("product_id", F.trunc("review_date", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
                        F.count("rating").alias("_c")))
    per_group = (per_product.join(_group_pairs(product), "product_id")
                 .groupBy("product_group", "month")
                 .agg(F.sum("_n").alias("n_reviews"), F.sum("_s").alias("_s"),
                      F.sum("_c").alias("_c")))
    return per_group.select("product_group", "month", "n_reviews",
                            _mean("_s", "_c").alias("avg_rating"))


MONTHLY_RATING_BY_GROUP_SQL = """
WITH g AS (SELECT DISTINCT id, product_group FROM catalog_product)
SELECT g.product_group, CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       count(*) AS n_reviews, avg(r.rating) AS avg_rating
FROM product_review r JOIN g ON g.id = r.product_id
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2
"""


def rating_distribution_by_group(product: DataFrame, review: DataFrame) -> DataFrame:
    """Count and share of each rating value within each product group."""
    per_product = review.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    per_group = (per_product.join(_group_pairs(product), "product_id")
                 .groupBy("product_group", "rating").agg(F.sum("_n").alias("n_reviews")))
    total = F.sum("n_reviews").over(Window.partitionBy("product_group"))
    return per_group.withColumn("share", F.col("n_reviews").cast("double") / total)


RATING_DISTRIBUTION_BY_GROUP_SQL = """
WITH g AS (SELECT DISTINCT id, product_group FROM catalog_product),
c AS (SELECT g.product_group, r.rating, count(*) AS n_reviews
      FROM product_review r JOIN g ON g.id = r.product_id GROUP BY 1, 2)
SELECT product_group, rating, n_reviews,
       n_reviews::DOUBLE / sum(n_reviews) OVER (PARTITION BY product_group) AS share
FROM c
"""


def reviewer_group_affinity(product: DataFrame, review: DataFrame) -> DataFrame:
    """How each reviewer's reviews split across product groups.

    The share's denominator is a window over one customer's groups, whose
    number is bounded by the number of product groups.
    """
    per_pair = review.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (per_pair.join(_group_pairs(product), "product_id")
              .groupBy("customer_id", "product_group").agg(F.sum("_n").alias("n_reviews")))
    total = F.sum("n_reviews").over(Window.partitionBy("customer_id"))
    return counts.withColumn("share", F.col("n_reviews").cast("double") / total)


REVIEWER_GROUP_AFFINITY_SQL = """
WITH g AS (SELECT DISTINCT id, product_group FROM catalog_product),
c AS (SELECT r.customer_id, g.product_group, count(*) AS n_reviews
      FROM product_review r JOIN g ON g.id = r.product_id GROUP BY 1, 2)
SELECT customer_id, product_group, n_reviews,
       n_reviews::DOUBLE / sum(n_reviews) OVER (PARTITION BY customer_id) AS share
FROM c
"""


# ---------------------------------------------------------- trailing means

def rolling_rating_30d(review: DataFrame, days: int = 30) -> DataFrame:
    """Per product and review day, count and mean rating of the trailing days.

    Reviews are first reduced to one row per product and day, so the window
    of the busiest product holds at most one row per calendar day.
    """
    per_day = (review.where(F.col("review_date").isNotNull())
               .groupBy("product_id", "review_date")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
                    F.count("rating").alias("_c"))
               .withColumn("_day", F.unix_date("review_date")))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return per_day.select(
        "product_id", "review_date",
        F.sum("_n").over(w).alias("n_30d"),
        F.sum("_s").over(w).alias("_s"),
        F.sum("_c").over(w).alias("_c"),
    ).select("product_id", "review_date", "n_30d", _mean("_s", "_c").alias("avg_30d"))


ROLLING_RATING_30D_SQL = """
WITH d AS (SELECT product_id, review_date, count(*) AS n, sum(rating) AS s, count(rating) AS c
           FROM product_review WHERE review_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT product_id, review_date,
        sum(n) OVER win AS n_30d, sum(s) OVER win AS s, sum(c) OVER win AS c
      FROM d WINDOW win AS (PARTITION BY product_id ORDER BY review_date
                            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
SELECT product_id, review_date, n_30d::BIGINT AS n_30d,
       CASE WHEN c > 0 THEN s::DOUBLE / c END AS avg_30d
FROM w
"""


# ------------------------------------------------------------------- cohorts

def reviewer_cohort_retention(review: DataFrame) -> DataFrame:
    """Monthly reviewer cohorts and how many come back in each later month."""
    months = (review.where(F.col("review_date").isNotNull())
              .select("customer_id", F.trunc("review_date", "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "customer_id")
              .withColumn("months_after",
                          ((F.year("month") - F.year("cohort")) * 12
                           + F.month("month") - F.month("cohort")).cast("int"))
              .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select("cohort", "months_after", "cohort_size", "active")


REVIEWER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', review_date) AS DATE) AS month
           FROM product_review WHERE review_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort, CAST((year(m.month) - year(c.cohort)) * 12
                            + month(m.month) - month(c.cohort) AS INTEGER) AS months_after,
             count(*) AS active
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort, a.months_after, s.cohort_size, a.active FROM a JOIN s USING (cohort)
"""


# -------------------------------------------------------------- quality lists

REVIEW_COLUMNS = ["rating", "votes", "review_date", "helpful", "product_id", "customer_id"]


def duplicate_reviews(review: DataFrame) -> DataFrame:
    """Reviews stored more than once with identical values (NULL equals NULL)."""
    return (review.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_REVIEWS_SQL = """
SELECT rating, votes, review_date, helpful, product_id, customer_id, count(*) AS copies
FROM product_review GROUP BY ALL HAVING count(*) > 1
"""


def products_without_reviews(product: DataFrame, review: DataFrame) -> DataFrame:
    """Catalog product ids that no review refers to, with their smallest title."""
    products = product.groupBy("id").agg(F.min("title").alias("title"))
    reviewed = review.select(F.col("product_id").alias("id")).distinct()
    return products.join(reviewed, "id", "left_anti")


PRODUCTS_WITHOUT_REVIEWS_SQL = """
SELECT id, min(title) AS title FROM catalog_product
WHERE id NOT IN (SELECT product_id FROM product_review WHERE product_id IS NOT NULL)
GROUP BY id
"""


def dangling_similar_targets(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Similar-product codes that match no catalog code, with link counts."""
    codes = product.where(F.col("asin").isNotNull()).select(
        F.col("asin").alias("similar_asin")).distinct()
    # Counted before the join, a code that many products list is one row in it.
    per_pair = similar.groupBy("similar_asin", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_pair.groupBy("similar_asin").agg(
        F.sum("_n").alias("n_links"), F.count("product_id").alias("n_products"))
    return per_code.join(codes, "similar_asin", "left_anti")


DANGLING_SIMILAR_TARGETS_SQL = """
SELECT similar_asin, count(*) AS n_links, count(DISTINCT product_id) AS n_products
FROM similar_link
WHERE similar_asin NOT IN (SELECT asin FROM catalog_product WHERE asin IS NOT NULL)
GROUP BY similar_asin
"""


def _loose_id(col: F.Column) -> F.Column:
    """Trim surrounding white space and upper-case ASCII letters only."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def customer_id_near_matches(review: DataFrame, customer: DataFrame) -> DataFrame:
    """Review customer ids with no exact reviewer but a loose-form match."""
    used = review.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    known = customer.select(F.col("id").alias("customer_id")).distinct()
    unmatched = used.join(known, "customer_id", "left_anti").withColumn(
        "_loose", _loose_id(F.col("customer_id")))
    loose_known = (customer.select(_loose_id(F.col("id")).alias("_loose"), "id")
                   .groupBy("_loose").agg(F.min("id").alias("matched_id")))
    return unmatched.join(loose_known, "_loose").select("customer_id", "matched_id", "n_reviews")


CUSTOMER_ID_NEAR_MATCHES_SQL = """
WITH used AS (SELECT customer_id, count(*) AS n_reviews FROM product_review GROUP BY 1),
unmatched AS (SELECT * FROM used WHERE customer_id NOT IN (SELECT id FROM reviewer)),
lk AS (SELECT upper(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS loose, min(id) AS matched_id
       FROM reviewer GROUP BY 1)
SELECT u.customer_id, lk.matched_id, u.n_reviews
FROM unmatched u JOIN lk ON upper(regexp_replace(u.customer_id, '^\\s+|\\s+$', '', 'g')) = lk.loose
"""


def duplicate_titles(product: DataFrame) -> DataFrame:
    """Title keys shared by two or more distinct product ids.

    The key ignores case, accents and spacing; products sharing one are
    candidate duplicates for review.
    """
    from shelfwise.functions.text import title_key

    keyed = (product.where(F.col("title").isNotNull())
             .select(title_key(F.col("title")).alias("title_key"), "id")
             .where(F.col("id").isNotNull()))
    per_key = keyed.groupBy("title_key").agg(
        F.countDistinct("id").alias("n_products"), F.min("id").alias("min_id"),
        F.max("id").alias("max_id"))
    return per_key.where(F.col("n_products") >= 2)


# ------------------------------------------------------------ review studies

def reviewer_rating_bias(review: DataFrame, min_reviews: int = 5) -> DataFrame:
    """How far each customer's ratings sit from the products' mean ratings.

    ``bias`` is the mean difference (positive for lenient customers), ``mean_distance``
    the mean without signs.  Equal ratings are counted first, which keeps the join
    with the product means small for a product that many customers rated.
    """
    rated = review.where(F.col("rating").isNotNull())
    means = rated.groupBy("product_id").agg(F.avg("rating").alias("_mean"))
    counts = rated.groupBy("product_id", "customer_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    off = F.col("rating") - F.col("_mean")
    sums = counts.join(means, "product_id").groupBy("customer_id").agg(
        F.sum("_n").alias("n_ratings"), F.sum(off * F.col("_n")).alias("_bias"),
        F.sum(F.abs(off) * F.col("_n")).alias("_distance"))

    def share(total: str) -> F.Column:
        value = F.col(total) / F.col("n_ratings")
        return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)

    return sums.where(F.col("n_ratings") >= min_reviews).select(
        "customer_id", "n_ratings", share("_bias").alias("bias"),
        share("_distance").alias("mean_distance"))


REVIEWER_RATING_BIAS_SQL = """
WITH r AS (SELECT customer_id, rating - avg(rating) OVER (PARTITION BY product_id) AS off
           FROM product_review WHERE rating IS NOT NULL),
c AS (SELECT customer_id, count(*) AS n_ratings, avg(off) AS b, avg(abs(off)) AS d
      FROM r GROUP BY customer_id HAVING count(*) >= 5)
SELECT customer_id, n_ratings, CASE WHEN abs(b) < 1e-9 THEN 0.0 ELSE b END AS bias,
       CASE WHEN d < 1e-9 THEN 0.0 ELSE d END AS mean_distance
FROM c
"""


def review_bursts(review: DataFrame, factor: int = 5, min_reviews: int = 3) -> DataFrame:
    """Days on which a product got far more reviews than its trailing 30-day daily mean.

    Days without reviews count as zero, so after 30 empty days ``min_reviews`` alone
    decides.  The window runs over one row per product and day.
    """
    daily = review.where(F.col("review_date").isNotNull()).groupBy(
        "product_id", "review_date").agg(F.count(F.lit(1)).alias("n_reviews"))
    before = Window.partitionBy("product_id").orderBy(F.unix_date("review_date")).rangeBetween(-30, -1)
    counted = daily.withColumn("_before", F.coalesce(F.sum("n_reviews").over(before), F.lit(0)))
    return counted.where((F.col("n_reviews") >= min_reviews)
                         & (30 * F.col("n_reviews") >= factor * F.col("_before"))).select(
        "product_id", "review_date", "n_reviews", (F.col("_before") / 30).alias("trailing_mean"))


REVIEW_BURSTS_SQL = """
WITH d AS (SELECT product_id, review_date, count(*) AS n_reviews FROM product_review
           WHERE review_date IS NOT NULL GROUP BY ALL),
b AS (SELECT a.product_id, a.review_date, a.n_reviews, coalesce(sum(p.n_reviews), 0) AS n_before
      FROM d a LEFT JOIN d p ON p.product_id = a.product_id
       AND p.review_date < a.review_date AND p.review_date >= a.review_date - 30
      GROUP BY ALL)
SELECT product_id, review_date, n_reviews, CAST(n_before AS DOUBLE) / 30 AS trailing_mean
FROM b WHERE n_reviews >= 3 AND 30 * n_reviews >= 5 * n_before
"""


def rating_before_review(review: DataFrame) -> DataFrame:
    """Every dated review with the review count and mean rating that its product and
    its customer had up to the day before.

    Shows whether earlier ratings sway later ones.  Running totals go over one row per
    day, and reviews find theirs by product or customer and day, so a product with a
    large share of all reviews is spread over its days.
    """
    dated = review.where(F.col("review_date").isNotNull()).select(
        "product_id", "customer_id", "review_date", "rating")

    def earlier(key: str, prefix: str) -> DataFrame:
        daily = dated.groupBy(key, "review_date").agg(
            F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
            F.sum("rating").alias("_sum"))
        before = Window.partitionBy(key).orderBy("review_date").rowsBetween(
            Window.unboundedPreceding, -1)
        totals = daily.select(key, "review_date", *(
            F.sum(c).over(before).alias(c) for c in ("_n", "_rated", "_sum")))
        return totals.select(key, "review_date", F.coalesce("_n", F.lit(0)).alias(f"{prefix}_reviews"),
                             _mean("_sum", "_rated").alias(f"{prefix}_avg"))

    return (dated.join(earlier("product_id", "product"), ["product_id", "review_date"])
            .join(earlier("customer_id", "customer"), ["customer_id", "review_date"])
            .select("product_id", "customer_id", "review_date", "rating", "product_reviews",
                    "product_avg", "customer_reviews", "customer_avg"))


RATING_BEFORE_REVIEW_SQL = """
SELECT product_id, customer_id, review_date, rating,
       count(*) OVER p AS product_reviews, avg(rating) OVER p AS product_avg,
       count(*) OVER c AS customer_reviews, avg(rating) OVER c AS customer_avg
FROM product_review WHERE review_date IS NOT NULL
WINDOW p AS (PARTITION BY product_id ORDER BY review_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       c AS (PARTITION BY customer_id ORDER BY review_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def salesrank_vs_rating(product: DataFrame, review: DataFrame, ranks_per_task: int = 1 << 16) -> DataFrame:
    """Review count and mean rating of each product group's sales-rank tenths.

    Decile 1 sells best; equal ranks share a decile.  Products are first added up by
    rank.  How many sell better is then a running total in blocks of ``ranks_per_task``
    ranks, so that no task needs to order a whole group.
    """
    per_product = review.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"))
    ranks = (product.where((F.col("salesrank") >= 1) & F.col("id").isNotNull())
             .groupBy("product_group", "id").agg(F.min("salesrank").alias("salesrank"))
             .join(per_product, F.col("id") == F.col("product_id"), "left")
             .groupBy("product_group", "salesrank").agg(
                 F.count(F.lit(1)).alias("_n"), F.sum("_reviews").alias("_reviews"),
                 F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"))
             .withColumn("_block", F.floor(F.col("salesrank") / ranks_per_task)))
    group = Window.partitionBy("product_group")
    blocks = ranks.groupBy("product_group", "_block").agg(F.sum("_n").alias("_n")).select(
        F.col("product_group").alias("_g"), F.col("_block").alias("_b"),
        F.sum("_n").over(group).alias("_all"),
        (F.sum("_n").over(group.orderBy("_block")) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("product_group", "_block").orderBy("salesrank")
    return (ranks.withColumn("_inside", F.sum("_n").over(inside))
            .join(blocks, F.col("product_group").eqNullSafe(F.col("_g")) & (F.col("_block") == F.col("_b")))
            .withColumn("decile", (F.expr("10 * (_before + _inside - _n) div _all") + 1).cast("int"))
            .groupBy("product_group", "decile").agg(
                F.sum("_n").alias("n_products"), F.min("salesrank").alias("min_salesrank"),
                F.max("salesrank").alias("max_salesrank"),
                F.coalesce(F.sum("_reviews"), F.lit(0)).alias("n_reviews"),
                F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"))
            .withColumn("avg_rating", _mean("_sum", "_rated")).drop("_rated", "_sum"))


SALESRANK_VS_RATING_SQL = """
WITH p AS (SELECT product_group, id, min(salesrank) AS salesrank FROM catalog_product
           WHERE salesrank >= 1 GROUP BY ALL),
d AS (SELECT *, (10 * (rank() OVER (PARTITION BY product_group ORDER BY salesrank) - 1))
                // count(*) OVER (PARTITION BY product_group) + 1 AS decile FROM p),
r AS (SELECT product_id, count(*) AS n, count(rating) AS rated, sum(rating) AS total
      FROM product_review GROUP BY 1)
SELECT product_group, CAST(decile AS INTEGER) AS decile, count(*) AS n_products,
       min(salesrank) AS min_salesrank, max(salesrank) AS max_salesrank,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
       CAST(sum(total) AS DOUBLE) / nullif(sum(rated), 0) AS avg_rating
FROM d LEFT JOIN r ON product_id = id GROUP BY ALL
"""
