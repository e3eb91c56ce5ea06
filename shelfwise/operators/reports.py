"""The dashboard reports and their whole-catalog variants.

Each report is a function of catalog DataFrames that returns a lazy
DataFrame.  Reports that pair reviews with products aggregate the reviews
per product first and join the much smaller per-product result, so a product
that holds a large share of all reviews never lands in one join task; the
final grouping then combines partial sums.  Means are carried as sum and
count and divided once at the end, never averaged twice.

The ``*_SQL`` constants state each report's result in plain SQL over the
stored tables; tests compare the DataFrame plans with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _mean(sum_col: str, count_col: str) -> F.Column:
    """sum / count as a double, NULL when nothing was counted."""
    return F.when(F.col(count_col) > 0,
                  F.col(sum_col).cast("double") / F.col(count_col))


def _helpful_per_product(review: DataFrame) -> DataFrame:
    return review.groupBy("product_id").agg(
        F.sum("helpful").alias("helpful_sum"),
        F.count("helpful").alias("helpful_n"),
    )


# ---------------------------------------------------------------- highlights

def _most_helpful_order():
    return [F.col("helpful").desc_nulls_first(), F.col("rating").desc_nulls_first(),
            F.col("customer_id").asc_nulls_last(), F.col("review_date").asc_nulls_last()]


def _lowest_rated_order():
    return [F.col("rating").asc_nulls_last(), F.col("helpful").desc_nulls_first(),
            F.col("customer_id").asc_nulls_last(), F.col("review_date").asc_nulls_last()]


HIGHLIGHT_COLUMNS = ["helpful", "rating", "product_id", "customer_id", "review_date"]


def review_highlights(review: DataFrame, product_id: int = 2, k: int = 5) -> DataFrame:
    """A product's k most helpful and k lowest-rated reviews, as two sections.

    Both sections are distributed top-k sorts over the product's rows; a
    review can appear in both.
    """
    rows = review.where(F.col("product_id") == F.lit(product_id)).select(*HIGHLIGHT_COLUMNS)
    most = rows.orderBy(*_most_helpful_order()).limit(k).withColumn(
        "section", F.lit("most_helpful"))
    low = rows.orderBy(*_lowest_rated_order()).limit(k).withColumn(
        "section", F.lit("lowest_rated"))
    return most.unionByName(low)


REVIEW_HIGHLIGHTS_SQL = """
(SELECT helpful, rating, product_id, customer_id, review_date, 'most_helpful' AS section
 FROM product_review WHERE product_id = 2
 ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST,
          customer_id ASC NULLS LAST, review_date ASC NULLS LAST LIMIT 5)
UNION ALL
(SELECT helpful, rating, product_id, customer_id, review_date, 'lowest_rated' AS section
 FROM product_review WHERE product_id = 2
 ORDER BY rating ASC NULLS LAST, helpful DESC NULLS FIRST,
          customer_id ASC NULLS LAST, review_date ASC NULLS LAST LIMIT 5)
"""


def review_highlights_all_products(review: DataFrame, k: int = 5) -> DataFrame:
    """The highlights report for every product at once.

    ``row_number() <= k`` over a product window lets the optimizer insert a
    per-partition group limit before the shuffle, so a product with a huge
    share of the reviews sends at most k rows per map task.
    """
    rows = review.select(*HIGHLIGHT_COLUMNS)
    by_product = Window.partitionBy("product_id")
    most = (rows.withColumn("_rn", F.row_number().over(by_product.orderBy(*_most_helpful_order())))
            .where(F.col("_rn") <= k).drop("_rn").withColumn("section", F.lit("most_helpful")))
    low = (rows.withColumn("_rn", F.row_number().over(by_product.orderBy(*_lowest_rated_order())))
           .where(F.col("_rn") <= k).drop("_rn").withColumn("section", F.lit("lowest_rated")))
    return most.unionByName(low)


REVIEW_HIGHLIGHTS_ALL_PRODUCTS_SQL = """
SELECT helpful, rating, product_id, customer_id, review_date, section FROM (
  SELECT *, 'most_helpful' AS section, row_number() OVER (PARTITION BY product_id
    ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST,
             customer_id ASC NULLS LAST, review_date ASC NULLS LAST) AS rn
  FROM product_review) WHERE rn <= 5
UNION ALL
SELECT helpful, rating, product_id, customer_id, review_date, section FROM (
  SELECT *, 'lowest_rated' AS section, row_number() OVER (PARTITION BY product_id
    ORDER BY rating ASC NULLS LAST, helpful DESC NULLS FIRST,
             customer_id ASC NULLS LAST, review_date ASC NULLS LAST) AS rn
  FROM product_review) WHERE rn <= 5
"""


# ------------------------------------------------------- better selling similar

def better_selling_similar(product: DataFrame, similar: DataFrame,
                           product_id: int = 2) -> DataFrame:
    """Products on a product's similar list with a strictly lower sales rank.

    Every product row with the id pairs with every link of that id, and every
    product row whose code matches; repeats give repeated rows.
    """
    p1 = (product.where(F.col("id") == F.lit(product_id))
          .select(F.col("id").alias("_p1_id"), F.col("salesrank").alias("_p1_rank")))
    links = similar.where(F.col("product_id") == F.lit(product_id)).select(
        F.col("product_id").alias("_src"), F.col("similar_asin").alias("_code"))
    sources = links.join(p1, links["_src"] == p1["_p1_id"])
    p2 = product.select("title", "id", "asin", "product_group", "salesrank")
    joined = sources.join(p2, (sources["_code"] == p2["asin"])
                          & (p2["salesrank"] < sources["_p1_rank"]))
    return joined.select("title", "id", "asin", "product_group", "salesrank")


BETTER_SELLING_SIMILAR_SQL = """
SELECT p2.title, p2.id, p2.asin, p2.product_group, p2.salesrank
FROM catalog_product p1
JOIN similar_link s ON s.product_id = p1.id
JOIN catalog_product p2 ON s.similar_asin = p2.asin
WHERE p1.id = 2 AND p2.salesrank < p1.salesrank
"""


def better_selling_similar_all(product: DataFrame, similar: DataFrame) -> DataFrame:
    """For every product, the listed similar products that sell better."""
    p1 = product.select(F.col("id").alias("product_id"),
                        F.col("salesrank").alias("product_salesrank")).where(
        F.col("product_salesrank").isNotNull())
    edges = similar.join(p1, "product_id")
    p2 = product.where(F.col("salesrank").isNotNull()).select(
        F.col("id").alias("similar_id"), F.col("asin").alias("_asin"),
        F.col("salesrank").alias("similar_salesrank"))
    joined = edges.join(p2, (edges["similar_asin"] == p2["_asin"])
                        & (p2["similar_salesrank"] < edges["product_salesrank"]))
    return joined.select("product_id", "product_salesrank", "similar_id",
                         F.col("_asin").alias("similar_asin"), "similar_salesrank")


BETTER_SELLING_SIMILAR_ALL_SQL = """
SELECT p1.id AS product_id, p1.salesrank AS product_salesrank, p2.id AS similar_id,
       p2.asin AS similar_asin, p2.salesrank AS similar_salesrank
FROM catalog_product p1
JOIN similar_link s ON s.product_id = p1.id
JOIN catalog_product p2 ON s.similar_asin = p2.asin
WHERE p2.salesrank < p1.salesrank
"""


# ---------------------------------------------------------------- daily rating

def daily_rating(product: DataFrame, review: DataFrame, product_id: int = 2) -> DataFrame:
    """Mean rating of one product's reviews per (title, day) with reviews.

    The product's reviews are reduced to one row per day before they meet
    the product rows, so the join and the final grouping stay tiny however
    many reviews the product has.
    """
    per_day = (review.where(F.col("product_id") == F.lit(product_id))
               .groupBy("product_id", "review_date")
               .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n")))
    titles = product.where(F.col("id") == F.lit(product_id)).select(
        F.col("id").alias("product_id"), "title")
    paired = per_day.join(titles, "product_id")
    return (paired.groupBy("title", "review_date")
            .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
            .select("title", "review_date", _mean("_sum", "_n").alias("avg_rating")))


DAILY_RATING_SQL = """
SELECT p.title, r.review_date, avg(r.rating) AS avg_rating
FROM catalog_product p JOIN product_review r ON r.product_id = p.id
WHERE p.id = 2
GROUP BY p.title, r.review_date
"""


def daily_rating_all_products(review: DataFrame) -> DataFrame:
    """Review count and mean rating per product and day."""
    return review.groupBy("product_id", "review_date").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"))


DAILY_RATING_ALL_PRODUCTS_SQL = """
SELECT product_id, review_date, count(*) AS review_count, avg(rating) AS avg_rating
FROM product_review GROUP BY product_id, review_date
"""


def daily_rating_calendar(review: DataFrame, product_id: int = 2) -> DataFrame:
    """One product's daily count and mean rating on every day of the data set.

    The calendar spans the first to the last review day of the whole table,
    so its size is bounded by the date range, not by the review count.
    """
    bounds = review.agg(F.min("review_date").alias("_lo"), F.max("review_date").alias("_hi"))
    calendar = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("review_date"))
    per_day = (review.where((F.col("product_id") == F.lit(product_id))
                            & F.col("review_date").isNotNull())
               .groupBy("review_date")
               .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")))
    return (calendar.join(per_day, "review_date", "left")
            .select("review_date",
                    F.coalesce("review_count", F.lit(0)).alias("review_count"),
                    "avg_rating"))


DAILY_RATING_CALENDAR_SQL = """
WITH b AS (SELECT min(review_date) AS lo, max(review_date) AS hi FROM product_review),
cal AS (SELECT CAST(d AS DATE) AS review_date
        FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
day AS (SELECT review_date, count(*) AS n, avg(rating) AS a FROM product_review
        WHERE product_id = 2 AND review_date IS NOT NULL GROUP BY review_date)
SELECT cal.review_date, coalesce(day.n, 0) AS review_count, day.a AS avg_rating
FROM cal LEFT JOIN day ON cal.review_date = day.review_date
"""


# ------------------------------------------------------------------ top sellers

def top_sellers_by_group(product: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers per product group by sales rank, ties kept.

    ``rank() <= k`` lets the optimizer cut each map partition to its own
    top-k per group before the shuffle.
    """
    candidates = product.where((F.col("salesrank") >= 1) & F.col("product_group").isNotNull())
    w = Window.partitionBy("product_group").orderBy(F.col("salesrank").asc())
    return (candidates.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") <= k)
            .select("product_group", "salesrank", "title"))


TOP_SELLERS_BY_GROUP_SQL = """
SELECT product_group, salesrank, title FROM (
  SELECT product_group, salesrank, title,
         rank() OVER (PARTITION BY product_group ORDER BY salesrank) AS r
  FROM catalog_product WHERE salesrank >= 1 AND product_group IS NOT NULL)
WHERE r <= 10
"""


# ------------------------------------------------------------ helpful rankings

def top_titles_by_helpfulness(product: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """The k titles whose reviews have the highest mean helpful count."""
    per_product = _helpful_per_product(review)
    titles = product.select(F.col("id").alias("product_id"), "title")
    per_title = (per_product.join(titles, "product_id").groupBy("title")
                 .agg(F.sum("helpful_sum").alias("_s"), F.sum("helpful_n").alias("_n")))
    return (per_title.select("title", _mean("_s", "_n").alias("avg_helpful"))
            .orderBy(F.col("avg_helpful").desc_nulls_first(), F.col("title").asc_nulls_last())
            .limit(k))


TOP_TITLES_BY_HELPFULNESS_SQL = """
SELECT p.title, avg(r.helpful) AS avg_helpful
FROM product_review r JOIN catalog_product p ON p.id = r.product_id
GROUP BY p.title
ORDER BY avg_helpful DESC NULLS FIRST, p.title ASC NULLS LAST LIMIT 10
"""


def top_categories_id_match(category: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """Category names by mean helpful count, joining category id to product id.

    This keeps the original dashboard's join of two unrelated id spaces on
    purpose, for parity; ``top_categories_positive`` is the meaningful
    version.
    """
    per_product = _helpful_per_product(review)
    names = category.select(F.col("id").alias("product_id"), "name")
    per_name = (per_product.join(names, "product_id").groupBy("name")
                .agg(F.sum("helpful_sum").alias("_s"), F.sum("helpful_n").alias("_n")))
    return (per_name.select("name", _mean("_s", "_n").alias("avg_helpful"))
            .orderBy(F.col("avg_helpful").desc_nulls_first(), F.col("name").asc_nulls_last())
            .limit(k))


TOP_CATEGORIES_ID_MATCH_SQL = """
SELECT c.name, avg(r.helpful) AS avg_helpful
FROM category_node c JOIN product_review r ON c.id = r.product_id
GROUP BY c.name
ORDER BY avg_helpful DESC NULLS FIRST, c.name ASC NULLS LAST LIMIT 5
"""


def top_products_positive(product: DataFrame, review: DataFrame, k: int = 10,
                          min_rating: int = 4) -> DataFrame:
    """The k catalog products whose positive reviews are most helpful on average."""
    positive = _helpful_per_product(review.where(F.col("rating") >= F.lit(min_rating)))
    titles = product.groupBy(F.col("id").alias("product_id")).agg(F.min("title").alias("title"))
    return (positive.join(titles, "product_id")
            .select(F.col("product_id").alias("id"), "title",
                    _mean("helpful_sum", "helpful_n").alias("avg_helpful"))
            .orderBy(F.col("avg_helpful").desc_nulls_first(), F.col("id").asc())
            .limit(k))


TOP_PRODUCTS_POSITIVE_SQL = """
WITH t AS (SELECT id, min(title) AS title FROM catalog_product GROUP BY id),
pos AS (SELECT product_id, avg(helpful) AS avg_helpful FROM product_review
        WHERE rating >= 4 GROUP BY product_id)
SELECT t.id, t.title, pos.avg_helpful FROM pos JOIN t ON t.id = pos.product_id
ORDER BY avg_helpful DESC NULLS FIRST, t.id ASC LIMIT 10
"""


def top_categories_positive(category: DataFrame, product_category: DataFrame,
                            review: DataFrame, k: int = 5, min_rating: int = 4) -> DataFrame:
    """The k categories whose products' positive reviews are most helpful.

    Reviews are reduced to per-product sums before they are fanned out over
    the distinct product-category links, so each review counts once per
    linked category without ever being copied.
    """
    positive = _helpful_per_product(review.where(F.col("rating") >= F.lit(min_rating)))
    links = product_category.select("product_id", "category_id").distinct()
    per_category = (positive.join(links, "product_id").groupBy("category_id")
                    .agg(F.sum("helpful_sum").alias("_s"), F.sum("helpful_n").alias("_n")))
    names = category.groupBy(F.col("id").alias("category_id")).agg(F.min("name").alias("name"))
    return (per_category.join(names, "category_id", "left")
            .select(F.col("category_id").alias("id"), "name",
                    _mean("_s", "_n").alias("avg_helpful"))
            .orderBy(F.col("avg_helpful").desc_nulls_first(), F.col("id").asc())
            .limit(k))


TOP_CATEGORIES_POSITIVE_SQL = """
WITH links AS (SELECT DISTINCT product_id, category_id FROM product_category),
names AS (SELECT id, min(name) AS name FROM category_node GROUP BY id),
agg AS (SELECT l.category_id, avg(r.helpful) AS avg_helpful
        FROM product_review r JOIN links l ON l.product_id = r.product_id
        WHERE r.rating >= 4 GROUP BY l.category_id)
SELECT agg.category_id AS id, names.name, agg.avg_helpful
FROM agg LEFT JOIN names ON names.id = agg.category_id
ORDER BY avg_helpful DESC NULLS FIRST, id ASC LIMIT 5
"""


# ------------------------------------------------------------- top reviewers

def top_reviewers_by_group(product: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most reviews in each product group.

    Reviews pair with every product row of their id (repeats count), the NULL
    group is its own group, and the customer id breaks ties.  Counting is a
    partial-then-final aggregation; the per-group ``row_number() <= k`` is cut
    to k rows per group in every map task before its shuffle.
    """
    groups = product.select(F.col("id").alias("product_id"), "product_group")
    counts = (review.select("product_id", "customer_id").join(groups, "product_id")
              .groupBy("product_group", "customer_id")
              .agg(F.count(F.lit(1)).alias("review_count")))
    w = Window.partitionBy("product_group").orderBy(F.col("review_count").desc(),
                                                    F.col("customer_id").asc())
    return (counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k)
            .select("product_group", "review_count", "customer_id"))


TOP_REVIEWERS_BY_GROUP_SQL = """
SELECT product_group, review_count, customer_id FROM (
  SELECT p.product_group, count(*) AS review_count, r.customer_id,
         row_number() OVER (PARTITION BY p.product_group
                            ORDER BY count(*) DESC, r.customer_id ASC) AS rn
  FROM product_review r JOIN catalog_product p ON p.id = r.product_id
  GROUP BY p.product_group, r.customer_id)
WHERE rn <= 10
"""
