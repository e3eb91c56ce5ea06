"""Customers who keep reviewing the same products on the same days.

Two customers meet on a product and day if both reviewed it then.  Pairs that meet on
several products are found without pairing up the crowds on popular ones: whoever meets
on two products also meets on one that is neither customer's most crowded, so each
customer's most crowded product is set aside first and only looked up for the pairs that
the others yield.  Most visits have a product and day to themselves; they meet nobody and
leave before anything else is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import dealt_out

# A task compares two blocks of about so many customers of one product and day.
BLOCK = 1000
MEETING = ["product_id", "review_date"]


def _shared_visits(review: DataFrame) -> DataFrame:
    """The different (customer_id, product_id, review_date) whose product and day come more than once."""
    visits = review.select("customer_id", *MEETING).dropna()
    shared = visits.groupBy(*MEETING).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*MEETING)
    # Both sides of the join are dealt out, so a crowd can be split there.
    return dealt_out(visits.join(dealt_out(shared), MEETING, "left_semi")).distinct().select(*visits.columns)


def _most_crowded(visits: DataFrame, crowds: DataFrame) -> DataFrame:
    """(customer_id, product_id): each customer's product with the most visits."""
    sized = visits.select("customer_id", "product_id").distinct().join(dealt_out(crowds), "product_id")
    return (sized.groupBy("customer_id").agg(F.max(F.struct("n_visits", "product_id")).alias("top"))
            .select("customer_id", "top.product_id"))


def _pairs_in_blocks(visits: DataFrame) -> DataFrame:
    """(a, b, product, day) for every two customers of ``visits`` who meet there.

    The customers of one product and day are dealt into blocks, and each pair of blocks is
    joined on its own, so no task gets a whole crowd.
    """
    sizes = visits.groupBy(*MEETING).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (dealt_out(visits).join(sizes.where("blocks > 1"), MEETING, "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("customer_id"), F.col("blocks")).cast("int")))
    first = placed.select(*MEETING, F.col("customer_id").alias("a"), F.col("block").alias("i"),
                          F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    second = placed.select(*MEETING, F.col("customer_id").alias("b"), F.col("block").alias("j"),
                           F.explode(F.sequence(F.lit(0), "block")).alias("i"))
    met = first.join(second, [*MEETING, "i", "j"]).where("i < j OR a < b")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *MEETING)


def coordinated_reviewers(review: DataFrame, min_products: int = 2) -> DataFrame:
    """Pairs of customers who meet on at least ``min_products`` products, and when.

    Each product counts once however often the two meet on it.  Rows without a date or id
    are left out, repeated rows add nothing, and ids compare exactly.
    """
    visits = _shared_visits(review).checkpoint()
    crowds = visits.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_visits"))
    left, aside = visits, visits.limit(0)
    for _ in range(min_products - 1):
        top = _most_crowded(left, crowds)
        # One join tells both parts apart, and they are stored together.
        marked = left.join(top.withColumn("is_top", F.lit(True)), ["customer_id", "product_id"], "left").checkpoint()
        aside = aside.unionByName(marked.where("is_top").select(*visits.columns))
        left = marked.where("is_top IS NULL").select(*visits.columns)
    met = _pairs_in_blocks(left).checkpoint()
    pairs = met.select("a", "b").distinct()

    def on_products_aside(one: str, other: str, visits_of_other: DataFrame) -> DataFrame:
        """Meetings of the found pairs on a product set aside for ``one`` of them."""
        theirs = aside.withColumnRenamed("customer_id", one)
        return (pairs.join(theirs, one)
                .join(visits_of_other.withColumnRenamed("customer_id", other), [other, *MEETING], "left_semi")
                .select("a", "b", *MEETING))

    met = (met.unionByName(on_products_aside("a", "b", visits))
           .unionByName(on_products_aside("b", "a", left)))
    # Dealt out, so no task holds sorted visits and its counts at once.
    per_product = dealt_out(met).groupBy("a", "b", "product_id").agg(
        F.min("review_date").alias("first"), F.max("review_date").alias("last"))
    return (per_product.groupBy(F.col("a").alias("customer_id"), F.col("b").alias("other_id"))
            .agg(F.count(F.lit(1)).alias("n_products"), F.min("first").alias("first_date"),
                 F.max("last").alias("last_date"))
            .where(F.col("n_products") >= min_products))


COORDINATED_REVIEWERS_SQL = """
WITH visits AS (SELECT DISTINCT customer_id, product_id, review_date FROM product_review
                WHERE review_date IS NOT NULL)
SELECT a.customer_id, b.customer_id AS other_id, count(DISTINCT a.product_id) AS n_products,
       min(a.review_date) AS first_date, max(a.review_date) AS last_date
FROM visits a JOIN visits b USING (product_id, review_date)
WHERE a.customer_id < b.customer_id
GROUP BY ALL HAVING count(DISTINCT a.product_id) >= 2
"""
