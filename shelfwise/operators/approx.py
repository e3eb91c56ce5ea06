"""Approximate aggregates for very large review sets.

* distinct reviewers per group: HyperLogLog++ (``approx_count_distinct``);
* sales-rank quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heaviest reviewers: a frequent-items sketch (``approx_top_k``);
* products with overlapping reviewer sets: only those that share one of their
  least active reviewers are compared, by their exact Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.skew import dealt_out
from shelfwise.session import checkpoint_root


def approx_distinct_reviewers_by_group(product: DataFrame, review: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer ids per product group (NULL group kept)."""
    groups = product.select(F.col("id").alias("product_id"), "product_group").distinct()
    pairs = review.select("product_id", "customer_id").join(groups, "product_id")
    return pairs.groupBy("product_group").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_reviewers"))


def approx_salesrank_quantiles_by_group(product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate 25/50/75/99th sales-rank percentiles per group."""
    ranked = product.where(F.col("salesrank").isNotNull())
    q = F.percentile_approx("salesrank", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = ranked.groupBy("product_group").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("product_group", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                              for i, name in enumerate(["p25", "p50", "p75", "p99"])])


# ----------------------------------------------------------- heavy hitters

def approx_top_reviewers(review: DataFrame, k: int = 100, budget_per_k: int = 100) -> DataFrame:
    """Up to k heaviest customer ids with estimated review counts.

    One pass with ``k * budget_per_k`` counters in each task, merged at the end.
    """
    top = review.agg(F.expr(f"approx_top_k(customer_id, {k}, {k * budget_per_k})").alias("_top"))
    return top.select(F.inline("_top")).where("item IS NOT NULL").select(
        F.col("item").alias("customer_id"), F.col("count").cast("bigint").alias("est_count"))


# ------------------------------------------------- overlapping reviewer sets

ROUNDING = 1e-9


def _reviewer_sets(review: DataFrame, min_reviewers: int, threshold: float) -> DataFrame:
    """(product_id, customer_id, n) of products that have another of a like enough size."""
    pairs = review.select("product_id", "customer_id").dropna().distinct()
    sizes = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_reviewers)
    # One row per set size that occurs, so this order is a short one.
    by_size = Window.orderBy("n")
    alike = (sizes.groupBy("n").agg(F.count(F.lit(1)).alias("products"))
             .withColumns({"below": F.lag("n").over(by_size), "above": F.lead("n").over(by_size)})
             .where((F.col("products") > 1) | (F.col("below") >= threshold * F.col("n") - ROUNDING)
                    | (F.col("n") >= threshold * F.col("above") - ROUNDING)))
    return pairs.join(sizes.join(alike.select("n"), "n"), "product_id").select("product_id", "customer_id", "n")


def candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """(a, b, na, nb) of sets that may be similar enough; ``a`` is not the larger one.

    Each product's reviewers are put in one common order, those with the fewest products
    first.  Two similar sets share a reviewer among the first few of both, so only products
    that meet there are compared, and customers who review everything bring hardly any
    together.  A pair goes if the reviewers left in the order can't make up the overlap that
    it needs.
    """
    activity = dealt_out(members.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_products")))
    order = Window.partitionBy("product_id").orderBy("_products", "customer_id")
    first = (members.join(activity, "customer_id").withColumn("pos", F.row_number().over(order))
             .where(F.col("pos") <= F.col("n") - F.ceil(threshold * F.col("n") - ROUNDING) + 1))
    one = first.select("customer_id", F.col("product_id").alias("a"), F.col("n").alias("na"), F.col("pos").alias("pa"))
    other = first.select("customer_id", F.col("product_id").alias("b"), F.col("n").alias("nb"),
                         F.col("pos").alias("pb"))
    smaller = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    needed = threshold / (1 + threshold) * (F.col("na") + F.col("nb")) - ROUNDING
    return (one.join(other, "customer_id")
            .where(smaller & (F.col("na") >= threshold * F.col("nb") - ROUNDING))
            .groupBy("a", "b", "na", "nb")
            .agg(F.count(F.lit(1)).alias("met"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
            .where(F.col("met") + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) >= needed)
            .select("a", "b", "na", "nb"))


def approx_similar_by_reviewers(review: DataFrame, threshold: float = 0.5,
                                min_reviewers: int = 5) -> DataFrame:
    """Product pairs whose reviewer sets have Jaccard similarity >= threshold.

    The overlap of every candidate pair is counted in full.
    """
    checkpoint_root(review.sparkSession)
    members = _reviewer_sets(review, min_reviewers, threshold).checkpoint()
    candidates = candidate_pairs(members, threshold)
    shared = (candidates.join(members.select(F.col("product_id").alias("a"), "customer_id"), "a")
              .join(members.select(F.col("product_id").alias("b"), "customer_id"), ["b", "customer_id"])
              .groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("inter")))
    jaccard = F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))
    return (shared.select(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_id"),
                          jaccard.cast("double").alias("est_jaccard"))
            .where(F.col("est_jaccard") >= F.lit(threshold)))
