"""One self-contained document per product, for a search index or a shop page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.category import category_lineage
from shelfwise.operators.repair import one_per_key
from shelfwise.sources.tables import Catalog

DOCUMENT_SCHEMA = ("id bigint, title string, asin string, product_group string, salesrank bigint, "
                   "categories array<string>, similar_ids array<bigint>, n_reviews bigint, "
                   "avg_rating double, last_review date")


def product_documents(catalog: Catalog) -> DataFrame:
    """Each product id with its category paths, similar products and review totals.

    Where an id has several rows, the one with the smallest code counts, then title, group
    and rank.  Categories that reach no root have no path, and similar codes that no
    product has are left out.  Every table is summed up per product before it is joined, so
    no step gathers a product's reviews.
    """
    products = one_per_key(catalog.product.where("id IS NOT NULL"), ["id"],
                           ["asin", "title", "product_group", "salesrank"])
    paths = category_lineage(catalog.category).where("path IS NOT NULL").select(
        F.col("id").alias("category_id"), "path")
    categories = (catalog.product_category.distinct().join(paths, "category_id")
                  .groupBy(F.col("product_id").alias("id")).agg(F.sort_array(F.collect_set("path")).alias("categories")))
    codes = catalog.product.select(F.col("asin").alias("similar_asin"), F.col("id").alias("similar_id")).distinct()
    similar = (catalog.similar.distinct().join(codes, "similar_asin").where("similar_id <> product_id")
               .groupBy(F.col("product_id").alias("id"))
               .agg(F.sort_array(F.collect_set("similar_id")).alias("similar_ids")))
    reviews = catalog.review.groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
        F.max("review_date").alias("last_review"))
    joined = products.join(categories, "id", "left").join(similar, "id", "left").join(reviews, "id", "left")
    return joined.select(
        "id", "title", "asin", "product_group", "salesrank",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.coalesce("similar_ids", F.array().cast("array<bigint>")).alias("similar_ids"),
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "avg_rating", "last_review")
