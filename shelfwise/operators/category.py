"""The category tree: lineage to the root, roll-ups and per-category rankings.

Joins with the category table carry no broadcast hint: Spark broadcasts it
when its measured size is under the broadcast threshold (adaptive execution
re-decides at run time) and shuffles it otherwise, so a large tree still
works.  Walking parent links is iterative: each
round moves every unfinished node one link up and settles nodes that reach
a root, a missing parent or a node already on their chain (a loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

LINEAGE_SCHEMA = "id bigint, root_id bigint, depth int, path string, status string"


def category_nodes(category: DataFrame) -> DataFrame:
    """One row per id: the row with the smallest name (NULL last), then the
    smallest parent_id."""
    best = F.min(F.struct(F.col("name").isNull().alias("_nn"), "name",
                          F.col("parent_id").isNull().alias("_pn"), "parent_id"))
    return (category.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
            .select("id", F.col("b.name").alias("name"), F.col("b.parent_id").alias("parent_id")))


def lineage_chains(category: DataFrame) -> DataFrame:
    """Every node with its chain of ids from itself up (``ids``) and status.

    ``ids`` runs node, parent, ..., root for ``ok`` nodes; for ``dangling``
    and ``loop`` nodes it holds the chain walked before the break.
    """
    nodes = category_nodes(category).select(
        F.col("id").alias("_p"), F.col("name").alias("_pname"),
        F.col("parent_id").alias("_pparent"))
    state = category_nodes(category).select(
        "id", "parent_id", F.array("id").alias("ids"),
        F.array(F.coalesce("name", F.lit(""))).alias("names"),
        F.lit(None).cast("string").alias("status"))
    checkpoint_root(state.sparkSession)
    state = state.checkpoint(eager=True)
    done = None
    while True:
        settled = state.where(F.col("status").isNotNull())
        done = settled if done is None else done.unionByName(settled)
        active = state.where(F.col("status").isNull())
        if active.limit(1).count() == 0:
            break
        j = active.join(nodes, active["parent_id"] == nodes["_p"], "left")
        status = (F.when(F.col("parent_id").isNull(), "ok")
                  .when(F.col("_p").isNull(), "dangling")
                  .when(F.array_contains("ids", F.col("parent_id")), "loop"))
        moved = j.select(
            "id",
            F.when(status.isNull(), F.col("_pparent")).otherwise(F.col("parent_id")).alias("parent_id"),
            F.when(status.isNull(), F.concat("ids", F.array("_p"))).otherwise(F.col("ids")).alias("ids"),
            F.when(status.isNull(), F.concat("names", F.array(F.coalesce("_pname", F.lit("")))))
            .otherwise(F.col("names")).alias("names"),
            status.alias("status"))
        state = moved.checkpoint(eager=True)
    return done


def category_lineage(category: DataFrame) -> DataFrame:
    """Per node: root_id, depth and root-to-node name path; NULL unless ok."""
    chains = lineage_chains(category)
    ok = F.col("status") == "ok"
    return chains.select(
        "id",
        F.when(ok, F.element_at("ids", -1)).alias("root_id"),
        F.when(ok, F.size("ids") - 1).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse("names"), "|")).alias("path"),
        "status")


def category_review_rollup(category: DataFrame, product_category: DataFrame,
                           review: DataFrame) -> DataFrame:
    """Products, reviews and mean rating per category, descendants included.

    Reviews are reduced per product before meeting the (category, product)
    membership pairs, and memberships are made distinct first, so each
    review counts once per category however many descendants link it.
    """
    chains = lineage_chains(category)
    closure = chains.select(
        F.col("id").alias("category_id"),
        F.explode(F.when(F.col("status") == "ok", F.col("ids")).otherwise(F.array("id")))
        .alias("ancestor"))
    links = product_category.select("product_id", "category_id").distinct()
    members = (links.join(closure, "category_id")
               .select("ancestor", "product_id").distinct())
    per_product = review.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.count("rating").alias("_c"))
    per_category = (members.join(per_product, "product_id", "left")
                    .groupBy("ancestor").agg(
                        F.count(F.lit(1)).alias("n_products"),
                        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_reviews"),
                        F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    nodes = chains.select("id")
    out = nodes.join(per_category.withColumnRenamed("ancestor", "id"), "id", "left")
    return out.select(
        "id", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c")).alias("avg_rating"))


def top_sellers_by_category(product: DataFrame, product_category: DataFrame,
                            k: int = 10) -> DataFrame:
    """Best sellers per linked category by sales rank, ties kept.

    ``rank() <= k`` is cut to k candidates per category in each map task
    before the shuffle, so a category holding most products stays cheap.
    """
    links = product_category.select("category_id", "product_id").distinct()
    ranks = product.where(F.col("salesrank") >= 1).select(
        F.col("id").alias("product_id"), "salesrank")
    candidates = links.join(ranks, "product_id").select(
        "category_id", "product_id", "salesrank").distinct()
    w = Window.partitionBy("category_id").orderBy(F.col("salesrank").asc())
    return (candidates.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


TOP_SELLERS_BY_CATEGORY_SQL = """
WITH c AS (SELECT DISTINCT l.category_id, p.id AS product_id, p.salesrank
           FROM (SELECT DISTINCT product_id, category_id FROM product_category) l
           JOIN catalog_product p ON p.id = l.product_id WHERE p.salesrank >= 1)
SELECT * FROM (SELECT category_id, product_id, salesrank,
               CAST(rank() OVER (PARTITION BY category_id ORDER BY salesrank) AS INTEGER) AS rank
               FROM c) WHERE rank <= 10
"""
