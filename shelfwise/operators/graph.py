"""Algorithms on the product similarity graph.

Vertices are the distinct catalog product ids.  A similarity link of
product p names a code; it points at every product whose code matches
exactly.  The iterative algorithms keep the whole graph in DataFrames: the
driver only loops over rounds and reads one or two numbers per round, and
each round's state is checkpointed to the shared checkpoint folder so that
lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.skew import dealt_out
from shelfwise.session import checkpoint_root

DAMPING = 0.85


def vertices(product: DataFrame) -> DataFrame:
    return product.where(F.col("id").isNotNull()).select("id").distinct()


def directed_edges(product: DataFrame, similar: DataFrame, keep_self: bool = False) -> DataFrame:
    """Distinct (src, dst) pairs between vertices, resolved through codes."""
    verts = vertices(product).withColumnRenamed("id", "src")
    targets = product.where(F.col("id").isNotNull() & F.col("asin").isNotNull()).select(
        F.col("asin").alias("similar_asin"), F.col("id").alias("dst")).distinct()
    links = similar.select(F.col("product_id").alias("src"), "similar_asin").distinct()
    edges = links.join(verts, "src").join(targets, "similar_asin").select("src", "dst").distinct()
    return edges if keep_self else edges.where(F.col("src") != F.col("dst"))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ------------------------------------------------------------- components

def connected_components(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Component of every vertex, direction ignored: (id, component_id, component_size).

    Minimum-label propagation with pointer jumping: each round a vertex
    takes the smallest label among itself and its neighbours, then the
    label of its label.  Labels only decrease and stay inside the
    component, so at the fixed point every vertex carries its component's
    smallest id.
    """
    one_way = directed_edges(product, similar)
    edges = _checkpoint(one_way.unionByName(
        one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _checkpoint(vertices(product).select("id", F.col("id").alias("label")))
    while True:
        neighbour = (edges.join(labels.withColumnRenamed("id", "dst"), "dst")
                     .groupBy("src").agg(F.min("label").alias("_m")))
        stepped = (labels.join(neighbour, labels["id"] == neighbour["src"], "left")
                   .select("id", F.least("label", "_m").alias("label")))
        # All vertices of a large component soon carry the same label.
        target = dealt_out(stepped.select(F.col("id").alias("_t"), F.col("label").alias("_tl")))
        jumped = (stepped.join(target, stepped["label"] == target["_t"], "left")
                  .select("id", F.least("label", "_tl").alias("label")))
        jumped = _checkpoint(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = dealt_out(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("component_id"), "component_size")


# --------------------------------------------------------------- pagerank

@contextmanager
def _partitions_kept(spark: SparkSession) -> Iterator[None]:
    """Within this block a checkpoint stays dealt out by the key that it was made with.

    Later joins and groupings on that key then read it in place.  Adaptive execution
    would shuffle it again each time.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def pagerank(product: DataFrame, similar: DataFrame, tol: float = 1e-9) -> DataFrame:
    """PageRank with damping 0.85; the mass of vertices without out-links
    is spread evenly over all vertices.  Rounds stop when no score moves by
    more than ``tol`` relative to itself.  Links and scores stay where they are;
    a round moves only what the vertices pass on."""
    edges = _checkpoint(directed_edges(product, similar))
    with _partitions_kept(product.sparkSession):
        return _pagerank(vertices(product), edges, tol)


def _pagerank(verts: DataFrame, edges: DataFrame, tol: float) -> DataFrame:
    spark = verts.sparkSession
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = _checkpoint(edges.join(outdeg.hint("merge"), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w")))
    nodes = _checkpoint(verts.join(outdeg.withColumnRenamed("src", "id"), "id", "left")
                        .select("id", F.col("_deg").isNull().alias("dangling")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, score double")
    rank = _checkpoint(nodes.select("id", "dangling", F.lit(1.0 / n).alias("score")))
    dangling_mass = rank.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    while True:
        contrib = (weighted.join(rank.select(F.col("id").alias("src"), "score"), "src")
                   .groupBy("dst").agg(F.sum(F.col("score") * F.col("w")).alias("_in")))
        base = (1.0 - DAMPING) / n + DAMPING * dangling_mass / n
        # The old score rides along, so the convergence check reads this
        # round's checkpoint alone instead of joining two rounds.
        new = _checkpoint(
            rank.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
            .select("id", "dangling",
                    (F.lit(base) + F.lit(DAMPING) * F.coalesce("_in", F.lit(0.0))).alias("score"),
                    F.col("score").alias("_old")))
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("score"))).alias("mass")).first()
        rank, dangling_mass = new.drop("_old"), (stats["mass"] or 0.0)
        if stats["delta"] is None or stats["delta"] < tol:
            break
    return rank.select("id", "score")


# ------------------------------------------------------------------- hops

def hops_from(product: DataFrame, similar: DataFrame, start: int = 2) -> DataFrame:
    """Least number of forward links from ``start`` to every reachable vertex.

    Breadth-first rounds: the frontier joins the edges and keeps targets not
    seen before.  Each round stores its new vertices only.  Empty when ``start`` is not a vertex.
    """
    edges = _checkpoint(directed_edges(product, similar))
    seen = _checkpoint(vertices(product).where(F.col("id") == F.lit(start))
                       .select("id", F.lit(0).alias("hops")))
    frontier, depth = seen, 0
    while frontier.limit(1).count() > 0:
        depth += 1
        reached = (frontier.select(F.col("id").alias("src")).join(edges, "src")
                   .select(F.col("dst").alias("id")).distinct()
                   .join(seen.select("id"), "id", "left_anti")
                   .select("id", F.lit(depth).alias("hops")))
        frontier = _checkpoint(reached)
        seen = seen.unionByName(frontier)
    return seen


# --------------------------------------------------------------- reciprocal

def reciprocal_pairs(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Unordered pairs a < b with links both ways."""
    edges = directed_edges(product, similar)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.join(back, ["src", "dst"]).where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))


RECIPROCAL_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT id, asin FROM catalog_product WHERE id IS NOT NULL),
e AS (SELECT DISTINCT s.product_id AS src, t.id AS dst
      FROM similar_link s JOIN (SELECT DISTINCT id FROM v) p ON p.id = s.product_id
      JOIN v t ON t.asin = s.similar_asin WHERE s.product_id <> t.id)
SELECT a.src AS id_a, a.dst AS id_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


# ------------------------------------------------------------- group mix

def similar_group_mix(product: DataFrame, similar: DataFrame) -> DataFrame:
    """How each product group's similarity links split by where they point.

    Every similar_link row of a catalog product counts once for each group
    its product id carries.  Its kind is ``same_group`` when some product with
    the listed code is in that group (NULL matches NULL), ``other_group`` when
    products with the code exist only in other groups, and ``no_product`` when
    no product has the code.  Links are first counted per (group, code), so a
    code listed by a large share of all links is one row in the join with the
    target products.
    """
    sources = (product.where(F.col("id").isNotNull())
               .select(F.col("id").alias("product_id"), "product_group").distinct())
    targets = (product.where(F.col("asin").isNotNull())
               .select(F.col("asin").alias("similar_asin"), F.col("product_group").alias("_tg"))
               .distinct())
    per_code = (similar.select("product_id", "similar_asin").join(sources, "product_id")
                .groupBy("product_group", "similar_asin").agg(F.count(F.lit(1)).alias("_n")))
    flags = (per_code.select("product_group", "similar_asin").join(targets, "similar_asin")
             .groupBy("product_group", "similar_asin")
             .agg(F.max(F.col("_tg").eqNullSafe(F.col("product_group"))).alias("_same")))
    kind = (F.when(F.col("_same"), F.lit("same_group"))
            .when(F.col("_same").isNotNull(), F.lit("other_group"))
            .otherwise(F.lit("no_product")))
    flags = flags.select(F.col("product_group").alias("_fg"), F.col("similar_asin").alias("_fa"),
                         "_same")
    on = per_code["product_group"].eqNullSafe(flags["_fg"]) & \
        (per_code["similar_asin"] == flags["_fa"])
    counts = (per_code.join(flags, on, "left")
              .groupBy("product_group", kind.alias("link_kind"))
              .agg(F.sum("_n").alias("links")))
    total = F.sum("links").over(Window.partitionBy("product_group"))
    return counts.select("product_group", "link_kind", "links",
                         (F.col("links").cast("double") / total).alias("share"))


SIMILAR_GROUP_MIX_SQL = """
WITH src AS (SELECT DISTINCT id AS product_id, product_group FROM catalog_product
             WHERE id IS NOT NULL),
tgt AS (SELECT DISTINCT asin, product_group AS tgroup FROM catalog_product WHERE asin IS NOT NULL),
links AS (SELECT s.product_group, l.similar_asin
          FROM similar_link l JOIN src s ON s.product_id = l.product_id),
kinds AS (
  SELECT product_group,
         CASE WHEN EXISTS (SELECT 1 FROM tgt WHERE tgt.asin = links.similar_asin
                           AND tgt.tgroup IS NOT DISTINCT FROM links.product_group)
              THEN 'same_group'
              WHEN EXISTS (SELECT 1 FROM tgt WHERE tgt.asin = links.similar_asin)
              THEN 'other_group'
              ELSE 'no_product' END AS link_kind
  FROM links)
SELECT product_group, link_kind, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY product_group) AS share
FROM kinds GROUP BY product_group, link_kind
"""
