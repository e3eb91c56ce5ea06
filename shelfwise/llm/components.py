"""Connected components of a link table, all of it in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of (a, b) links; label is the component's least node.

    A node takes the least label among its neighbours and its own, then that label's
    label, so distances halve with every round.  The driver reads one number a round.
    """
    both = stored(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("label").alias("_near")))
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("_old"), F.least("label", "_near").alias("label"))
        jump = step.select(F.col("node").alias("_at"), F.col("label").alias("_next"))
        new = stored(step.join(jump, F.col("label") == F.col("_at")).select(
            "node", "_old", F.least("label", "_next").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label != _old").isEmpty():
            return labels
