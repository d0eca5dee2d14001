"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlock.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of the links ``a``-``b`` with the smallest node it is connected with.

    Each round a node takes the smallest label around it, then that label's
    own label, so chains shorten quickly.  Each round's labels are stored, and
    rounds end when no label changes.  Returns ``node`` and ``label``.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = stored(labels.select("node", F.least("node", "b").alias("label")))
    while True:
        around = (
            both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        nearer = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = stored(
            nearer.join(jump, "next", "left")
            .select("node", F.col("label").alias("old"), F.least("next", "beyond").alias("label"))
        )
        labels = moved.select("node", "label")
        if not moved.where("old <> label").take(1):
            return labels


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels of every ``node`` once the links ``a``-``b`` have joined the groups that ``labels`` has so far.

    Each group counts as a single node, so links of earlier calls aren't followed again.
    """
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"group_{end}")), end)
    groups = components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    groups = groups.select(F.col("node").alias("label"), F.col("label").alias("into"))
    return stored(labels.join(groups, "label", "left").select("node", F.coalesce("into", "label").alias("label")))
