"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as
    (node, component).

    Every round a node takes the smallest label among its neighbours and then that
    label's own label, so labels cross long chains in few rounds. Minima are taken
    before rows are shuffled, so a node with very many neighbours is no burden."""
    links = staged(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "links")
    labels = staged(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = links.join(labels, links.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        onward = labels.select(F.col("node").alias("now"), F.col("component").alias("next"))
        moved = lower.join(onward, "now", "left").select("node", "was", F.least("now", F.coalesce("next", "now")).alias("component"))
        moved = staged(moved, "components")
        labels = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return labels
