"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` (smallest reachable node) for every node of ``links`` (columns ``a, b``).

    Every round gives each node the smallest label among its neighbours and then the label of that
    label, so long chains halve. Only labels that still move are looked up, so that the nodes of a
    large component don't meet at its one label. Rounds are checkpointed to the shared folder. Without
    links the result is empty.
    """
    ends = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("component_id")).checkpoint()
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("component_id").alias("near"))
        near = ends.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        # Stored, since three sides of the next join read it.
        stepped = labels.join(near, "node").select("node", "component_id", F.least("component_id", "near").alias("next")).checkpoint()
        if stepped.where("next < component_id").isEmpty():
            return labels
        beyond = stepped.select(F.col("node").alias("next"), F.col("next").alias("beyond")).where("beyond < next")
        beyond = beyond.join(stepped.select("next").distinct(), "next", "left_semi")
        labels = stepped.join(beyond, "next", "left").select("node", F.least("next", "beyond").alias("component_id")).checkpoint()
