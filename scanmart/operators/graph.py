"""Connected components of a bipartite membership graph (nodes linked through groups)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmart.config import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its component.

    ``edges`` has columns (group, node): two nodes are linked when they share a group. Rounds
    contract the graph until no group joins two components: each component moves to the
    smallest component that shares a group with it, and on to where that one moves, so whole
    components merge at once and long chains need few rounds. Groups that lie inside one
    component drop out, so later rounds are small. Grouped minimums are pre-aggregated per
    task, so a group with very many members costs no pairs of members. Every round is
    stored in the shared folder. Returns (node, component).
    """
    open_edges = stored(edges.select("group", F.col("node").alias("component")).distinct())
    labels = stored(open_edges.select(F.col("component").alias("node")).distinct().withColumn("component", F.col("node")))
    while True:
        bounds = open_edges.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_edges = stored(open_edges.join(bounds.where("low < high").drop("high"), "group"))
        if open_edges.isEmpty():
            return labels
        moves = stored(open_edges.groupBy("component").agg(F.min("low").alias("target")))
        moved = True
        while moved:  # follow targets to their own targets; each pass doubles the distance
            onward = moves.select(F.col("component").alias("target"), F.col("target").alias("next"))
            further = F.coalesce("next", "target")
            jumps = stored(moves.join(onward, "target", "left").select(
                "component", further.alias("target"), (further < F.col("target")).alias("moved")
            ))
            moved, moves = not jumps.where("moved").isEmpty(), jumps.drop("moved")
        target = F.coalesce("target", "component").alias("component")
        labels = stored(labels.join(moves, "component", "left").select("node", target))
        open_edges = open_edges.join(moves, "component", "left").select("group", target).distinct()
