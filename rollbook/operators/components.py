"""Connected components of a graph given as members of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the least node reachable from each node through shared groups.

    ``nodes`` has a ``node`` column (any orderable type); ``edges`` has ``node`` and ``group``, so a
    group of any size costs one row per member. Each round merges every node into the
    first of its groups' members, in the order of a hash, which shrinks even long chains by a constant
    factor. Groups whose members have all met leave the graph, and the loop ends when none is left.
    Both aggregations combine before the shuffle, so a huge group is reduced in parallel. Each
    round's tables are checkpointed in the shared folder.
    """
    left = cut_lineage(edges.select(F.struct(F.xxhash64("node").alias("order"), "node").alias("at"), "group").distinct())
    met = None
    while True:
        ends = left.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        open_groups = ends.where(F.col("first") < F.col("last")).select("group", "first")
        joined = left.join(open_groups, "group")
        moves = cut_lineage(joined.groupBy("at").agg(F.min("first").alias("to")))
        if moves.isEmpty():
            break
        left = cut_lineage(joined.join(moves, "at").select(F.col("to").alias("at"), "group").distinct())
        if met is None:
            met = moves.select(F.col("at.node").alias("node"), F.col("to").alias("root"))
        else:
            onward = moves.where(F.col("at") != F.col("to")).withColumnRenamed("at", "root")
            met = cut_lineage(met.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
    distinct = nodes.select("node").distinct()
    if met is None:
        return distinct.withColumn("label", F.col("node"))
    least = met.groupBy("root").agg(F.min("node").alias("label"))
    return distinct.join(met.join(least, "root").select("node", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
