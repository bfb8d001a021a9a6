"""Resolving an adjacency-list hierarchy: root, depth and path of every node.

Every node knows an ancestor and the path down from it, first its parent. A step
looks up what that ancestor knows, which doubles the distance, so a tree of any
depth takes as many steps as the depth has binary digits. Nodes on a cycle, or
below one, never reach a root and get null root, depth and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.session import work_dir

#: Doublings between two checkpoints, which keep the plan from growing with every step.
DOUBLINGS = 2


def resolve_tree(spark: SparkSession, nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, root_id, depth, path)`` for every row of ``nodes``; null for those without a root."""
    work_dir(spark)
    edges = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    ids = edges.select(F.col("id").alias("up")).distinct()
    known = edges.withColumnRenamed("parent", "up").join(ids.withColumn("_known", F.lit(True)), "up", "left")
    walked = known.select("id", F.when(F.col("_known"), F.col("up")).alias("up"), F.array("id").alias("path")).checkpoint()
    size, reach = walked.count(), 1
    while reach <= size and not walked.where("up is not null").isEmpty():
        for _ in range(DOUBLINGS):
            above = walked.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
            path = F.when(F.col("up").isNull(), F.col("path")).otherwise(F.concat("_path", "path"))
            walked = walked.join(above, "up", "left").select("id", F.col("_up").alias("up"), path.alias("path"))
        walked = walked.checkpoint()
        reach <<= DOUBLINGS
    rooted = walked.where("up is null").select("id", F.col("path")[0].alias("root_id"), F.size("path").alias("depth"), "path")
    return edges.select("id").join(rooted, "id", "left").withColumnRenamed("id", node)


def child_counts(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    counts = nodes.where(F.col(parent).isNotNull()).groupBy(F.col(parent).alias(node)).agg(
        F.count(F.lit(1)).alias("child_count")
    )
    return nodes.select(node).join(counts, node, "left").select(
        node, F.coalesce(F.col("child_count"), F.lit(0)).cast("long").alias("child_count")
    )
