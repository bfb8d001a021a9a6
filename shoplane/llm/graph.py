"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (long ``a``, ``b``).

    Each step joins nodes with the least of their neighbours, first for larger
    neighbours, then for smaller ones, until every component is a star. Steps
    grow with the logarithm of the longest chain. Links stay distributed; each
    step's are written to the shared folder.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def least(edges: DataFrame) -> DataFrame:
        """Edges ``(node, next)`` with the least of a node's neighbours and itself."""
        stars = edges.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        return edges.join(stars, "node")

    def save(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.distinct().write.parquet(f"{folder}/{step}")
        saved = spark.read.parquet(f"{folder}/{step}")
        mark = saved.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "next"))).first()
        return saved, tuple(mark)

    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next")).where("node <> next")
    edges, mark = save(edges, 0)
    step, before = 0, None
    while mark != before and mark[0]:
        before, step = mark, step + 1
        both = edges.unionByName(edges.select(F.col("next").alias("node"), F.col("node").alias("next")))
        large = least(both).where("next > node").select(F.col("next").alias("node"), F.col("least").alias("next"))
        small = least(large.where("node <> next").distinct())
        small = small.select(F.explode(F.array("node", "next")).alias("node"), F.col("least").alias("next"))
        edges, mark = save(small.where("node <> next"), step)
    roots = edges.select("next").distinct().select(F.col("next").alias("node"), F.col("next").alias("root"))
    return edges.select("node", F.col("next").alias("root")).unionByName(roots)
