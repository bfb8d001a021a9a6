"""Sharding by weighted rendezvous hashing of stable record keys.

Every record scores each shard with a hash of its key and the shard's number
and goes to the best score. The scores of other shards don't change when one is
added, so records only move into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import run_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (from 0) of ``key``: the largest ``weight / -ln(u)``, with ``u`` uniform for key and shard.

    ``key`` must not be null. A shard takes records in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)  # 52 bits
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*[score(n, w) for n, w in enumerate(weights)])["shard"]


def shard_documents(
    docs: DataFrame, weights: Sequence[float], *, added: float = 1.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal documents into ``len(weights)`` shards by id.

    One row per document: id, ``size`` (UTF-8 bytes and 1), ``text_crc32``,
    ``law`` (``key``), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if one more of weight ``added`` is there. A null
    text counts as empty. Rows without an id are keyed by their text. Repeated
    rows go to one shard and get slots of their own.

    Slots need no ordering of a whole shard: rows are numbered in each task's
    part of a shard, and parts are put one after the other.
    """
    spark = docs.sparkSession
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_col), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text:"), F.col("text_crc32").cast("string")))
    placed = rows.select(
        "*", F.lit("key").alias("law"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, added]).alias("grown_shard"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("nth"),
    )
    folder = run_dir(spark, "sharding")
    placed.write.parquet(folder)  # fixes the parts before they are counted and numbered
    placed = spark.read.parquet(folder)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "part").orderBy("nth")) - 1)
    return numbered.join(parts, ["shard", "part"]).select(
        id_col, "size", "text_crc32", "law", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, *, id_col: str = "doc_id") -> None:
    """Write whole documents into one folder per shard (``shard=<n>``); null ids go together into one shard."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    docs.withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)
