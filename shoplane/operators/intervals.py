"""Sets of whole numbers kept as merged ranges.

A range never leaves its bucket of neighbouring numbers. Probing the set is thus
a join on the bucket, which holds few ranges, and a long unbroken run costs one
row for each bucket instead of one for each number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 10
RANGES = T.StructType([T.StructField(name, T.LongType()) for name in ("bucket", "first", "last")])


def _bucket(number: Column) -> Column:
    return F.shiftright(number.cast("long"), BUCKET_BITS)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same numbers in as few ranges as there can be; those given may touch and overlap."""
    by_first = Window.partitionBy("bucket").orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    islands = ranges.withColumn("_begins", begins).withColumn("_island", F.sum("_begins").over(by_first))
    return islands.groupBy("bucket", "_island").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        *RANGES.names
    )


def ranges_of(df: DataFrame, column: str) -> DataFrame:
    """The numbers in ``column`` as merged ranges."""
    number = F.col(column).cast("long")
    return merged_ranges(df.select(_bucket(number).alias("bucket"), number.alias("first"), number.alias("last")))


def numbers(ranges: DataFrame, column: str) -> DataFrame:
    """One row for each number of the set."""
    return ranges.select(F.explode(F.sequence("first", "last")).alias(column))


def outside(df: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in none of the ``ranges``."""
    number = F.col(f"rows.{column}")
    inside = (_bucket(number) == F.col("set.bucket")) & number.between(F.col("set.first"), F.col("set.last"))
    return df.alias("rows").join(ranges.alias("set"), inside, "left_anti")
