"""Key operators: first row per key, keyed anti joins and consecutive id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], last: bool = False) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first (or ``last``) by the unique ``order`` columns.

    Written as a ``min``/``max`` of a struct led by the order columns, so it is
    an aggregation with map-side partial results: a key holding a large share
    of the rows is reduced inside every task before the shuffle, instead of
    landing whole in one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*others).alias("_row"))
    pick = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_best")).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others])


def min_per_key(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """``(keys..., alias)``: the smallest ``column`` per key, as a partially aggregated group-by."""
    return df.groupBy(*keys).agg(F.min(column).alias(alias))


def smallest(df: DataFrame, column: str, limit: int, buckets: int = 10_000) -> DataFrame:
    """The ``limit`` rows with the smallest distinct integer ``column``, without a single-task top-k.

    A histogram of ``column`` over at most ``buckets`` equal ranges (one
    aggregated row per range) shows which ranges are taken whole and which
    one is cut; only the cut range is sorted, and it holds at most one
    range's width of ids.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["lo"] is None or bounds["n"] <= limit:
        return df
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo) // buckets + 1)
    bucket = F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("long")
    histogram = sorted(
        (r["b"], r["n"]) for r in df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    taken, cut = 0, None
    for b, n in histogram:
        if taken + n > limit:
            cut = b
            break
        taken += n
    if cut is None:
        return df
    # Plain bounds reach the Parquet scan.
    first = lo + cut * width
    whole = df.where(F.col(column) < first)
    partial = df.where((F.col(column) >= first) & (F.col(column) < first + width)).orderBy(column).limit(limit - taken)
    return whole.unionByName(partial)


def assign_consecutive_ids(
    df: DataFrame,
    order: list[str],
    start: Column | int,
    column: str,
) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in the unique ``order``.

    The rows are range-sorted across tasks (the sampled boundaries split even a
    burst of rows with nearly equal keys, because the order is unique) and
    checkpointed so the partitioning is fixed; each partition's row count is
    taken, and a row's id is the count of all earlier partitions plus its place
    in its own partition. Only one row per partition reaches the offset table,
    which is broadcast. The ids depend only on the order, so a rerun gives the
    same ids.
    """
    from shoplane.session import work_dir

    start_col = start if isinstance(start, Column) else F.lit(start)
    work_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    placed = placed.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_before")
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(column, (start_col + F.col("_before") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_before")
    )


def every_nth(df: DataFrame, column: str, n: int) -> list[int]:
    """The distinct values of ``column`` at places 1, ``n`` + 1, 2 ``n`` + 1, ... of its order."""
    numbered = assign_consecutive_ids(df.select(column).where(F.col(column).isNotNull()), [column], 0, "_place")
    firsts = numbered.where((F.col("_place") - 1) % n == 0).select(column).distinct()
    return sorted(row[0] for row in firsts.collect())
