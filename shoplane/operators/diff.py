"""Differences between two snapshots of a keyed table.

A full outer join on the key compares every column null-safely. It finds
inserts, deletes and updates; a no-op update, or several updates between the
snapshots, are invisible to a diff by nature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key ranges whose digests are compared, at most: few enough to be sent to every task.
KEY_RANGES = 1 << 16


def changed_ranges(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both snapshots in those ranges of ``key`` whose digests differ.

    Every range is reduced to 128 bits of row hashes where it lies. Rows of equal
    ranges are dropped while they are read, so a comparison of what is left
    moves little more than the changes, where those lie together. Both snapshots
    are read twice and should be stored tables.
    """
    ends = old.select(key).unionByName(new.select(key)).agg(F.min(key), F.max(key)).first()
    low, high = (0, 0) if ends[0] is None else ends
    part = F.coalesce(F.floor((F.col(key) - low) / ((high - low) // (KEY_RANGES - 1) + 1)).cast("int"), F.lit(-1))
    # A hash passes over nulls, so it is told where they are.
    values = [v for c in old.columns for v in (F.col(c), F.col(c).isNull())]

    def digests(rows: DataFrame, name: str) -> DataFrame:
        hashes = F.struct(
            F.bit_xor(F.xxhash64(*values)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("b"),
            F.count(F.lit(1)).alias("rows"),
        )
        return rows.groupBy(part.alias("_range")).agg(hashes.alias(name))

    both = digests(old, "_old").join(digests(new.select(*old.columns), "_new"), "_range", "full_outer")
    differing = F.broadcast(both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_range"))
    left, right = (
        rows.withColumn("_range", part).join(differing, "_range", "left_semi").drop("_range") for rows in (old, new)
    )
    return left, right


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, operation, changed_columns)`` for every key whose row differs."""
    columns = [c for c in old.columns]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_in_new"))
    joined = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in sorted(columns)
    ]))
    everything = F.array(*[F.lit(c) for c in sorted(columns)])
    op = F.when(in_old & in_new, F.lit("UPDATE")).when(in_new, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    out = joined.select(
        F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key),
        op.alias("operation"),
        F.when(in_old & in_new, changed).otherwise(everything).alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)
