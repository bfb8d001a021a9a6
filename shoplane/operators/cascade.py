"""Cascading deletes over keyed tables, as chained semi and anti joins.

Deleting parents removes, transitively, every child whose foreign key names a
deleted row (``cascade``), or clears that key (``set_null``). Each level is a
``left_semi`` join of the child table with the deleted keys, so the work is
a few shuffles whatever the number of deleted keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dependency:
    child: str          # child table name
    column: str         # foreign key column in the child
    parent: str         # parent table name
    on_delete: str      # "cascade" or "set_null"


def cascade_delete(
    tables: dict[str, DataFrame],
    keys: dict[str, str],
    dependencies: list[Dependency],
    table: str,
    deleted: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``deleted`` keys (a one-column frame) from ``table`` and cascade.

    Returns the tables after the deletion and the affected rows
    ``(table_name, row_key, action)`` with action ``deleted`` or ``parent_set_null``.
    """
    deleted_keys: dict[str, DataFrame] = {table: deleted.select(F.col(deleted.columns[0]).alias("_k")).distinct()}
    order = [table]
    frontier = [table]
    while frontier:
        nxt = []
        for dep in dependencies:
            if dep.parent in frontier and dep.on_delete == "cascade":
                gone = tables[dep.child].join(
                    deleted_keys[dep.parent].withColumnRenamed("_k", dep.column), dep.column, "left_semi"
                ).select(F.col(keys[dep.child]).alias("_k"))
                if dep.child in deleted_keys:
                    deleted_keys[dep.child] = deleted_keys[dep.child].unionByName(gone).distinct()
                else:
                    deleted_keys[dep.child] = gone
                    order.append(dep.child)
                nxt.append(dep.child)
        frontier = [t for t in dict.fromkeys(nxt) if t != table]
    affected = []
    result = dict(tables)
    for name in order:
        key = keys[name]
        gone = deleted_keys[name]
        if name == table:
            # Children cascade from the requested keys; only existing rows are reported.
            gone = tables[name].select(F.col(key).alias("_k")).join(gone, "_k", "left_semi")
        result[name] = result[name].join(gone.withColumnRenamed("_k", key), key, "left_anti")
        affected.append(gone.select(F.lit(name).alias("table_name"), F.col("_k").alias("row_key"), F.lit("deleted").alias("action")))
    for dep in dependencies:
        if dep.on_delete == "set_null" and dep.parent in deleted_keys:
            cleared_keys = deleted_keys[dep.parent].withColumnRenamed("_k", "_p")
            child = result[dep.child]
            hit = child.join(cleared_keys, child[dep.column] == cleared_keys["_p"], "left").withColumn(
                "_hit", F.col("_p").isNotNull()
            )
            affected.append(
                hit.where("_hit").select(
                    F.lit(dep.child).alias("table_name"), F.col(keys[dep.child]).alias("row_key"),
                    F.lit("parent_set_null").alias("action"),
                )
            )
            result[dep.child] = hit.withColumn(
                dep.column, F.when(F.col("_hit"), F.lit(None).cast(child.schema[dep.column].dataType)).otherwise(F.col(dep.column))
            ).drop("_p", "_hit")
    out = affected[0]
    for part in affected[1:]:
        out = out.unionByName(part)
    return result, out
