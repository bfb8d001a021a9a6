"""Finding what replication lost and queueing it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import json as J
from shoplane.functions.images import decoded_columns, replica_form
from shoplane.operators.keys import first_per_key
from shoplane.plans.merging import keyed_changes
from shoplane.schemas import AUDIT_LOG, SHOP_TABLES
from shoplane.session import run_dir
from shoplane.sources.sinks import publish_snapshot
from shoplane.sources.tables import ShopData


def lost_changes(data: ShopData) -> DataFrame:
    """Rows whose last change isn't pending, yet isn't what the replica holds.

    ``problem`` is ``missing``, ``stale`` (with the ``changed_columns``) or
    ``undeleted``; ``change_id`` and ``log_name`` name the row's last change.
    """
    changes = keyed_changes(data.audit_log, data.category_log).where(
        F.col("row_key").isNotNull() & F.col("table_name").isin(*SHOP_TABLES)
    )
    columns = ["table_name", "row_key", "change_id", "log_name", "operation", "is_processed", "new_data"]
    # On a tie of ids the record of the audit log comes last, by its name as well.
    order = changes.select(*columns).withColumn("_log", F.when(F.col("log_name") == "audit_log", 1).otherwise(0))
    last = first_per_key(order, ["table_name", "row_key"], ["change_id", "_log"], last=True)
    last = last.where(F.col("is_processed").isNull() | F.col("is_processed"))
    found = None
    for name, spec in SHOP_TABLES.items():
        own = last.where(F.col("table_name") == name).withColumn("_v", J.parse(F.col("new_data")))
        kept = ["row_key", "change_id", "log_name", "operation"]
        formed = own.select(*kept, *decoded_columns(F.col("_v"), spec)).select(*kept, *replica_form(spec))
        logged = formed.select(*kept, F.struct(*spec.columns).alias("_logged"))
        stored = data(spec.replica).select(F.col(spec.key).alias("row_key"), F.struct(*spec.columns).alias("_stored"))
        held = F.col("_stored").isNotNull()
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"_logged.{c}").eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in sorted(spec.columns)
        ]))
        problem = (
            F.when((F.col("operation") == "DELETE") & held, "undeleted")
            .when((F.col("operation") != "DELETE") & ~held, "missing")
            .when((F.col("operation") != "DELETE") & (F.size(differing) > 0), "stale")
        )
        part = logged.join(stored, "row_key", "left").withColumn("problem", problem).where("problem is not null").select(
            F.lit(name).alias("table_name"), "row_key", "problem", "change_id", "log_name",
            F.when(F.col("problem") == "stale", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
        found = part if found is None else found.unionByName(part)
    return found


def requeue(log: DataFrame, lost: DataFrame) -> DataFrame:
    """The log with the changes that ``lost`` names pending again and all other flags as they were."""
    marks = lost.select("change_id").distinct().withColumn("_lost", F.lit(True))
    flag = F.when(F.col("_lost"), F.lit(False)).otherwise(F.col("is_processed"))
    return log.join(marks, "change_id", "left").withColumn("is_processed", flag).select(*AUDIT_LOG.names)


def requeue_lost_changes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write both logs under ``target`` with lost changes pending again; returns what was found."""
    data = ShopData(spark, source)
    lost_changes(data).write.parquet(f"{target}/lost_changes")
    lost = spark.read.parquet(f"{target}/lost_changes")
    for name, log in (("audit_log", data.audit_log), ("category_log", data.category_log)):
        publish_snapshot(requeue(log, lost.where(F.col("log_name") == name)), f"{target}/{name}")
    return lost.drop("log_name")


def requeue_lost_changes_job(spark: SparkSession, source: str) -> DataFrame:
    return requeue_lost_changes(spark, source, run_dir(spark, "requeue_lost_changes"))
