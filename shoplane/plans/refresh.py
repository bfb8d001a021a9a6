"""Refreshing all marts from one merged state of the replica.

Updates, deletes and tier changes reach the marts with the merge. The average
check is kept up from totals per group: what changed is taken off with its old
values and added with its new ones, so a refresh doesn't join all orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.columns import to_cents
from shoplane.operators.diff import changed_ranges
from shoplane.plans.marts import products_rating, user_activity, with_average_check
from shoplane.plans.merging import merge_pending_changes, merged_tables
from shoplane.session import run_dir
from shoplane.sources.sinks import batch_seqs, publish_snapshot, read_batches, read_published, write_batch

TOTALS = T.StructType([
    T.StructField("order_status", T.StringType()), T.StructField("loyalty_status", T.StringType()),
    T.StructField("cents", T.DecimalType(38, 0)), T.StructField("amounts", T.LongType()), T.StructField("orders", T.LongType()),
])
MARTS = T.StructType([
    T.StructField("mart", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("loyalty_status", T.StringType()), T.StructField("average_check", T.DecimalType(11, 2)),
    T.StructField("user_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("order_count", T.LongType()),
    T.StructField("total_spent", T.DecimalType(20, 2)), T.StructField("total_reviews", T.LongType()),
    T.StructField("average_rating", T.DoubleType()), T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()), T.StructField("category_name", T.StringType()),
])


def _summed(parts: DataFrame) -> DataFrame:
    """Totals per group; a group without orders is gone. A sum of no amounts is 0 here and gives no mean."""
    sums = [F.sum(name).cast(TOTALS[name].dataType).alias(name) for name in ("cents", "amounts", "orders")]
    return parts.groupBy("order_status", "loyalty_status").agg(*sums).where("orders <> 0")


def average_check_totals(orders: DataFrame, users: DataFrame, sign: int = 1) -> DataFrame:
    """Order value and counts by status and tier, of orders whose user is known, times ``sign``."""
    known = orders.select("user_id", "status", "total_amount").join(users.select("user_id", "loyalty_status"), "user_id")
    return _summed(known.select(
        F.col("status").alias("order_status"), "loyalty_status",
        (F.coalesce(to_cents(F.col("total_amount")), F.lit(0)) * sign).alias("cents"),
        (F.col("total_amount").isNotNull().cast("long") * sign).alias("amounts"), F.lit(sign).cast("long").alias("orders"),
    ))


def _changed_keys(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys of the rows that are in one snapshot only or differ in ``columns``."""
    old, new = changed_ranges(old.select(key, *columns), new.select(key, *columns), key)
    sides = old.select(key, F.struct(*columns).alias("_old")).join(new.select(key, F.struct(*columns).alias("_new")), key, "full_outer")
    return sides.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key)


def updated_totals(totals: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """``totals`` of the ``old`` tables brought to the state of the ``new``.

    Only orders that changed, or whose user came, went or changed tier, are joined.
    """
    orders = _changed_keys(old["rep_orders"], new["rep_orders"], "order_id", ["user_id", "status", "total_amount"])
    users = _changed_keys(old["rep_users"], new["rep_users"], "user_id", ["loyalty_status"])
    orders, users = orders.withColumn("_order", F.lit(True)), users.withColumn("_user", F.lit(True))
    parts = totals
    for tables, sign in ((old, -1), (new, 1)):
        touched = tables["rep_orders"].join(orders, "order_id", "left").join(users, "user_id", "left")
        parts = parts.unionByName(average_check_totals(touched.where("_order or _user"), tables["rep_users"], sign))
    return _summed(parts)


def refresh_all_marts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge pending changes into the tables under ``target`` and publish all three marts of that state at once.

    The marts are one snapshot with a row per mart row, so no reader sees marts of
    different states. Changes are acknowledged last: a run that stopped is repeated with the same marts.
    """
    old, last = merged_tables(spark, source, target), max(batch_seqs(spark, f"{target}/acks"), default=0)
    base = f"{target}/average_check_totals"

    def publish(tables: dict[str, DataFrame], seq: int) -> None:
        if last not in batch_seqs(spark, base):
            write_batch(average_check_totals(tables["rep_orders"], tables["rep_users"]), base, seq)
        elif seq != last:
            known = read_batches(spark, base, TOTALS, only=last).drop("seq")
            write_batch(updated_totals(known, old, tables), base, seq)
        totals = read_batches(spark, base, TOTALS, only=seq).drop("seq")
        marts = {
            "mart_average_check": with_average_check(totals),
            "mart_user_activity": user_activity(tables["rep_users"], tables["rep_orders"], tables["rep_reviews"]),
            "mart_products_rating": products_rating(tables["rep_products"], tables["rep_reviews"], tables["rep_categories"]),
        }
        rows = spark.createDataFrame([], MARTS)
        for name, mart in marts.items():
            own = [c for c in MARTS.names if c in mart.columns]
            rows = rows.unionByName(mart.select(F.lit(name).alias("mart"), *own), allowMissingColumns=True)
        publish_snapshot(rows, f"{target}/marts")

    merge_pending_changes(spark, source, target, publish)
    return read_published(spark, f"{target}/marts", MARTS)


def refresh_all_marts_job(spark: SparkSession, source: str) -> DataFrame:
    """All rows of the three marts after the pending changes are merged."""
    return refresh_all_marts(spark, source, run_dir(spark, "refresh_all_marts"))
