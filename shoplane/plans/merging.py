"""Merging logged inserts, updates and deletes into all seven replica tables, and every row's version history.

A delete removes whatever names the deleted key at that moment, level by level,
and a later change can bring a removed row back. Changes aren't replayed one by
one for this: every row has versions, each valid from one change to the next,
and a version ends early when a row that it names is removed in between. Tables
are taken parents first, each handing down only the keys and times of its
removals, so every table is joined with small sets of keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions import json as J
from shoplane.functions.images import decoded_columns, key_of, replica_form
from shoplane.operators.diff import changed_ranges
from shoplane.plans.catalog import capture_snapshot_changes
from shoplane.plans.replication import pending
from shoplane.schemas import AUDIT_LOG, FOREIGN_KEYS, SHOP_TABLES, TableSpec
from shoplane.session import run_dir
from shoplane.sources.sinks import batch_seqs, read_batches, write_batch
from shoplane.sources.tables import ShopData

#: Bounds of versions that no change starts or ends.
_EVER, _NEVER = -(2**63), 2**63 - 1

READ_CHANGES = T.StructType([T.StructField("log_name", T.StringType()), T.StructField("change_id", T.LongType())])
KEYED_CHANGES = T.StructType([
    *READ_CHANGES.fields, *[AUDIT_LOG[c] for c in ("table_name", "operation", "operation_time", "old_data", "new_data")],
    T.StructField("row_key", T.LongType()),
])
REMOVALS = T.StructType([T.StructField("key", T.LongType()), T.StructField("times", T.ArrayType(T.LongType()))])


def keyed_changes(audit_log: DataFrame, category_log: DataFrame) -> DataFrame:
    """The records of both logs with the key of the row that each is about (null if it can't be read)."""
    logs = audit_log.withColumn("log_name", F.lit("audit_log")).unionByName(
        category_log.withColumn("log_name", F.lit("category_log"))
    )
    image = F.when(F.col("operation") == "DELETE", F.col("old_data")).otherwise(F.col("new_data"))
    parsed = logs.withColumn("_v", J.parse(image))
    return parsed.withColumn("row_key", key_of(F.col("table_name"), F.col("_v"))).drop("_v")


# ------------------------------------------------------------------ merging


def _removal_in(times: Column) -> Column:
    """The first of ``times`` inside the row's version, null if there is none."""
    return F.array_min(F.filter(times, lambda t: (t > F.col("_from")) & (t < F.col("_to"))))


def _versions(current: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """All versions of the table's rows, with the times ``_from`` and ``_to`` between which each is valid.

    ``changes`` are one table's, with their time ``_at``.
    """
    by_key = Window.partitionBy("row_key").orderBy("_at")
    timed = changes.withColumn("_to", F.lead("_at", 1, _NEVER).over(by_key))
    written = timed.where(F.col("operation") != "DELETE").select(
        J.parse(F.col("new_data")).alias("_v"), F.col("_at").alias("_from"), "_to"
    )
    written = written.select(*decoded_columns(F.col("_v"), spec), "_from", "_to")
    written = written.select(*replica_form(spec), "_from", "_to")
    touched = changes.groupBy(F.col("row_key").alias(spec.key)).agg(F.min("_at").alias("_first"))
    stored = current.join(touched, spec.key, "left").select(
        *spec.columns, F.lit(_EVER).alias("_from"), F.coalesce(F.col("_first"), F.lit(_NEVER)).alias("_to")
    )
    return stored.unionByName(written)


def merge_tables(tables: dict[str, DataFrame], changes: DataFrame, folder: str, seq: int) -> None:
    """Apply keyed ``changes`` to all replica ``tables`` (by replica name) and write them as batch ``seq``.

    Each table goes to ``<folder>/<replica name>`` and the removals that others
    depend on to ``<folder>/removals/<replica name>``.
    """
    spark = changes.sparkSession
    # Both logs number their changes from one sequence; on a tie the category log comes first.
    at = F.col("change_id") * 2 + (F.col("log_name") == "audit_log").cast("long")
    changes = changes.where(F.col("row_key").isNotNull()).withColumn("_at", at)
    parents = {parent for child, _, parent in FOREIGN_KEYS if child != parent}
    removals: dict[str, DataFrame] = {}

    def with_removals(rows: DataFrame, column: str, parent: str) -> DataFrame:
        gone = removals[parent].select(F.col("key").alias(column), "times")
        return rows.join(gone, column, "left").withColumn("_hit", _removal_in(F.col("times"))).drop("times")

    for name, spec in SHOP_TABLES.items():
        own = changes.where(F.col("table_name") == name)
        rows = _versions(tables[spec.replica], own, spec).withColumn("_gone", F.lit(None).cast("long"))
        for child, column, parent in FOREIGN_KEYS:
            if child == spec.replica and parent != child:
                rows = with_removals(rows, column, parent)
                rows = rows.withColumn("_gone", F.least("_gone", "_hit")).drop("_hit")
        if spec.replica in parents:
            deleted = own.where(F.col("operation") == "DELETE").select(F.col("row_key").alias("key"), F.col("_at").alias("t"))
            cascaded = rows.where(F.col("_gone").isNotNull()).select(F.col(spec.key).alias("key"), F.col("_gone").alias("t"))
            times = deleted.unionByName(cascaded).groupBy("key").agg(F.collect_set("t").alias("times"))
            write_batch(times, f"{folder}/removals/{spec.replica}", seq)
            removals[spec.replica] = read_batches(spark, f"{folder}/removals/{spec.replica}", REMOVALS, only=seq)
        last = rows.where((F.col("_to") == _NEVER) & F.col("_gone").isNull())
        for child, column, parent in FOREIGN_KEYS:
            if child == spec.replica and parent == child:  # such rows stay and lose their parent
                last = with_removals(last, column, parent)
                last = last.withColumn(column, F.when(F.col("_hit").isNull(), F.col(column)))
        write_batch(last.select(*spec.columns), f"{folder}/{spec.replica}", seq)


def merged_tables(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """The replica tables by name as the last acknowledged merge left them, those of ``source`` before the first."""
    last = max(batch_seqs(spark, f"{target}/acks"), default=None)
    if last is None:
        return {spec.replica: ShopData(spark, source)(spec.replica) for spec in SHOP_TABLES.values()}
    return _batch_tables(spark, target, last)


def _batch_tables(spark: SparkSession, target: str, seq: int) -> dict[str, DataFrame]:
    return {
        spec.replica: read_batches(spark, f"{target}/tables/{spec.replica}", spec.schema, only=seq).drop("seq")
        for spec in SHOP_TABLES.values()
    }


def merge_pending_changes(
    spark: SparkSession, source: str, target: str, then: Callable[[dict[str, DataFrame], int], None] | None = None
) -> dict[str, DataFrame]:
    """Merge the changes of both logs that no earlier run on ``target`` read; returns the merged tables by name.

    ``then`` takes these tables and the number of their batch before the changes are acknowledged.

    The acknowledgement, written last, makes all seven tables current at once. A
    run that stopped before it is repeated from the same tables with the same
    result. Changes of unknown tables or without a readable key go to ``quarantine``.
    """
    data = ShopData(spark, source)
    acks = f"{target}/acks"
    changes = keyed_changes(pending(data.audit_log), pending(data.category_log))
    changes = changes.join(read_batches(spark, acks, READ_CHANGES).drop("seq"), READ_CHANGES.names, "left_anti")
    seq = max(batch_seqs(spark, acks), default=0) + 1
    write_batch(changes.select(*KEYED_CHANGES.names), f"{target}/changes", seq)
    pinned = read_batches(spark, f"{target}/changes", KEYED_CHANGES, only=seq).drop("seq")
    if pinned.isEmpty():
        if then is not None:
            then(merged_tables(spark, source, target), seq - 1)
        return merged_tables(spark, source, target)
    merge_tables(merged_tables(spark, source, target), pinned, f"{target}/tables", seq)
    write_batch(pinned.where(F.col("row_key").isNull()), f"{target}/quarantine", seq)
    if then is not None:
        then(_batch_tables(spark, target, seq), seq)
    write_batch(pinned.select(*READ_CHANGES.names), acks, seq)
    return merged_tables(spark, source, target)


def replica_merge_all_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """All rows of the seven merged tables in one table, with nulls in the columns of the others."""
    tables = merge_pending_changes(spark, source, run_dir(spark, "replica_merge_all_tables"))
    columns = list(dict.fromkeys(c for spec in SHOP_TABLES.values() for c in spec.columns))
    rows = None
    for spec in SHOP_TABLES.values():
        part = tables[spec.replica].select(
            F.lit(spec.replica).alias("table_name"), F.col(spec.key).alias("row_key"), *spec.columns
        )
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select("table_name", "row_key", *columns)


def capture_snapshot_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """Change records between the stored replica tables and the merged ones, appended to a change log."""
    target = run_dir(spark, "capture_snapshot_changes")
    merged = merge_pending_changes(spark, source, target)
    log = f"{target}/change_log"
    for name, spec in SHOP_TABLES.items():
        old, new = changed_ranges(ShopData(spark, source)(spec.replica), merged[spec.replica], spec.key)
        records = capture_snapshot_changes(old, new, name)
        records.write.mode("append").parquet(log)
    return spark.read.parquet(log)


# ------------------------------------------------------------------ history


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version of each logged row, from keyed changes.

    An insert or update starts a version and the row's next record ends it. A
    first record that isn't an insert tells of an earlier version in its old image.
    """
    rows = changes.where(F.col("row_key").isNotNull())
    by_row = Window.partitionBy("table_name", "row_key").orderBy("change_id")
    so_far = by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.coalesce(F.col("operation") != "DELETE", F.lit(False))
    tells = (F.col("_n") == 1) & (F.col("operation") != "INSERT") & F.col("old_data").isNotNull()
    placed = rows.withColumn("_n", F.row_number().over(by_row)).select(
        "table_name", "row_key", "change_id", "operation_time", "old_data", "new_data", starts.alias("_starts"),
        F.coalesce(tells, F.lit(False)).alias("_tells"),
        F.lead("change_id").over(by_row).alias("_next"), F.lead("operation_time").over(by_row).alias("_next_time"),
    )
    placed = placed.withColumn(
        "_version", F.sum(F.col("_starts").cast("int") + F.col("_tells").cast("int")).over(so_far).cast("int")
    )

    def version(number: Column, start: Column, end: Column, since: Column, until: Column, data: Column) -> Column:
        return F.struct(
            number.cast("int").alias("version"), start.cast("long").alias("from_change"), end.alias("to_change"),
            since.cast("timestamp_ntz").alias("valid_from"), until.alias("valid_to"), data.alias("row_data"),
        )

    c, none = F.col, F.lit(None)
    earlier = version(F.lit(1), none, c("change_id"), none, c("operation_time"), c("old_data"))
    own = version(c("_version"), c("change_id"), c("_next"), c("operation_time"), c("_next_time"), c("new_data"))
    found = F.array_compact(F.array(F.when(c("_tells"), earlier), F.when(c("_starts"), own)))
    return placed.select("table_name", "row_key", F.explode(found).alias("_v")).select("table_name", "row_key", "_v.*")


def row_version_history_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    return row_versions(keyed_changes(data.audit_log, data.category_log))


ROW_VERSION_HISTORY_SQL = """
WITH logs AS (
  SELECT *, CASE WHEN operation = 'DELETE' THEN old_data ELSE new_data END AS image
  FROM (SELECT * FROM audit_log UNION ALL SELECT * FROM category_log)),
keyed AS (
  SELECT *, TRY_CAST(json_extract(CASE WHEN json_valid(image) THEN image END, '$.' || CASE table_name
    WHEN 'users' THEN 'user_id' WHEN 'productcategories' THEN 'category_id' WHEN 'products' THEN 'product_id'
    WHEN 'orders' THEN 'order_id' WHEN 'orderdetails' THEN 'order_detail_id' WHEN 'reviews' THEN 'review_id'
    WHEN 'loyaltypoints' THEN 'loyalty_id' END) AS BIGINT) AS row_key
  FROM logs),
placed AS (
  SELECT *, row_number() OVER w AS n, lead(change_id) OVER w AS next_change, lead(operation_time) OVER w AS next_time
  FROM keyed WHERE row_key IS NOT NULL WINDOW w AS (PARTITION BY table_name, row_key ORDER BY change_id)),
versions AS (
  SELECT table_name, row_key, change_id AS from_change, next_change AS to_change, operation_time AS valid_from,
         next_time AS valid_to, new_data AS row_data
  FROM placed WHERE operation <> 'DELETE'
  UNION ALL
  SELECT table_name, row_key, NULL, change_id, NULL, operation_time, old_data
  FROM placed WHERE n = 1 AND operation <> 'INSERT' AND old_data IS NOT NULL)
SELECT table_name, row_key,
       row_number() OVER (PARTITION BY table_name, row_key ORDER BY from_change NULLS FIRST)::INTEGER AS version,
       from_change, to_change, valid_from, valid_to, row_data
FROM versions
"""
