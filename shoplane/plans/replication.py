"""Incremental replication of the source change log into the replica tables.

The change log (``audit_log``) holds one record per captured change with the
whole row as JSON. A replication run:

1. reads the pending records (``is_processed`` false and not acknowledged by
   an earlier run) **once** and pins them as batch ``seq`` in the run folder;
2. decides each record's outcome: ``skipped`` (updates and deletes),
   ``already_present`` (the replica holds the key), ``superseded`` (an earlier
   insert of the same key), ``rejected`` (no replica table, an undecodable
   payload, or a replica rule broken) or ``applied``;
3. appends the applied rows, in replica form, to each replica table's
   ``seq`` partition, and the rejected ones with reasons to a quarantine;
4. acknowledges exactly the change ids it read, after all writes.

Every write of batch ``seq`` overwrites that partition, and decisions read
only earlier batches, so a run that failed before acknowledging is simply
repeated with the same ``seq``: nothing is lost or applied twice. The replica
a run sees is the base snapshot folder plus the delta partitions it wrote.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions import json as J
from shoplane.functions.images import decoded_columns, decodes, field_values, key_of, replica_form
from shoplane.operators.intervals import RANGES, merged_ranges, numbers, outside, ranges_of
from shoplane.operators.keys import every_nth, first_per_key, min_per_key, smallest
from shoplane.operators.rules import Rule, failed_rules
from shoplane.schemas import AUDIT_LOG, SHOP_TABLES, TableSpec
from shoplane.session import run_dir
from shoplane.sources.sinks import (
    batch_seqs, publish_snapshot, read_batches, read_published, write_batch,
)
from shoplane.sources.tables import ShopData, read_table

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()), T.StructField("row_key", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("new_data", T.StringType()),
])
ORDERS_SPEC = SHOP_TABLES["orders"]
PINNED_SCHEMA = T.StructType(list(AUDIT_LOG.fields) + [T.StructField("row_key", T.LongType())])
#: Runs whose acknowledgements are read one by one before they are folded into one set.
FOLD_RUNS = 16
DECISION_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()), T.StructField("row_key", T.LongType()),
    T.StructField("new_data", T.StringType()), T.StructField("_pre", T.StringType()),
])


# ------------------------------------------------------------------ log reads


def pending(log_df: DataFrame) -> DataFrame:
    """Records no run has acknowledged: ``is_processed`` false (a null flag is not pending)."""
    return log_df.where(F.col("is_processed") == F.lit(False))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``: the table's key from ``new_data`` (inserts) or ``old_data`` (otherwise)."""
    payload = F.when(F.col("operation") == "INSERT", F.col("new_data")).otherwise(F.col("old_data"))
    parsed = df.withColumn("_v", J.parse(payload))
    return parsed.withColumn("row_key", key_of(F.col("table_name"), F.col("_v"))).drop("_v")


def replica_rules(spec: TableSpec) -> list[Rule]:
    """Rules a row in replica form must meet to be stored in the replica."""
    rules = [Rule("not_null", F.col(c).isNull()) for c in spec.required]
    rules += [Rule("domain", ~F.col(c).isin(*values)) for c, values in spec.domains.items()]
    rules += [Rule("negative", F.col(c) < 0) for c in spec.non_negative]
    rules += [Rule("not_positive", F.col(c) < 1) for c in spec.positive]
    rules += [Rule("range", ~F.col(c).between(lo, hi)) for c, (lo, hi) in spec.ranges.items()]
    rules += [Rule("too_long", F.char_length(F.col(c)) > n) for c, n in spec.max_lengths.items()]
    return rules


def decode_replica_rows(images: DataFrame, spec: TableSpec, payload: str = "new_data") -> DataFrame:
    """Decode ``payload`` of records of ``spec``'s table into replica-form columns.

    Keeps the other columns of ``images``; adds ``_decodes`` and ``_failed`` (replica rules).
    """
    parsed = images.withColumn("_v", J.parse(F.col(payload)))
    v = F.col("_v")
    fields = field_values(v, spec)
    decoded = parsed.select(*images.columns, decodes(v, spec).alias("_decodes"), *[c.alias(n) for n, c in fields.items()])
    others = [c for c in images.columns if c not in spec.columns]
    conformed = decoded.select(*others, "_decodes", *replica_form(spec))
    return conformed.withColumn("_failed", failed_rules(replica_rules(spec)))


# ------------------------------------------------------------------ the store


class ReplicaStore:
    """Replica tables as a read-only base snapshot plus delta batches written by runs.

    ``base`` is a folder of ``rep_*.parquet`` snapshots; ``target`` holds the
    run outputs: ``replica/<table>/seq=n``, ``outcomes``, ``quarantine``,
    ``batches`` and ``acks``.
    """

    def __init__(self, spark: SparkSession, base: str, target: str):
        self.spark = spark
        self.base = base
        self.target = target

    def path(self, part: str) -> str:
        return f"{self.target}/{part}"

    def _folded_through(self, spec: TableSpec) -> int:
        """The last delta batch that a folded one holds, 0 if none is folded."""
        return max(batch_seqs(self.spark, self.path(f"folded/{spec.replica}")), default=0)

    def table(self, spec: TableSpec, before: int | None = None) -> DataFrame:
        base = read_table(self.spark, self.base, spec.replica)
        folded = read_batches(self.spark, self.path(f"folded/{spec.replica}"), spec.schema)
        delta = read_batches(
            self.spark, self.path(f"replica/{spec.replica}"), spec.schema,
            before=before, after=self._folded_through(spec),
        )
        return base.unionByName(folded.drop("seq")).unionByName(delta.drop("seq"))

    def compact(self) -> None:
        """Fold each table's acknowledged delta batches since the last folding into one batch.

        Runs append one small folder per table per batch; folding keeps the
        number of files a reader lists low. Each delta is rewritten once; the
        base snapshot and tables without new rows are left as they are, and
        nothing is deleted: folded deltas are simply no longer read.
        """
        acked = batch_seqs(self.spark, self.path("acks"))
        if not acked:
            return
        for spec in SHOP_TABLES.values():
            deltas, last = self.path(f"replica/{spec.replica}"), self._folded_through(spec)
            fresh = [seq for seq in batch_seqs(self.spark, deltas) if last < seq <= acked[-1]]
            if fresh:
                rows = read_batches(self.spark, deltas, spec.schema, after=last, before=fresh[-1] + 1)
                write_batch(rows.drop("seq"), self.path(f"folded/{spec.replica}"), fresh[-1])

    def acknowledge(self, changes: DataFrame, seq: int) -> None:
        """Record the ids of ``changes`` as processed by run ``seq``.

        Ids are kept as ranges without gaps, so one that commits late below the
        highest stays pending. After every few runs all ranges become one set:
        a run reads a bounded number of folders, however many went before.
        """
        write_batch(ranges_of(changes, "change_id"), self.path("acks"), seq)
        folded = max(batch_seqs(self.spark, self.path("folded_acks")), default=0)
        if seq - folded >= FOLD_RUNS:
            write_batch(merged_ranges(self.acked_ranges()), self.path("folded_acks"), seq)

    def acked_ranges(self) -> DataFrame:
        folded = max(batch_seqs(self.spark, self.path("folded_acks")), default=0)
        whole = read_batches(self.spark, self.path("folded_acks"), RANGES, only=folded)
        return whole.unionByName(read_batches(self.spark, self.path("acks"), RANGES, after=folded)).drop("seq")

    def acked(self) -> DataFrame:
        return numbers(self.acked_ranges(), "change_id")

    def outcomes(self, before: int | None = None, after: int | None = None) -> DataFrame:
        return read_batches(self.spark, self.path("outcomes"), OUTCOME_SCHEMA, before=before, after=after)

    def next_seq(self) -> int:
        seqs = batch_seqs(self.spark, self.path("acks"))
        return (seqs[-1] + 1) if seqs else 1


def pending_batch(log_df: DataFrame, store: ReplicaStore, limit: int | None = None) -> DataFrame:
    """Pending records not acknowledged by the store, optionally the ``limit`` smallest ids."""
    batch = outside(pending(log_df), "change_id", store.acked_ranges())
    if limit is not None:
        batch = smallest(batch, "change_id", limit)
    return batch


# ------------------------------------------------------------------ outcomes


def decide_outcomes(batch: DataFrame, store: ReplicaStore, seq: int, since: int | None = None) -> DataFrame:
    """One outcome row per record of the pinned ``batch`` (see the module docstring).

    Writes the key decisions of batch ``seq`` to the store before the rule checks.
    With ``since``, all batches from that number on count as one: a key that one of
    them applied isn't ``already_present`` to a later one, and an insert supersedes
    those in later ones. Other runs don't count: what one rejected can be corrected by the next.
    """
    spark = batch.sparkSession
    keyed = batch.select("change_id", "table_name", "operation", "old_data", "new_data", *(
        ["row_key"] if "row_key" in batch.columns else []))
    if "row_key" not in batch.columns:
        keyed = with_row_key(keyed)
    is_insert = F.col("operation") == "INSERT"

    # The batch's insert key range per table (a handful of rows): replica and
    # history scans are bounded by it, so Parquet statistics skip row groups of
    # older keys instead of reading every key the replica ever stored.
    insert_tables = {
        r["table_name"]: (r["lo"], r["hi"])
        for r in keyed.where(is_insert)
        .groupBy("table_name").agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi")).collect()
    }
    ranges = {name: bounds for name, bounds in insert_tables.items() if bounds[0] is not None}
    # Keys the replica holds (unique per table, so no fan-out), within those ranges.
    replica_keys = None
    for name, spec in SHOP_TABLES.items():
        if name not in ranges:
            continue
        lo, hi = ranges[name]
        keys = store.table(spec, before=seq).where(F.col(spec.key).between(lo, hi))
        keys = keys.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"))
        replica_keys = keys if replica_keys is None else replica_keys.unionByName(keys)
    # Probe the replica with the batch's keys only: the inner join lets adaptive
    # execution broadcast the (small) batch side and stream the replica keys.
    batch_keys = keyed.where(is_insert & F.col("row_key").isNotNull()).select("table_name", "row_key").distinct()
    if replica_keys is None:
        replica_keys = batch_keys.limit(0)
    present = batch_keys.join(replica_keys, ["table_name", "row_key"]).withColumn("_present", F.lit(True))

    # Earliest insert per key in the earlier batches that count as one with this, within the ranges.
    in_range = F.lit(False)
    for name, (lo, hi) in ranges.items():
        in_range = in_range | ((F.col("table_name") == name) & F.col("row_key").between(lo, hi))
    history = store.outcomes(before=seq if since is not None else 0, after=None if since is None else since - 1)
    earlier = (
        history.where((F.col("operation") == "INSERT") & F.col("row_key").isNotNull() & in_range)
        .groupBy("table_name", "row_key").agg(
            F.min("change_id").alias("_hist_min"),
            F.max(F.col("outcome") == "applied").alias("_hist_applied"),
        )
    )
    inserts = keyed.where(is_insert & F.col("row_key").isNotNull())
    batch_min = min_per_key(inserts, ["table_name", "row_key"], "change_id", "_batch_min")

    marked = (
        keyed.join(present, ["table_name", "row_key"], "left")
        .join(earlier, ["table_name", "row_key"], "left")
        .join(batch_min, ["table_name", "row_key"], "left")
    )
    superseded = (F.col("_batch_min") < F.col("change_id")) | (F.col("_hist_min") < F.col("change_id"))
    # A key is applied once, even if its smaller change id arrives after the one applied.
    superseded = superseded | F.col("_hist_applied")
    marked = marked.select(
        "change_id", "table_name", "operation", "row_key", "new_data",
        F.when(~is_insert, F.lit("skipped"))
        .when(F.col("_present") & ~F.coalesce(F.col("_hist_applied"), F.lit(False)), F.lit("already_present"))
        .when(F.coalesce(superseded, F.lit(False)), F.lit("superseded")).alias("_pre"),
    )
    # Pin the key decisions: the per-table rule checks below each read them,
    # and a written table keeps them from re-running the replica probes.
    write_batch(marked, store.path("decisions"), seq)
    marked = read_batches(spark, store.path("decisions"), DECISION_SCHEMA, only=seq).drop("seq")

    # Rule checks per table for the inserts still undecided.
    undecided = marked.where(F.col("_pre").isNull())
    checked = []
    for name, spec in SHOP_TABLES.items():
        if name not in insert_tables:
            continue
        rows = decode_replica_rows(undecided.where(F.col("table_name") == name), spec)
        reasons = F.when(~F.col("_decodes"), F.array(F.lit("undecodable"))).otherwise(F.col("_failed"))
        rows = rows.withColumn("reasons", reasons)
        if spec.case_blind_unique:
            rows = _case_blind_unique(rows, store, spec, seq)
        checked.append(rows.select("change_id", "reasons"))
    decided = checked[0] if checked else spark.createDataFrame([], "change_id long, reasons array<string>")
    for part in checked[1:]:
        decided = decided.unionByName(part)

    result = marked.join(decided, "change_id", "left").select(
        "change_id", "table_name", "operation", "row_key",
        F.coalesce(
            F.col("_pre"),
            F.when(F.col("reasons").isNull(), F.lit("rejected"))  # no replica for this table
            .when(F.size("reasons") > 0, F.lit("rejected"))
            .otherwise(F.lit("applied")),
        ).alias("outcome"),
        F.when(F.col("_pre").isNotNull(), F.array().cast("array<string>"))
        .otherwise(F.coalesce(F.col("reasons"), F.array(F.lit("no_replica_table")))).alias("reasons"),
        "new_data",
    )
    return result


def _case_blind_unique(rows: DataFrame, store: ReplicaStore, spec: TableSpec, seq: int) -> DataFrame:
    """Reject rows whose unique columns equal, ignoring case, a stored or earlier-applied value."""
    for column in spec.case_blind_unique:
        lower = F.lower(F.col(column))
        rows = rows.withColumn("_lk", lower)
        wanted = rows.select("_lk").where(F.col("_lk").isNotNull()).distinct()
        stored = store.table(spec, before=seq).select(F.lower(F.col(column)).alias("_lk"))
        taken = wanted.join(stored, "_lk").distinct().withColumn("_taken", F.lit(True))
        rows = rows.join(taken, "_lk", "left")
        ok = F.size("reasons") == 0
        first = min_per_key(rows.where(ok & F.col("_lk").isNotNull()), ["_lk"], "change_id", "_first")
        rows = rows.join(first, "_lk", "left")
        later = F.col("change_id") > F.col("_first")
        clash = ok & F.col("_lk").isNotNull() & (F.coalesce(F.col("_taken"), F.lit(False)) | later)
        rows = rows.withColumn(
            "reasons",
            F.when(clash, F.array_sort(F.array_union(F.col("reasons"), F.array(F.lit(f"{column}_taken")))))
            .otherwise(F.col("reasons")),
        ).drop("_lk", "_taken", "_first")
    return rows


# ------------------------------------------------------------------ runs


#: What a run can do with the changes of the known tables: table, operation, outcome.
_GROUPS = [
    (name, operation, outcome) for name in SHOP_TABLES
    for operation, outcomes in (
        ("INSERT", ("applied", "already_present", "superseded", "rejected")), ("UPDATE", ("skipped",)), ("DELETE", ("skipped",)),
    )
    for outcome in outcomes
]


def _tallies() -> list:
    """Counts of each group, and of changes of other tables, taken while the outcomes are written."""
    group = F.struct("table_name", "operation", "outcome")
    tallies = [
        F.count_if(group == F.struct(*map(F.lit, names))).alias(str(i)) for i, names in enumerate(_GROUPS)
    ]
    return [*tallies, F.count_if(~F.col("table_name").isin(*SHOP_TABLES)).alias("others")]


@dataclass
class ReplicationRun:
    seq: int
    outcomes: DataFrame
    summary: list  # (table_name, operation, outcome, count) rows, a few per table

    @property
    def skipped(self) -> dict[tuple[str, str], int]:
        return {(r[0], r[1]): r[3] for r in self.summary if r[2] == "skipped"}


def replicate_once(
    spark: SparkSession,
    log_df: DataFrame,
    store: ReplicaStore,
    *,
    limit: int | None = None,
    since: int | None = None,
    fail_after_writes: bool = False,
) -> ReplicationRun | None:
    """One replication run over ``store``; ``None`` when nothing is pending.

    ``since`` names the first of several batches that together count as one run.

    ``fail_after_writes`` stops the run after the replica writes and before the
    acknowledgement, as a crash would (used to test recovery).
    """
    seq = store.next_seq()
    batch_path = store.path("batches")
    batch = pending_batch(log_df, store, limit)
    if batch.isEmpty():
        return None
    # The pinned batch carries each record's key, so its payloads are parsed for keys once.
    write_batch(with_row_key(batch), batch_path, seq)
    pinned = read_batches(spark, batch_path, PINNED_SCHEMA, only=seq).drop("seq")

    return apply_outcomes(store, decide_outcomes(pinned, store, seq, since), seq, fail_after_writes=fail_after_writes)


def apply_outcomes(
    store: ReplicaStore, decided: DataFrame, seq: int, *, fail_after_writes: bool = False
) -> ReplicationRun:
    """Write the ``decided`` changes as batch ``seq`` of the store, then acknowledge them."""
    spark = store.spark
    counts = Observation()
    write_batch(decided.observe(counts, *_tallies()), store.path("outcomes"), seq)
    outcomes = read_batches(spark, store.path("outcomes"), OUTCOME_SCHEMA, only=seq).drop("seq")

    summary = [(*_GROUPS[int(i)], n) for i, n in counts.get.items() if i != "others" and n]
    if counts.get["others"]:
        others = outcomes.where(~F.col("table_name").isin(*SHOP_TABLES))
        summary += [tuple(r) for r in others.groupBy("table_name", "operation", "outcome").count().collect()]

    def write_applied(name: str) -> None:
        spec = SHOP_TABLES[name]
        rows = outcomes.where((F.col("table_name") == name) & (F.col("outcome") == "applied"))
        rows = rows.select(J.parse(F.col("new_data")).alias("_v"))
        rows = rows.select(*decoded_columns(F.col("_v"), spec)).select(*replica_form(spec))
        write_batch(rows, store.path(f"replica/{spec.replica}"), seq)

    # These small writes don't depend on each other, so none waits for the last task of another.
    with ThreadPoolExecutor(len(SHOP_TABLES)) as pool:
        written = pool.map(write_applied, sorted({r[0] for r in summary if r[2] == "applied"}))
        write_batch(
            outcomes.where(F.col("outcome") == "rejected").select("change_id", "table_name", "row_key", "reasons", "new_data"),
            store.path("quarantine"), seq,
        )
        list(written)  # raises what a write raised
    for table_name, operation, outcome, count in summary:
        if outcome == "skipped":
            log.warning("skipped %d %s changes of %s", count, operation, table_name)
    if fail_after_writes:
        raise RuntimeError("replication stopped before acknowledging")
    store.acknowledge(outcomes, seq)
    return ReplicationRun(seq, outcomes, summary)


def replicate_changes(
    spark: SparkSession, source: str, target: str | None = None, log_df: DataFrame | None = None
) -> DataFrame:
    """Entry point: one run from the log and replica under ``source`` into ``target``.

    Returns the outcomes of this run's batch only, none when nothing is pending.
    """
    target = target or run_dir(spark, "replicate_changes")
    store = ReplicaStore(spark, source, target)
    log_df = log_df if log_df is not None else ShopData(spark, source).audit_log
    run = replicate_once(spark, log_df, store)
    return run.outcomes if run else store.outcomes().drop("seq").limit(0)


def replicate_changes_job(spark: SparkSession, source: str) -> DataFrame:
    return replicate_changes(spark, source).select("change_id", "table_name", "operation", "row_key", "outcome")


def catch_up(
    spark: SparkSession, source: str, target: str, batch_size: int = 100_000, compact_every: int = 20
) -> ReplicaStore:
    """Run replication in batches of ``batch_size`` until nothing is pending.

    The backlog is read, matched with the replica and checked once, and kept in the
    order of its ids. Each batch takes the smallest ids left, writes their rows and
    acknowledges them. It reads its own changes only, so its cost depends neither on
    the log and the replica nor on the batches before it.
    Every ``compact_every`` batches the replica deltas since the last folding
    become one, so a long backlog does not leave readers listing thousands of folders.
    """
    store = ReplicaStore(spark, source, target)
    first = store.next_seq()
    pinned, decided = store.path("batches"), store.path("backlog")
    write_batch(with_row_key(pending_batch(ShopData(spark, source).audit_log, store)), pinned, first)
    backlog = read_batches(spark, pinned, PINNED_SCHEMA, only=first).drop("seq")
    starts = every_nth(backlog, "change_id", batch_size)
    if not starts:
        return store
    write_batch(decide_outcomes(backlog, store, first).orderBy("change_id"), decided, first)
    backlog = read_batches(spark, decided, OUTCOME_SCHEMA, only=first).drop("seq")
    for seq, (start, end) in enumerate(zip(starts, [*starts[1:], None]), first):
        batch = backlog.where(F.col("change_id") >= start)
        apply_outcomes(store, batch if end is None else batch.where(F.col("change_id") < end), seq)
        if compact_every and seq % compact_every == 0:
            store.compact()
    return store


def replica_after_catch_up_job(spark: SparkSession, source: str, batch_size: int = 100_000) -> DataFrame:
    store = catch_up(spark, source, run_dir(spark, "replica_after_catch_up"), batch_size)
    return store.table(SHOP_TABLES["orders"])


# ------------------------------------------------------------------ log reports


def pending_changes_job(spark: SparkSession, source: str) -> DataFrame:
    return (
        pending(ShopData(spark, source).audit_log)
        .select("change_id", "table_name", "operation", "old_data", "new_data")
        .orderBy("change_id")
    )


def change_batch_summary_job(spark: SparkSession, source: str) -> DataFrame:
    return (
        pending(ShopData(spark, source).audit_log)
        .groupBy("table_name", "operation")
        .agg(
            F.count(F.lit(1)).alias("change_count"),
            F.min("change_id").alias("min_change_id"),
            F.max("change_id").alias("max_change_id"),
        )
        .withColumn("will_apply", F.col("operation") == "INSERT")
    )


def max_pending_change_id_job(spark: SparkSession, source: str) -> DataFrame:
    return pending(ShopData(spark, source).audit_log).agg(
        F.max("change_id").alias("max_change_id"), F.count(F.lit(1)).alias("pending_count")
    )


def acknowledge(log_df: DataFrame, acked: DataFrame) -> DataFrame:
    """Flags after acknowledging ``acked``: true for acknowledged ids, else the stored flag."""
    marks = acked.select("change_id").distinct().withColumn("_acked", F.lit(True))
    return log_df.join(marks, "change_id", "left").select(
        "change_id", F.when(F.col("_acked"), F.lit(True)).otherwise(F.col("is_processed")).alias("is_processed")
    )


def acknowledge_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """Pin the read set, persist its acknowledgement, and return every record's flag afterwards."""
    store = ReplicaStore(spark, source, run_dir(spark, "acknowledge_changes"))
    log_df = ShopData(spark, source).audit_log
    seq = store.next_seq()
    store.acknowledge(pending_batch(log_df, store), seq)
    return acknowledge(log_df, store.acked())


def apply_inserts_orders_job(spark: SparkSession, source: str) -> DataFrame:
    """New orders from pending inserts, in replica form, that the replica does not hold yet.

    Appends them to the orders replica delta of a fresh run folder and returns them.
    """
    data = ShopData(spark, source)
    spec = SHOP_TABLES["orders"]
    inserts = pending(data.audit_log).where((F.col("table_name") == "orders") & (F.col("operation") == "INSERT"))
    rows = decode_replica_rows(inserts.select("change_id", "new_data"), spec)
    rows = rows.where(F.col("order_id").isNotNull())
    first = first_per_key(rows, ["order_id"], ["change_id"])
    fresh = first.join(data.orders.select("order_id"), "order_id", "left_anti")
    valid = fresh.where(F.col("_decodes") & (F.size("_failed") == 0)).select(*spec.columns)
    store = ReplicaStore(spark, source, run_dir(spark, "apply_inserts_orders"))
    write_batch(valid, store.path(f"replica/{spec.replica}"), 1)
    return read_batches(spark, store.path(f"replica/{spec.replica}"), spec.schema).drop("seq")


def find_lost_acknowledged_rows_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    processed = with_row_key(
        data.audit_log.where((F.col("operation") == "INSERT") & (F.col("is_processed") == F.lit(True)))
    )
    keys = None
    for name, spec in SHOP_TABLES.items():
        part = data(spec.replica).select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"))
        keys = part if keys is None else keys.unionByName(part)
    return processed.join(keys, ["table_name", "row_key"], "left_anti").select(
        "change_id", "table_name", "row_key", "operation_time"
    )


def replica_lag_by_table_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    log_df = data.audit_log
    is_pending = F.col("is_processed") == F.lit(False)
    per_table = log_df.groupBy("table_name").agg(
        F.count(F.when(is_pending, 1)).alias("pending_changes"),
        F.count(F.when(is_pending & (F.col("operation") == "INSERT"), 1)).alias("pending_inserts"),
        F.min(F.when(is_pending, F.col("operation_time"))).alias("oldest_pending_time"),
    )
    counts, keys = None, None
    for name, spec in SHOP_TABLES.items():
        table = data(spec.replica)
        c = table.agg(F.count(F.lit(1)).alias("replica_rows")).select(F.lit(name).alias("table_name"), "replica_rows")
        k = table.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"))
        counts = c if counts is None else counts.unionByName(c)
        keys = k if keys is None else keys.unionByName(k)
    inserts = with_row_key(pending(log_df).where(F.col("operation") == "INSERT")).where(F.col("row_key").isNotNull())
    missing = (
        inserts.join(keys, ["table_name", "row_key"], "left_anti")
        .groupBy("table_name").agg(F.countDistinct("row_key").alias("missing_keys"))
    )
    return (
        per_table.join(counts, "table_name", "left")
        .join(missing, "table_name", "left")
        .select(
            "table_name", "pending_changes", "pending_inserts", "oldest_pending_time",
            F.col("replica_rows").cast("long").alias("replica_rows"),
            F.coalesce(F.col("missing_keys"), F.lit(0)).cast("long").alias("missing_keys"),
        )
    )


def compact(log_df: DataFrame, as_of: str = "2026-07-01T00:00:00", retention_days: int = 7) -> DataFrame:
    """Keep every record a run may need: drop only acknowledged records older than the retention."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(retention_days))
    drop = (F.col("is_processed") == F.lit(True)) & (F.col("operation_time") < cutoff)
    return log_df.where(~F.coalesce(drop, F.lit(False)))


def compact_change_log_job(
    spark: SparkSession, source: str, as_of: str = "2026-07-01T00:00:00", retention_days: int = 7
) -> DataFrame:
    """Rewrite the log without expired acknowledged records, published as one snapshot."""
    base = f"{run_dir(spark, 'compact_change_log')}/audit_log"
    publish_snapshot(compact(ShopData(spark, source).audit_log, as_of, retention_days), base)
    return read_published(spark, base, AUDIT_LOG)


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

PENDING_CHANGES_SQL = """
SELECT change_id, table_name, operation, old_data, new_data FROM audit_log
WHERE is_processed = false ORDER BY change_id
"""

CHANGE_BATCH_SUMMARY_SQL = """
SELECT table_name, operation, count(*)::BIGINT AS change_count, min(change_id) AS min_change_id,
       max(change_id) AS max_change_id, operation = 'INSERT' AS will_apply
FROM audit_log WHERE is_processed = false GROUP BY table_name, operation
"""

MAX_PENDING_CHANGE_ID_SQL = """
SELECT max(change_id) AS max_change_id, count(*)::BIGINT AS pending_count
FROM audit_log WHERE is_processed = false
"""

ACKNOWLEDGE_CHANGES_SQL = """
SELECT change_id, CASE WHEN is_processed = false THEN true ELSE is_processed END AS is_processed FROM audit_log
"""

_KEY_CASE = """CASE table_name
  WHEN 'users' THEN TRY_CAST(json_extract({p}, '$.user_id') AS BIGINT)
  WHEN 'productcategories' THEN TRY_CAST(json_extract({p}, '$.category_id') AS BIGINT)
  WHEN 'products' THEN TRY_CAST(json_extract({p}, '$.product_id') AS BIGINT)
  WHEN 'orders' THEN TRY_CAST(json_extract({p}, '$.order_id') AS BIGINT)
  WHEN 'orderdetails' THEN TRY_CAST(json_extract({p}, '$.order_detail_id') AS BIGINT)
  WHEN 'reviews' THEN TRY_CAST(json_extract({p}, '$.review_id') AS BIGINT)
  WHEN 'loyaltypoints' THEN TRY_CAST(json_extract({p}, '$.loyalty_id') AS BIGINT) END"""

_REPLICA_KEYS = """
  SELECT 'users' AS table_name, user_id AS row_key FROM rep_users
  UNION ALL SELECT 'productcategories', category_id FROM rep_categories
  UNION ALL SELECT 'products', product_id FROM rep_products
  UNION ALL SELECT 'orders', order_id FROM rep_orders
  UNION ALL SELECT 'orderdetails', order_detail_id FROM rep_orderdetails
  UNION ALL SELECT 'reviews', review_id FROM rep_reviews
  UNION ALL SELECT 'loyaltypoints', loyalty_id FROM rep_loyaltypoints"""

FIND_LOST_ACKNOWLEDGED_ROWS_SQL = f"""
WITH k AS ({_REPLICA_KEYS}),
l AS (SELECT change_id, table_name, {_KEY_CASE.format(p='new_data')} AS row_key, operation_time
      FROM audit_log WHERE operation = 'INSERT' AND is_processed = true)
SELECT l.* FROM l WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.table_name = l.table_name AND k.row_key = l.row_key)
"""

REPLICA_LAG_BY_TABLE_SQL = f"""
WITH k AS ({_REPLICA_KEYS}),
counts AS (SELECT table_name, count(*)::BIGINT AS replica_rows FROM k GROUP BY table_name),
p AS (SELECT table_name, {_KEY_CASE.format(p='new_data')} AS row_key FROM audit_log
      WHERE is_processed = false AND operation = 'INSERT'),
m AS (SELECT table_name, count(DISTINCT row_key)::BIGINT AS missing_keys FROM p
      WHERE row_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.table_name = p.table_name AND k.row_key = p.row_key)
      GROUP BY table_name),
t AS (SELECT table_name,
        count(*) FILTER (WHERE is_processed = false)::BIGINT AS pending_changes,
        count(*) FILTER (WHERE is_processed = false AND operation = 'INSERT')::BIGINT AS pending_inserts,
        min(operation_time) FILTER (WHERE is_processed = false) AS oldest_pending_time
      FROM audit_log GROUP BY table_name)
SELECT t.*, counts.replica_rows, coalesce(m.missing_keys, 0)::BIGINT AS missing_keys
FROM t LEFT JOIN counts USING (table_name) LEFT JOIN m USING (table_name)
"""

COMPACT_CHANGE_LOG_SQL = """
SELECT * FROM audit_log
WHERE NOT coalesce(is_processed = true AND operation_time < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY, false)
"""


def _sql_field(spec: TableSpec, name: str) -> str:
    """DuckDB expression decoding field ``name`` of payload ``j`` as the spec's type."""
    dtype = spec.schema[name].dataType
    text = f"json_extract_string(j, '$.{name}')"
    if isinstance(dtype, T.TimestampNTZType):
        pattern = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"
        return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS TIMESTAMP) END"
    if isinstance(dtype, T.StringType):
        return text
    return f"TRY_CAST({text} AS {dtype.simpleString().upper()})"


def _sql_replica_checks(spec: TableSpec) -> str:
    """DuckDB SELECT over ``undecided`` rows of one table: change_id and whether the row may be applied."""
    decoded = ", ".join(f"{_sql_field(spec, f)} AS {f}" for f in spec.columns)
    decodes = " AND ".join(
        f"(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' OR {_sql_field(spec, f)} IS NOT NULL)"
        for f in spec.columns
    )
    formed = []
    for f in spec.columns:
        dtype = spec.schema[f].dataType
        if f in spec.domains:
            formed.append(f"lower({f}) AS {f}")
        elif isinstance(dtype, T.TimestampNTZType):
            formed.append(f"date_trunc('second', {f} + INTERVAL 500 MILLISECOND) AS {f}")
        else:
            formed.append(f)
    rules = [f"{c} IS NOT NULL" for c in spec.required]
    rules += [f"({c} IS NULL OR {c} IN ({', '.join(repr(v) for v in vals)}))" for c, vals in spec.domains.items()]
    rules += [f"({c} IS NULL OR {c} >= 0)" for c in spec.non_negative]
    rules += [f"({c} IS NULL OR {c} >= 1)" for c in spec.positive]
    rules += [f"({c} IS NULL OR {c} BETWEEN {lo} AND {hi})" for c, (lo, hi) in spec.ranges.items()]
    rules += [f"({c} IS NULL OR length({c}) <= {n})" for c, n in spec.max_lengths.items()]
    return (
        f"SELECT *, decodes AND {' AND '.join(rules)} AS ok FROM ("
        f"SELECT change_id, decodes, {', '.join(formed)} FROM ("
        f"SELECT change_id, coalesce(json_valid(j) AND json_type(j) = 'OBJECT', false) "
        f"AND {decodes} AS decodes, {decoded} "
        f"FROM undecided WHERE table_name = '{spec.name}' AND json_valid(j)))"
    )


def _replicate_sql(select: str) -> str:
    """DuckDB SQL for one replication run over the whole pending backlog, then ``select``."""
    checks = "\nUNION ALL BY NAME\n".join(
        f"SELECT change_id, ok, {'lower(email) AS email_key' if spec.case_blind_unique else 'NULL AS email_key'} "
        f"FROM ({_sql_replica_checks(spec)})"
        for spec in SHOP_TABLES.values()
    )
    per_table = "\n".join(
        f"{spec.name}_rows AS ({_sql_replica_checks(spec)})," for spec in SHOP_TABLES.values()
    )
    return f"""
WITH b AS (SELECT change_id, table_name, operation,
             CASE WHEN operation = 'INSERT' THEN new_data ELSE old_data END AS p, new_data
           FROM audit_log WHERE is_processed = false),
k AS (SELECT *, CASE WHEN json_valid(p) THEN {_KEY_CASE.format(p='p')} END AS row_key FROM b),
rk AS ({_REPLICA_KEYS}),
pre AS (SELECT k.*, CASE WHEN operation <> 'INSERT' THEN 'skipped'
    WHEN EXISTS (SELECT 1 FROM rk WHERE rk.table_name = k.table_name AND rk.row_key = k.row_key) THEN 'already_present'
    WHEN EXISTS (SELECT 1 FROM k k2 WHERE k2.operation = 'INSERT' AND k2.table_name = k.table_name
                 AND k2.row_key = k.row_key AND k2.change_id < k.change_id) THEN 'superseded' END AS pre
  FROM k),
undecided AS (SELECT change_id, table_name, new_data AS j FROM pre WHERE pre IS NULL),
{per_table}
checked AS ({checks}),
ranked AS (SELECT c.*, CASE WHEN c.ok AND c.email_key IS NOT NULL THEN
      row_number() OVER (PARTITION BY c.ok, c.email_key ORDER BY c.change_id) END AS email_rank
    FROM checked c),
final AS (SELECT r.change_id, r.ok AND coalesce(r.email_rank, 1) = 1
      AND NOT (r.email_key IS NOT NULL AND EXISTS (SELECT 1 FROM rep_users u WHERE lower(u.email) = r.email_key)) AS ok
    FROM ranked r),
outcomes AS (SELECT pre.change_id, pre.table_name, pre.operation, pre.row_key,
    coalesce(pre.pre, CASE WHEN f.ok THEN 'applied' ELSE 'rejected' END) AS outcome
  FROM pre LEFT JOIN final f ON pre.change_id = f.change_id)
{select}
"""


REPLICATE_CHANGES_SQL = _replicate_sql("SELECT * FROM outcomes")

REPLICA_AFTER_CATCH_UP_SQL = _replicate_sql(
    "SELECT * FROM rep_orders UNION ALL "
    "SELECT o.order_id, o.user_id, o.order_date, o.total_amount, o.status, o.delivery_date "
    "FROM orders_rows o JOIN outcomes x ON o.change_id = x.change_id WHERE x.outcome = 'applied'"
)

APPLY_INSERTS_ORDERS_SQL = f"""
WITH undecided AS (
  SELECT change_id, table_name, new_data AS j FROM audit_log
  WHERE is_processed = false AND table_name = 'orders' AND operation = 'INSERT'),
o AS ({_sql_replica_checks(ORDERS_SPEC)}),
first AS (SELECT * FROM o WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1)
SELECT order_id, user_id, order_date, total_amount, status, delivery_date FROM first
WHERE ok AND NOT EXISTS (SELECT 1 FROM rep_orders r WHERE r.order_id = first.order_id)
"""
