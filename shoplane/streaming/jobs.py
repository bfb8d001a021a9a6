"""Streaming jobs over the exported topics and the change log.

Each job runs its stream until it has read everything available
(``availableNow``), leaving its outputs and checkpoint in a run folder, and
returns the resulting table. Pointed at Kafka with a processing-time trigger
the same handlers run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.columns import mean_2dp, truncate_ntz
from shoplane.operators.keyed_state import current_rows, write_touched, write_whole
from shoplane.operators.keys import first_per_key
from shoplane.plans import events, marts, replication
from shoplane.plans.events import MESSAGE_KEY
from shoplane.plans.replication import ReplicaStore, replicate_once
from shoplane.schemas import AUDIT_LOG, REVIEW_TOPIC, SHOP_TABLES, USER_TOPIC
from shoplane.session import run_dir
from shoplane.sources.sinks import (
    _fs, batch_seqs, list_names, path_exists, publish_snapshot, read_batches, read_published, touch_marker, write_batch,
)
from shoplane.sources.tables import ShopData, table_path
from shoplane.sources.topics import file_topic_stream
from shoplane.streaming.consumer import TopicConsumer, consume_folder

# ------------------------------------------------------------------ consumer views


def _consume(spark, source, job, **kwargs) -> TopicConsumer:
    return consume_folder(spark, source, table_path(source, "topic_messages"), run_dir(spark, job), **kwargs)


def ingest_user_events_job(spark: SparkSession, source: str) -> DataFrame:
    consumer = _consume(spark, source, "ingest_user_events", topics=(USER_TOPIC,))
    return consumer.new_users().select(
        "user_id", "first_name", "last_name", "email", "phone", "registration_date", "loyalty_status",
        "source_partition", "source_offset",
    )


def _review_consumer(spark, source, job, **kwargs) -> TopicConsumer:
    return _consume(spark, source, job, topics=(REVIEW_TOPIC,), reviews_see_new_users=False, **kwargs)


def ingest_review_events_job(spark: SparkSession, source: str) -> DataFrame:
    consumer = _review_consumer(spark, source, "ingest_review_events")
    return consumer.new_reviews().select(
        "review_id", "user_id", "product_id", "rating", "review_text", "created_at", "source_partition", "source_offset"
    )


def ingest_topic_events_job(spark: SparkSession, source: str) -> DataFrame:
    consumer = _consume(spark, source, "ingest_topic_events")
    return consumer.outcomes().select(*MESSAGE_KEY, "outcome", "reasons", "inserted_key")


def isolate_bad_events_job(spark: SparkSession, source: str) -> DataFrame:
    return _consume(spark, source, "isolate_bad_events").quarantine()


def quarantine_summary_job(spark: SparkSession, source: str) -> DataFrame:
    outcomes = _consume(spark, source, "quarantine_summary").outcomes()
    o = F.col("outcome")
    return outcomes.groupBy("topic", truncate_ntz(F.col("broker_time"), "hour").alias("arrival_hour")).agg(
        F.count(F.when(o.isin("user_inserted", "review_inserted"), 1)).alias("inserted"),
        F.count(F.when(o == "user_duplicate", 1)).alias("duplicates"),
        F.count(F.when(o == "rejected", 1)).alias("rejected"),
        F.count(F.when(o == "ignored", 1)).alias("ignored"),
    )


def assign_user_keys_job(spark: SparkSession, source: str) -> DataFrame:
    consumer = _consume(spark, source, "assign_user_keys", topics=(USER_TOPIC,))
    return consumer.new_users().select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "email", "user_id"
    )


def late_review_events_job(spark: SparkSession, source: str) -> DataFrame:
    reviews = _review_consumer(spark, source, "late_review_events").new_reviews()
    exact_micros = F.expr("timestampdiff(MICROSECOND, created_at, broker_time)")
    return reviews.groupBy(F.to_date("broker_time").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(exact_micros > 86_400_000_000, 1)).alias("late"),
        F.max(F.floor(exact_micros / 1_000_000)).cast("long").alias("max_lateness_seconds"),
    )


# ------------------------------------------------------------------ streaming marts

RATINGS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("s", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
])
USER_TOTALS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("order_count", T.LongType()),
    T.StructField("total_spent", T.DecimalType(20, 2)), T.StructField("n", T.LongType()), T.StructField("s", T.LongType()),
])


def _reviews_per(key: str, reviews: DataFrame) -> DataFrame:
    """Review count ``n`` and rating sum ``s`` per ``key``."""
    return reviews.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("long").alias("s"))


def streaming_product_ratings_job(spark: SparkSession, source: str) -> DataFrame:
    """Running review count and mean rating per product from accepted review events.

    Each micro-batch writes new totals of the products that it has reviews of. A
    replayed batch replaces its own rows, so nothing counts twice, and a batch
    costs the same however many came before.
    """
    target = run_dir(spark, "streaming_product_ratings")
    folder = f"{target}/ratings"

    def add(spark: SparkSession, inserted: DataFrame, seq: int) -> None:
        fresh = _reviews_per("product_id", inserted)
        known = current_rows(spark, folder, RATINGS, "product_id", before=seq, among=fresh).select("product_id", "n", "s")
        totals = known.unionByName(fresh).groupBy("product_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        totals = totals.withColumn("average_rating", mean_2dp(F.col("s"), F.col("n")))
        write_touched(totals, folder, RATINGS, "product_id", seq)

    _review_consumer_at(spark, source, target, (add,))
    return read_product_ratings(spark, folder)


def read_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of the running ratings at ``folder``."""
    return current_rows(spark, folder, RATINGS, "product_id").select(
        "product_id", F.col("n").alias("event_reviews"), "average_rating"
    )


def _review_consumer_at(spark, source, target, hooks) -> TopicConsumer:
    return consume_folder(
        spark, source, table_path(source, "topic_messages"), target,
        topics=(REVIEW_TOPIC,), reviews_see_new_users=False, review_hooks=hooks,
    )


def streaming_user_activity_job(spark: SparkSession, source: str) -> DataFrame:
    """The user activity mart kept current as review events arrive.

    Stored orders and reviews are aggregated once, into the totals of every user
    with an order. Each micro-batch writes new totals of the users whose reviews it
    has. A replayed batch replaces its own rows, so nothing counts twice, and facts
    are never read again.
    """
    folder = run_dir(spark, "streaming_user_activity")
    totals = f"{folder}/user_totals"
    write_whole(_stored_user_totals(ShopData(spark, source)), totals, 0)

    def add(spark: SparkSession, inserted: DataFrame, seq: int) -> None:
        fresh = _reviews_per("user_id", inserted).select("user_id", F.col("n").alias("_n"), F.col("s").alias("_s"))
        known = current_rows(spark, totals, USER_TOTALS, "user_id", before=seq, among=fresh).join(fresh, "user_id")
        write_touched(known.withColumns({c: F.col(c) + F.col(f"_{c}") for c in ("n", "s")}), totals, USER_TOTALS, "user_id", seq)

    _review_consumer_at(spark, source, folder, (add,))
    return read_user_activity(spark, totals)


def _stored_user_totals(data: ShopData) -> DataFrame:
    """Every user with an order: name, orders, and count and rating sum of the reviews, 0 where there are none."""
    orders = data.orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(20,2)").alias("total_spent")
    )
    reviews = _reviews_per("user_id", data.reviews.where(F.col("user_id").isNotNull()))
    users = data.users.select("user_id", "first_name", "last_name")
    return users.join(orders, "user_id").join(reviews, "user_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n", "s")}
    )


def read_user_activity(spark: SparkSession, totals: str) -> DataFrame:
    """The mart from the current version of the user totals: users with an order and a review."""
    return current_rows(spark, totals, USER_TOTALS, "user_id").where("n > 0").select(
        "user_id", "first_name", "last_name", "order_count", "total_spent",
        F.col("n").alias("total_reviews"), mean_2dp(F.col("s"), F.col("n")).alias("average_rating"),
    )


# ------------------------------------------------------------------ landing and rates

LANDED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("broker_time", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()), T.StructField("arrival_date", T.DateType()),
])


RATES = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("messages", T.LongType()), T.StructField("value_bytes", T.LongType()),
])


def land_messages(
    spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str,
    after: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Land raw messages once each, partitioned by topic and arrival date.

    Copies of a message share its broker time, so the check against what is
    already landed only reads the arrival dates the batch touches. ``after`` is
    called with all landed messages of these dates and the batch's number.
    """

    def landed_on(dates: list) -> DataFrame:
        # Dates as literals prune the folders that are listed and read; a batch spans few of them.
        date = F.col("arrival_date")
        wanted = date.isin([d for d in dates if d is not None])
        return spark.read.schema(LANDED).parquet(folder).where(wanted | date.isNull() if None in dates else wanted)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(MESSAGE_KEY).withColumn("arrival_date", F.to_date("broker_time"))
        dates = [r[0] for r in rows.select("arrival_date").distinct().collect()]
        if path_exists(spark, folder):
            rows = rows.join(landed_on(dates).select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
        rows.select(*[f.name for f in LANDED.fields]).write.mode("append").partitionBy("topic", "arrival_date").parquet(folder)
        if after is not None:
            after(landed_on(dates), batch_id)

    (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def land_topic_messages_job(spark: SparkSession, source: str) -> DataFrame:
    target = run_dir(spark, "land_topic_messages")
    folder = f"{target}/landed"
    land_messages(spark, file_topic_stream(spark, table_path(source, "topic_messages")), folder, f"{target}/_checkpoint")
    return spark.read.schema(LANDED).parquet(folder).select(
        "topic", "partition", "offset", "value", "broker_time", "arrival_date"
    )


def message_rates(spark: SparkSession, stream: DataFrame, target: str) -> DataFrame:
    """Messages and UTF-8 bytes per topic and minute of broker time.

    Messages are landed once each, and every micro-batch counts the dates that it
    touches anew from there. A late message thus counts in its own minute, a
    replayed batch changes nothing, and the stream keeps no state.
    """
    rates = f"{target}/rates"

    def count(landed: DataFrame, batch_id: int) -> None:
        minutes = landed.groupBy("topic", truncate_ntz(F.col("broker_time"), "minute").alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        )
        write_batch(minutes, rates, batch_id)

    land_messages(spark, stream, f"{target}/landed", f"{target}/_checkpoint", after=count)
    return first_per_key(read_batches(spark, rates, RATES), ["topic", "window_start"], ["seq"], last=True).drop("seq")


def topic_message_rate_job(spark: SparkSession, source: str) -> DataFrame:
    stream = file_topic_stream(spark, table_path(source, "topic_messages"))
    return message_rates(spark, stream, run_dir(spark, "topic_message_rate"))


# ------------------------------------------------------------------ replication as a stream


def stream_replicate(
    spark: SparkSession, source: str, log_path: str, target: str, max_files_per_trigger: int | None = None
) -> ReplicaStore:
    """Replicate pending changes per micro-batch of a change-log stream.

    Each micro-batch is pinned, applied and then acknowledged, so a replayed
    micro-batch finds its changes acknowledged or repeats its own partitions.
    Outcomes are those of one run over all changes, however the stream splits
    them, given that the log's files arrive in the order of their change ids.
    """
    store = ReplicaStore(spark, source, target)
    # The number of the stream's first batch outlives restarts.
    starts = list_names(spark, store.path("stream_starts"))
    if not starts:
        starts = [f"{store.next_seq():012d}"]
        touch_marker(spark, store.path(f"stream_starts/{starts[0]}"))
    since = int(starts[0])
    fs_stream = spark.readStream.schema(AUDIT_LOG)
    if max_files_per_trigger:
        fs_stream = fs_stream.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = _fs(spark, log_path)
    if fs.getFileStatus(jpath).isFile():
        parent, name = log_path.rstrip("/").rsplit("/", 1)
        stream = fs_stream.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    else:
        stream = fs_stream.parquet(log_path)
    stream = stream.where(F.col("is_processed") == F.lit(False))

    def run(batch: DataFrame, batch_id: int) -> None:
        replicate_once(spark, batch, store, since=since)

    (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{target}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return store


def stream_replicate_changes_job(spark: SparkSession, source: str) -> DataFrame:
    store = stream_replicate(spark, source, table_path(source, "audit_log"), run_dir(spark, "stream_replicate_changes"))
    return store.outcomes().select("change_id", "table_name", "operation", "row_key", "outcome")


# ------------------------------------------------------------------ whole flows


def _applied_rows(store: ReplicaStore, name: str, after: int = 0) -> DataFrame:
    """Rows that replication runs with a number above ``after`` applied."""
    spec = SHOP_TABLES[name]
    rows = read_batches(store.spark, store.path(f"replica/{spec.replica}"), spec.schema)
    return rows.where(F.col("seq") > after).drop("seq")


def refreshed_user_activity_job(spark: SparkSession, source: str) -> DataFrame:
    """Events to mart: ingest review events, replicate pending inserts, then build the mart."""
    target = run_dir(spark, "refreshed_user_activity")
    consumer = _review_consumer_at(spark, source, f"{target}/events", ())
    store = ReplicaStore(spark, source, f"{target}/replication")
    replicate_once(spark, ShopData(spark, source).audit_log, store)
    users = store.table(SHOP_TABLES["users"])
    orders = store.table(SHOP_TABLES["orders"])
    reviews = store.table(SHOP_TABLES["reviews"]).unionByName(
        consumer.new_reviews().select(*SHOP_TABLES["reviews"].columns)
    )
    mart = marts.user_activity(users, orders, reviews)
    base = f"{target}/mart"
    publish_snapshot(mart, base)
    return read_published(spark, base)


MART_ROWS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("order_count", T.LongType()),
    T.StructField("total_spent", T.DecimalType(20, 2)), T.StructField("total_reviews", T.LongType()),
    T.StructField("average_rating", T.DoubleType()), T.StructField("present", T.BooleanType()),
])


def read_merged_mart(spark: SparkSession, base: str) -> DataFrame:
    """The mart as the latest row per user over its merge batches (rows marked absent drop out)."""
    rows = read_batches(spark, base, MART_ROWS)
    latest = first_per_key(rows, ["user_id"], ["seq"], last=True)
    return latest.where("present").drop("present", "seq")


def merge_user_activity_increment_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge only the users touched by newly replicated rows into the stored activity mart.

    The mart is stored as merge batches: the first holds the whole mart, and
    each merge adds one batch with the recomputed rows of touched users only
    (their orders and reviews alone are re-aggregated). Rows of untouched
    users are never rewritten; readers take each user's latest row.
    """
    target = target or run_dir(spark, "merge_user_activity_increment")
    data = ShopData(spark, source)
    mart_base = f"{target}/mart"
    merges = batch_seqs(spark, mart_base)
    if not merges:
        previous = marts.user_activity(data.users, data.orders, data.reviews).withColumn("present", F.lit(True))
        write_batch(previous, mart_base, 1)
        merges = [1]
    store = ReplicaStore(spark, source, f"{target}/replication")
    replicate_once(spark, data.audit_log, store)
    # Merge n takes in replication run n - 1; a run whose merge was lost is taken in with the next one.
    done = merges[-1] - 1
    latest = max([done, *batch_seqs(spark, store.path("acks"))])
    if latest == done:
        return read_merged_mart(spark, mart_base)
    touched = (
        _applied_rows(store, "users", done).select("user_id")
        .unionByName(_applied_rows(store, "orders", done).select("user_id"))
        .unionByName(_applied_rows(store, "reviews", done).select("user_id"))
        .where(F.col("user_id").isNotNull()).distinct()
    )
    users = store.table(SHOP_TABLES["users"]).join(touched, "user_id", "left_semi")
    orders = store.table(SHOP_TABLES["orders"]).join(touched, "user_id", "left_semi")
    reviews = store.table(SHOP_TABLES["reviews"]).join(touched, "user_id", "left_semi")
    fresh = marts.user_activity(users, orders, reviews).withColumn("present", F.lit(True))
    # Touched users that do not qualify (any more) get an absent row.
    absent = touched.join(fresh.select("user_id"), "user_id", "left_anti").select(
        "user_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MART_ROWS.fields[1:-1]],
        F.lit(False).alias("present"),
    )
    write_batch(fresh.unionByName(absent), mart_base, latest + 1)
    return read_merged_mart(spark, mart_base)


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

STREAMING_USER_ACTIVITY_SQL = f"""
WITH {events.EVENTS_CTE},
all_reviews AS (SELECT user_id, rating FROM rep_reviews UNION ALL SELECT user_id, rating FROM good_reviews),
{marts.user_activity_sql("rep_users", "rep_orders", "all_reviews")}
"""

_APPLIED = """,
all_users AS (SELECT user_id, first_name, last_name FROM rep_users
              UNION ALL SELECT t.user_id, t.first_name, t.last_name FROM users_rows t
              JOIN outcomes x ON t.change_id = x.change_id WHERE x.outcome = 'applied'),
all_orders AS (SELECT user_id, total_amount FROM rep_orders
               UNION ALL SELECT t.user_id, t.total_amount FROM orders_rows t
               JOIN outcomes x ON t.change_id = x.change_id WHERE x.outcome = 'applied'),
applied_reviews AS (SELECT t.user_id, t.rating FROM reviews_rows t
                    JOIN outcomes x ON t.change_id = x.change_id WHERE x.outcome = 'applied')"""

REFRESHED_USER_ACTIVITY_SQL = replication._replicate_sql(
    _APPLIED + f""", {events.EVENTS_CTE},
all_reviews AS (SELECT user_id, rating FROM rep_reviews UNION ALL SELECT * FROM applied_reviews
                UNION ALL SELECT user_id, rating FROM good_reviews),
{marts.user_activity_sql("all_users", "all_orders", "all_reviews")}"""
)

MERGE_USER_ACTIVITY_INCREMENT_SQL = replication._replicate_sql(
    _APPLIED + f""",
all_reviews AS (SELECT user_id, rating FROM rep_reviews UNION ALL SELECT * FROM applied_reviews),
{marts.user_activity_sql("all_users", "all_orders", "all_reviews")}"""
)
