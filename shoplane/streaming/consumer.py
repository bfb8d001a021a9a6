"""The event consumer: topics to the users and reviews tables, exactly once.

A Structured Streaming query reads the topics and hands each micro-batch to
:class:`TopicConsumer`, which

1. drops redelivered copies, within the batch and against every message an
   earlier batch already decided (its outcome log);
2. validates user events and inserts each valid one whose email (compared
   exactly) is neither stored nor taken by an earlier event, ordered by
   ``(broker_time, partition, offset)``; new ids continue above the stored
   maximum;
3. validates review events against the users (including those just inserted,
   so users are applied before reviews) and products, and inserts every valid
   one, duplicates of content included;
4. records each message's outcome, and the rejected ones with their raw text
   in a quarantine table.

Outputs are written as ``seq=<batch>`` partitions with overwrite and decisions
read only earlier batches, so a batch re-run after a crash replaces its own
partial output: together with the stream checkpoint, a restart neither loses
nor repeats a user or a review. The user and review tables are the base
snapshot plus these deltas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.operators.keys import assign_consecutive_ids, first_per_key
from shoplane.plans.events import MESSAGE_KEY, distinct_messages, validate_reviews, validate_users
from shoplane.schemas import REVIEW_TOPIC, REVIEWS, USER_TOPIC, USERS
from shoplane.sources.sinks import read_batches, write_batch
from shoplane.sources.tables import read_table
from shoplane.sources.topics import file_topic_stream

_SOURCE_COLS = [
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampNTZType()),
]
USER_ROWS = T.StructType(list(USERS.schema.fields) + _SOURCE_COLS)
REVIEW_ROWS = T.StructType(list(REVIEWS.schema.fields) + _SOURCE_COLS)
OUTCOMES = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("inserted_key", T.LongType()),
    T.StructField("broker_time", T.TimestampNTZType()), T.StructField("value", T.StringType()),
])
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

EVENT_ORDER = ["broker_time", "partition", "offset"]

BatchHook = Callable[[SparkSession, DataFrame, int], None]


class TopicConsumer:
    """Micro-batch handler writing users, reviews, outcomes and quarantine under ``target``.

    ``base`` is the folder holding the stored ``rep_users``, ``rep_products``
    and ``rep_reviews``. With ``reviews_see_new_users`` false, reviews are
    checked against the stored users only. ``review_hooks`` get each batch's
    inserted reviews (used by the streaming marts).
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        target: str,
        *,
        reviews_see_new_users: bool = True,
        review_hooks: tuple[BatchHook, ...] = (),
    ):
        self.spark = spark
        self.base = base
        self.target = target
        self.reviews_see_new_users = reviews_see_new_users
        self.review_hooks = review_hooks
        self._last_ids: dict[str, tuple[int, int]] = {}  # key column: batch, highest id after it

    # tables --------------------------------------------------------------
    def path(self, part: str) -> str:
        return f"{self.target}/{part}"

    def new_users(self, before: int | None = None) -> DataFrame:
        return read_batches(self.spark, self.path("users"), USER_ROWS, before=before).drop("seq")

    def new_reviews(self, before: int | None = None) -> DataFrame:
        return read_batches(self.spark, self.path("reviews"), REVIEW_ROWS, before=before).drop("seq")

    def outcomes(self, before: int | None = None) -> DataFrame:
        return read_batches(self.spark, self.path("outcomes"), OUTCOMES, before=before).drop("seq")

    def retried_reviews(self, before: int | None = None) -> DataFrame:
        """Reviews that were rejected at first and inserted by a later retry."""
        return read_batches(self.spark, self.path("retried_reviews"), REVIEW_ROWS, before=before).drop("seq")

    def quarantine(self) -> DataFrame:
        """Rejected messages, without the reviews that a retry has inserted since."""
        rejected = read_batches(self.spark, self.path("quarantine"), QUARANTINE).drop("seq")
        inserted = self.retried_reviews().select(
            F.lit(REVIEW_TOPIC).alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")
        )
        return rejected.join(inserted, MESSAGE_KEY, "left_anti").select(*QUARANTINE.names)

    def users_table(self, before: int | None = None) -> DataFrame:
        base = read_table(self.spark, self.base, "rep_users")
        return base.unionByName(self.new_users(before).select(*USERS.columns))

    def reviews_table(self, before: int | None = None, before_retry: int | None = None) -> DataFrame:
        base = read_table(self.spark, self.base, "rep_reviews")
        added = self.new_reviews(before).unionByName(self.retried_reviews(before_retry))
        return base.unionByName(added.select(*REVIEWS.columns))

    # ids -----------------------------------------------------------------
    def forget_ids(self) -> None:
        """Look the highest stored ids up again with the next batch."""
        self._last_ids.clear()

    def _write_numbered(self, rows: DataFrame, part: str, key: str, seq: int, stored: DataFrame) -> None:
        """Write ``rows`` as batch ``seq`` of ``part`` with ids in ``key`` above all ``stored`` ones.

        Only the first batch of a run, or a repeated one, looks for the highest stored id.
        """
        last, highest = self._last_ids.get(key, (seq, 0))
        if last >= seq:
            highest = int(stored.agg(F.max(key)).first()[0] or 0)
        numbered = assign_consecutive_ids(rows, EVENT_ORDER, highest, key)
        columns = (USERS if part == "users" else REVIEWS).columns
        out = numbered.select(
            *columns, F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "broker_time"
        )
        counts = Observation()
        write_batch(out.observe(counts, F.count(F.lit(1)).alias("rows")), self.path(part), seq)
        self._last_ids[key] = (seq, highest + counts.get["rows"])

    # batch ---------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        seq = int(batch_id) + 1
        spark = self.spark
        # Copies share their broker time: outcomes outside the batch's times are pruned by the files' statistics.
        first, last = batch.agg(F.min("broker_time"), F.max("broker_time")).first()
        time = F.col("broker_time")
        first, last = (F.lit(t and t.isoformat()).cast("timestamp_ntz") for t in (first, last))
        decided = self.outcomes(before=seq).where(time.between(first, last) | time.isNull())
        msgs = distinct_messages(batch).join(decided.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        held = self._held = [msgs.persist()]  # everything that this batch caches
        try:
            parts = [self._users(msgs, seq), self._reviews(msgs, seq)]
            ignored = msgs.where(~F.col("topic").isin(USER_TOPIC, REVIEW_TOPIC)).select(
                *MESSAGE_KEY, F.lit("ignored").alias("outcome"), F.array().cast("array<string>").alias("reasons"),
                F.lit(None).cast("long").alias("inserted_key"), "broker_time", "value",
            )
            outcomes = ignored
            for part in parts:
                outcomes = outcomes.unionByName(part)
            write_batch(outcomes, self.path("outcomes"), seq)
            decided = read_batches(spark, self.path("outcomes"), OUTCOMES, only=seq)
            write_batch(
                decided.where(F.col("outcome") == "rejected").select(*MESSAGE_KEY, "value", "reasons"),
                self.path("quarantine"), seq,
            )
            if self.review_hooks:
                inserted = read_batches(spark, self.path("reviews"), REVIEW_ROWS, only=seq).drop("seq")
                for hook in self.review_hooks:
                    hook(spark, inserted, seq)
        finally:
            for cached in held:
                cached.unpersist()

    def _users(self, msgs: DataFrame, seq: int) -> DataFrame:
        checked = validate_users(msgs.where(F.col("topic") == USER_TOPIC)).persist()
        self._held.append(checked)
        valid = checked.where(F.size("reasons") == 0)
        stored = self.users_table(before=seq)
        taken = valid.select("email").distinct().join(stored.select("email"), "email").distinct()
        fresh = valid.join(taken, "email", "left_anti")
        winners = first_per_key(fresh, ["email"], EVENT_ORDER)
        self._write_numbered(winners, "users", "user_id", seq, stored)
        inserted = read_batches(self.spark, self.path("users"), USER_ROWS, only=seq).select(
            F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
            F.col("user_id").alias("inserted_key"),
        )
        result = checked.join(inserted, ["partition", "offset"], "left").select(
            *MESSAGE_KEY,
            F.when(F.size("reasons") > 0, F.lit("rejected"))
            .when(F.col("inserted_key").isNotNull(), F.lit("user_inserted"))
            .otherwise(F.lit("user_duplicate")).alias("outcome"),
            "reasons", "inserted_key", "broker_time", "value",
        )
        return result

    def _reviews(self, msgs: DataFrame, seq: int) -> DataFrame:
        if self.reviews_see_new_users:
            users = self.users_table(before=seq + 1)
        else:
            users = read_table(self.spark, self.base, "rep_users")
        products = read_table(self.spark, self.base, "rep_products")
        checked = validate_reviews(msgs.where(F.col("topic") == REVIEW_TOPIC), users, products).persist()
        self._held.append(checked)
        valid = checked.where(F.size("reasons") == 0)
        self._write_numbered(valid, "reviews", "review_id", seq, self.reviews_table(before=seq))
        inserted = read_batches(self.spark, self.path("reviews"), REVIEW_ROWS, only=seq).select(
            F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
            F.col("review_id").alias("inserted_key"),
        )
        return checked.join(inserted, ["partition", "offset"], "left").select(
            *MESSAGE_KEY,
            F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("review_inserted")).alias("outcome"),
            "reasons", "inserted_key", "broker_time", "value",
        )


def run_consumer(
    spark: SparkSession,
    consumer: TopicConsumer,
    stream: DataFrame,
    *,
    checkpoint: str | None = None,
    topics: tuple[str, ...] | None = None,
    available_now: bool = True,
):
    """Start the consumer over ``stream``; with ``available_now`` wait until it has read everything."""
    consumer.forget_ids()
    if topics is not None:
        stream = stream.where(F.col("topic").isin(*topics))
    writer = stream.writeStream.foreachBatch(consumer.process_batch).option(
        "checkpointLocation", checkpoint or consumer.path("_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def consume_folder(
    spark: SparkSession,
    base: str,
    messages: str,
    target: str,
    *,
    topics: tuple[str, ...] | None = None,
    reviews_see_new_users: bool = True,
    review_hooks: tuple[BatchHook, ...] = (),
    max_files_per_trigger: int | None = None,
) -> TopicConsumer:
    """Consume exported messages at ``messages`` until caught up; outputs under ``target``."""
    consumer = TopicConsumer(
        spark, base, target, reviews_see_new_users=reviews_see_new_users, review_hooks=review_hooks
    )
    stream = file_topic_stream(spark, messages, max_files_per_trigger)
    run_consumer(spark, consumer, stream, topics=topics)
    return consumer
