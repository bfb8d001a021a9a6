"""Retrying rejected review events once their users and products have arrived.

A review can reach the topic before replication brings its user or product; the
consumer then rejects it. A retry tries all events still in quarantine by the
same rules against the tables as they are now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.operators.keys import assign_consecutive_ids
from shoplane.plans.events import MESSAGE_KEY, validate_reviews
from shoplane.plans.merging import merge_pending_changes
from shoplane.schemas import REVIEW_TOPIC, REVIEWS
from shoplane.session import run_dir
from shoplane.sources.sinks import batch_seqs, read_batches, write_batch
from shoplane.sources.tables import table_path
from shoplane.streaming.consumer import EVENT_ORDER, TopicConsumer, consume_folder

#: Rules that a later arrival can mend, with the key that names no row yet.
MENDABLE = {"unknown_product": "product_id", "unknown_user": "user_id"}
RETRIED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("unknown_keys", T.ArrayType(T.StringType())),
])


def retry_rejected_reviews(consumer: TopicConsumer, users: DataFrame, products: DataFrame) -> DataFrame:
    """Try the consumer's quarantined reviews again; returns one row per event tried.

    ``outcome`` is ``inserted``, ``waiting`` (only its user or product is unknown;
    ``unknown_keys`` says which) or ``invalid``. Inserted reviews join the consumer's
    reviews and leave its quarantine, so the next retry doesn't see them. The
    outcomes are written last: a retry that stopped before is repeated under the
    same number and replaces its reviews. Run it between runs of the consumer; its
    ``review_hooks`` aren't called.
    """
    spark, outcomes = consumer.spark, consumer.path("retries")
    seq = max(batch_seqs(spark, outcomes), default=0) + 1
    rejected = consumer.outcomes().where((F.col("topic") == REVIEW_TOPIC) & (F.col("outcome") == "rejected"))
    done = consumer.retried_reviews(before=seq).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")
    )
    rejected = rejected.join(done, ["partition", "offset"], "left_anti").select(*MESSAGE_KEY, "value", "broker_time")
    checked = validate_reviews(rejected, users, products)
    mendable = F.array(*map(F.lit, MENDABLE))
    decided = checked.withColumn(
        "outcome",
        F.when(F.size("reasons") == 0, "inserted")
        .when(F.size(F.array_except("reasons", mendable)) == 0, "waiting").otherwise("invalid"),
    )
    keys = F.array_compact(F.array(*[F.when(F.array_contains("reasons", rule), F.lit(key)) for rule, key in MENDABLE.items()]))
    decided = decided.withColumn("unknown_keys", F.when(F.col("outcome") == "waiting", keys).otherwise(F.array().cast("array<string>")))

    highest = consumer.reviews_table(before_retry=seq).agg(F.max("review_id")).first()[0] or 0
    numbered = assign_consecutive_ids(decided.where(F.col("outcome") == "inserted"), EVENT_ORDER, int(highest), "review_id")
    rows = numbered.select(
        *REVIEWS.columns, F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "broker_time"
    )
    write_batch(rows, consumer.path("retried_reviews"), seq)
    write_batch(decided.select(*RETRIED.names), outcomes, seq)
    return read_batches(spark, outcomes, RETRIED, only=seq).drop("seq")


def retry_rejected_reviews_job(spark: SparkSession, source: str) -> DataFrame:
    """Consume the exported reviews, merge the pending changes into the tables, then retry what was rejected."""
    target = run_dir(spark, "retry_rejected_reviews")
    consumer = consume_folder(
        spark, source, table_path(source, "topic_messages"), f"{target}/consumer",
        topics=(REVIEW_TOPIC,), reviews_see_new_users=False,
    )
    tables = merge_pending_changes(spark, source, f"{target}/replica")
    return retry_rejected_reviews(consumer, tables["rep_users"], tables["rep_products"])
