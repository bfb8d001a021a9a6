"""Erasing users from the change log and the exported event topics.

A user deleted from the tables comes back with the next replay of the log or
the topics unless their records go as well. Payloads are parsed once into
narrow tables of the ids and emails that they name; the decisions join only
those, and the log and the messages are then written without what was found.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions import json as J
from shoplane.plans.events import MESSAGE_KEY
from shoplane.session import run_dir
from shoplane.sources.sinks import publish_snapshot
from shoplane.sources.tables import ShopData

log = logging.getLogger(__name__)

REMOVED = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("log_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
])


def _unreadable(text: str, parsed: str) -> Column:
    return F.col(text).isNotNull() & ~J.is_object(F.col(parsed))


def _pinned(rows: DataFrame, path: str, unread: Column) -> tuple[DataFrame, int]:
    """``rows`` written to ``path`` and read back, with the number of those that ``unread`` holds for."""
    counts = Observation()
    rows.observe(counts, F.count_if(unread).alias("unread")).drop("_unread").write.parquet(path)
    return rows.sparkSession.read.parquet(path), counts.get["unread"]


def log_traces(audit_log: DataFrame) -> DataFrame:
    """Per record the ids and email that each of its images names; ``_unread`` if an image isn't a JSON object."""
    parsed = audit_log.select(
        "log_id", "table_name", "old_data", "new_data",
        J.parse(F.col("old_data")).alias("_old"), J.parse(F.col("new_data")).alias("_new"),
    )
    images = F.array(*[
        F.struct(
            J.as_integer(J.field(F.col(v), "user_id")).alias("user_id"),
            J.as_integer(J.field(F.col(v), "order_id")).alias("order_id"),
            J.as_string(J.field(F.col(v), "email")).alias("email"),
        )
        for v in ("_old", "_new")
    ])
    unread = _unreadable("old_data", "_old") | _unreadable("new_data", "_new")
    return parsed.select("log_id", "table_name", images.alias("images"), unread.alias("_unread"))


def message_traces(messages: DataFrame) -> DataFrame:
    """Per message the user id and lower-case email that it names; ``_unread`` if it isn't a JSON object."""
    parsed = messages.select(*MESSAGE_KEY, "value", J.parse(F.col("value")).alias("_v"))
    return parsed.select(
        *MESSAGE_KEY, J.as_integer(J.field(F.col("_v"), "user_id")).alias("user_id"),
        F.lower(J.as_string(J.field(F.col("_v"), "email"))).alias("email"), _unreadable("value", "_v").alias("_unread"),
    )


def erase_user_traces(spark: SparkSession, source: str, target: str, user_ids: Collection[int]) -> DataFrame:
    """Write the change log and the messages of ``source`` under ``target`` without the records of ``user_ids``.

    Gone are log records with an image that names one of the users or of their
    orders, and messages that name one of the users or, in any letter case, of
    their emails. Returns one row per removed record. Records that can't be read
    stay; their numbers are logged and written to ``<target>/unread``.
    """
    data = ShopData(spark, source)
    of_users = F.col("user_id").isin(*user_ids) if user_ids else F.lit(False)
    traces, log_unread = _pinned(log_traces(data.audit_log), f"{target}/log_traces", F.col("_unread"))
    messages, messages_unread = _pinned(message_traces(data.topic_messages), f"{target}/message_traces", F.col("_unread"))

    images = traces.select("log_id", "table_name", F.explode("images").alias("_image")).select("log_id", "table_name", "_image.*")
    own = images.where(of_users)
    orders = data.orders.where(of_users).select("order_id").unionByName(
        own.where((F.col("table_name") == "orders") & F.col("order_id").isNotNull()).select("order_id")
    )
    emails = data.users.where(of_users).select("email").unionByName(own.where(F.col("table_name") == "users").select("email"))
    emails = emails.where(F.col("email").isNotNull()).select(F.lower("email").alias("email")).distinct()

    records = own.select("log_id").unionByName(images.join(orders.distinct(), "order_id").select("log_id")).distinct()
    found = messages.where(of_users).select(*MESSAGE_KEY).unionByName(messages.join(emails, "email").select(*MESSAGE_KEY))
    removed = records.select(F.lit("audit_log").alias("source"), "log_id").unionByName(
        found.distinct().select(F.lit("topic_messages").alias("source"), *MESSAGE_KEY), allowMissingColumns=True
    )
    removed.write.parquet(f"{target}/removed")
    removed = spark.read.schema(REMOVED).parquet(f"{target}/removed")

    from_log = removed.where(F.col("source") == "audit_log").select("log_id")
    from_topics = removed.where(F.col("source") == "topic_messages").select(*MESSAGE_KEY)
    publish_snapshot(data.audit_log.join(from_log, "log_id", "left_anti").select(*data.audit_log.columns), f"{target}/audit_log")
    kept = data.topic_messages.join(from_topics, MESSAGE_KEY, "left_anti")
    publish_snapshot(kept.select(*data.topic_messages.columns), f"{target}/topic_messages")
    unread = [("audit_log", log_unread), ("topic_messages", messages_unread)]
    spark.createDataFrame(unread, "source string, records long").write.parquet(f"{target}/unread")
    for name, records_unread in unread:
        if records_unread:
            log.warning("%d records of %s could not be read and stay", records_unread, name)
    return removed


def erase_user_traces_job(spark: SparkSession, source: str, user_ids: Collection[int] = (17,)) -> DataFrame:
    return erase_user_traces(spark, source, run_dir(spark, "erase_user_traces"), user_ids)


ERASE_USER_TRACES_SQL = """
WITH images AS (
  SELECT log_id, table_name, CASE WHEN json_valid(image) THEN image END AS image
  FROM (SELECT log_id, table_name, unnest([old_data, new_data]) AS image FROM audit_log)),
named AS (
  SELECT log_id, table_name, TRY_CAST(json_extract_string(image, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(image, '$.order_id') AS BIGINT) AS order_id, json_extract_string(image, '$.email') AS email
  FROM images WHERE json_type(image) = 'OBJECT'),
own_orders AS (
  SELECT order_id FROM rep_orders WHERE user_id = 17
  UNION SELECT order_id FROM named WHERE user_id = 17 AND table_name = 'orders'),
own_emails AS (
  SELECT lower(email) AS email FROM rep_users WHERE user_id = 17
  UNION SELECT lower(email) FROM named WHERE user_id = 17 AND table_name = 'users'),
events AS (
  SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN value END AS value FROM topic_messages)
SELECT DISTINCT 'audit_log' AS source, log_id, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
FROM named WHERE user_id = 17 OR order_id IN (SELECT order_id FROM own_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'topic_messages', NULL, topic, "partition", "offset"
FROM events WHERE json_type(value) = 'OBJECT' AND (
  (json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) = 17)
  OR lower(json_extract_string(value, '$.email')) IN (SELECT email FROM own_emails WHERE email IS NOT NULL))
"""
