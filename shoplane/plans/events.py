"""Decoding and validating the event topics' messages.

Messages arrive as ``(topic, partition, offset, value, broker_time)``; a
redelivered copy repeats the triple. ``value`` is parsed once into a variant
and every declared field is checked for presence, JSON kind and form, so a
message's fate is decided by column expressions in one projection.

Validity of a user event: an object with all six keys; first and last name and
email non-null strings of at most 100, 100 and 255 characters; phone null or a
string of at most 20; registration_date a timestamp text; loyalty_status null
or exactly Gold, Silver or Bronze. Validity of a review event: an object with
all five keys; user_id, product_id and rating integers (JSON integers or digit
strings), rating 1 to 5; review_text null or a string; created_at null or a
timestamp text; and the user and product must exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import json as J
from shoplane.operators.rules import Rule, failed_rules
from shoplane.schemas import (
    EVENT_FIELDS, REVIEW_EVENT_FIELDS, REVIEW_TOPIC, SOURCE_TIERS, TOPIC_HANDLERS,
    USER_EVENT_FIELDS, USER_EVENT_LENGTHS, USER_TOPIC,
)
from shoplane.session import run_dir
from shoplane.sources.tables import ShopData
from shoplane.sources.topics import publish_messages

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a message are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


# ------------------------------------------------------------------ field checks


def _field_ok(v: Column, name: str, kind: str, required: bool) -> tuple[Column, Column]:
    """(present, type_ok) for one declared field of parsed message ``v``."""
    value = J.field(v, name)
    k = J.kind(value)
    present = value.isNotNull()
    if kind == "string":
        typed = k == "string"
    elif kind == "integer":
        typed = J.as_integer(value).isNotNull()
    else:  # timestamp text
        typed = J.timestamp_text(J.as_string(value)).isNotNull()
    ok = typed if required else (typed | (k == "null"))
    return present, ok


def field_failures(v: Column, fields: dict[str, tuple[str, bool]]) -> Column:
    """Sorted declared fields that are absent, required and null, or of the wrong type."""
    bad = []
    for name, (kind, required) in fields.items():
        present, ok = _field_ok(v, name, kind, required)
        bad.append(F.when(~present | ~ok, F.lit(name)))
    return F.array_sort(F.array_compact(F.array(*bad)))


def absent_fields(v: Column, fields: dict[str, tuple[str, bool]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(J.field(v, n).isNull(), F.lit(n)) for n in fields])))


def with_parsed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_v", J.parse(F.col("value"))).withColumn("_obj", J.is_object(F.col("_v")))


def user_fields(v: Column) -> dict[str, Column]:
    out = {n: J.as_string(J.field(v, n)) for n in ("first_name", "last_name", "email", "phone", "loyalty_status")}
    out["registration_date"] = J.timestamp_text(J.as_string(J.field(v, "registration_date")))
    return out


def review_fields(v: Column) -> dict[str, Column]:
    rating = J.as_integer(J.field(v, "rating"))
    return {
        "user_id": J.as_integer(J.field(v, "user_id")),
        "product_id": J.as_integer(J.field(v, "product_id")),
        "rating": F.when(rating.between(-(2**31), 2**31 - 1), rating.cast("int")),
        "review_text": J.as_string(J.field(v, "review_text")),
        "created_at": J.timestamp_text(J.as_string(J.field(v, "created_at"))),
    }


# The consumer's validation reads each declared field and its JSON kind once,
# as columns, and every rule refers to those columns.


def _with_field_columns(parsed: DataFrame, names) -> DataFrame:
    df = parsed.select("*", *[J.field(F.col("_v"), n).alias(f"_f_{n}") for n in names])
    return df.select("*", *[J.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in names])


def _kind_of(name: str) -> Column:
    return F.col(f"_k_{name}")


def _text_of(name: str) -> Column:
    return F.when(_kind_of(name) == "string", F.try_variant_get(F.col(f"_f_{name}"), "$", "string"))


def _integer_of(name: str) -> Column:
    value, k = F.col(f"_f_{name}"), _kind_of(name)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(k == "integer", F.try_variant_get(value, "$", "bigint"))
        .when(k == "string", F.when(text.rlike(J.DIGITS), text.try_cast("bigint")))
    )


def _presence_and_type_rules(fields: dict[str, tuple[str, bool]]) -> list[Rule]:
    """missing_<f> and bad_<f> rules over the typed columns of ``fields`` (already selected)."""
    rules = []
    for name, (kind, required) in fields.items():
        k = _kind_of(name)
        present = k != "missing"
        typed = (k == "string") if kind == "string" else F.col(name).isNotNull()
        ok = typed if required else (typed | (k == "null"))
        rules.append(Rule(f"missing_{name}", ~present))
        rules.append(Rule(f"bad_{name}", present & ~ok))
    return rules


def validate_users(messages: DataFrame) -> DataFrame:
    """User messages with decoded fields and ``reasons`` (empty when valid)."""
    df = _with_field_columns(with_parsed(messages), USER_EVENT_FIELDS)
    texts = ("first_name", "last_name", "email", "phone", "loyalty_status")
    typed = df.select(
        "*", *[_text_of(n).alias(n) for n in texts],
        J.timestamp_text(_text_of("registration_date")).alias("registration_date"),
    )
    rules = [Rule("not_object", ~F.col("_obj"))] + _presence_and_type_rules(USER_EVENT_FIELDS)
    rules += [Rule(f"long_{n}", F.char_length(F.col(n)) > limit) for n, limit in USER_EVENT_LENGTHS.items()]
    rules.append(Rule("bad_tier", F.col("loyalty_status").isNotNull() & ~F.col("loyalty_status").isin(*SOURCE_TIERS)))
    reasons = F.when(~F.col("_obj"), F.array(F.lit("not_object"))).otherwise(failed_rules(rules))
    return typed.select(*messages.columns, *texts, "registration_date", reasons.alias("reasons"))


def validate_reviews(messages: DataFrame, user_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Review messages with decoded fields and ``reasons``; ``user_ids``/``product_ids`` are the known keys.

    Existence is probed with the messages' distinct ids only (inner joins the
    optimizer can broadcast on the small side), then joined back.
    """
    df = _with_field_columns(with_parsed(messages), REVIEW_EVENT_FIELDS)
    typed = df.select(
        "*", _integer_of("user_id").alias("user_id"), _integer_of("product_id").alias("product_id"),
        _integer_of("rating").alias("_rating"), _text_of("review_text").alias("review_text"),
        J.timestamp_text(_text_of("created_at")).alias("created_at"),
    ).withColumn("rating", F.when(F.col("_rating").between(-(2**31), 2**31 - 1), F.col("_rating").cast("int")))
    wanted_users = typed.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    wanted_products = typed.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known_users = wanted_users.join(user_ids.select("user_id"), "user_id").distinct().withColumn("_uk", F.lit(True))
    known_products = (
        wanted_products.join(product_ids.select("product_id"), "product_id").distinct().withColumn("_pk", F.lit(True))
    )
    marked = typed.join(known_users, "user_id", "left").join(known_products, "product_id", "left")
    fields = {**REVIEW_EVENT_FIELDS}
    rules = [Rule("not_object", ~F.col("_obj"))] + _presence_and_type_rules(
        {n: spec for n, spec in fields.items() if n != "rating"}
    )
    k = _kind_of("rating")
    rules += [
        Rule("missing_rating", k == "missing"),
        Rule("bad_rating", (k != "missing") & F.col("_rating").isNull()),
        Rule("rating_range", ~F.col("_rating").between(1, 5)),
        Rule("unknown_user", F.col("user_id").isNotNull() & ~F.coalesce(F.col("_uk"), F.lit(False))),
        Rule("unknown_product", F.col("product_id").isNotNull() & ~F.coalesce(F.col("_pk"), F.lit(False))),
    ]
    reasons = F.when(~F.col("_obj"), F.array(F.lit("not_object"))).otherwise(failed_rules(rules))
    return marked.select(
        *messages.columns, "user_id", "product_id", "rating", "review_text", "created_at", reasons.alias("reasons")
    )


# ------------------------------------------------------------------ batch reports


def _messages(spark: SparkSession, source: str) -> DataFrame:
    return distinct_messages(ShopData(spark, source).topic_messages)


def decode_topic_events_job(spark: SparkSession, source: str) -> DataFrame:
    msgs = with_parsed(_messages(spark, source).where(F.col("topic").isin(USER_TOPIC, REVIEW_TOPIC))).where("_obj")
    v = F.col("_v")
    is_user = F.col("topic") == USER_TOPIC
    cols = {}
    for name, c in user_fields(v).items():
        cols[name] = F.when(is_user, c)
    for name, c in review_fields(v).items():
        cols[name] = F.when(~is_user, c)
    absent = F.when(is_user, absent_fields(v, USER_EVENT_FIELDS)).otherwise(absent_fields(v, REVIEW_EVENT_FIELDS))
    return msgs.select(
        "topic", "partition", "offset",
        *[cols[n].alias(n) for n in ("first_name", "last_name", "email", "phone", "registration_date",
                                      "loyalty_status", "user_id", "product_id", "rating", "review_text", "created_at")],
        absent.alias("absent_fields"),
    )


def check_required_types_job(spark: SparkSession, source: str) -> DataFrame:
    msgs = with_parsed(_messages(spark, source).where(F.col("topic").isin(*EVENT_FIELDS)))
    v = F.col("_v")
    failures = (
        F.when(~F.col("_obj"), F.array(F.lit("value")))
        .when(F.col("topic") == USER_TOPIC, field_failures(v, USER_EVENT_FIELDS))
        .otherwise(field_failures(v, REVIEW_EVENT_FIELDS))
    )
    return msgs.select(
        "topic", "partition", "offset", (F.size(failures) == 0).alias("passed"), failures.alias("failed_fields")
    )


def check_loyalty_status_job(spark: SparkSession, source: str) -> DataFrame:
    msgs = with_parsed(_messages(spark, source).where(F.col("topic") == USER_TOPIC)).where("_obj")
    tier = J.field(F.col("_v"), "loyalty_status")
    msgs = msgs.where(tier.isNotNull())
    text = J.as_json_text(tier)
    exact = text.isin(*SOURCE_TIERS) & (J.kind(tier) == "string")
    return msgs.select(
        "partition", "offset", text.alias("loyalty_status"),
        (F.is_variant_null(tier) | exact).alias("valid_storage"),
        F.coalesce(exact, F.lit(False)).alias("valid_strict"),
    )


def route_topics_job(spark: SparkSession, source: str) -> DataFrame:
    handler = F.lit("ignored")
    for topic, name in TOPIC_HANDLERS.items():
        handler = F.when(F.col("topic") == topic, F.lit(name)).otherwise(handler)
    per_message = ShopData(spark, source).topic_messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_message.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("_n") - 1).cast("long").alias("copies")
    ).select("topic", handler.alias("handler"), "messages", "copies")


def dedupe_redelivered_messages_job(spark: SparkSession, source: str) -> DataFrame:
    return ShopData(spark, source).topic_messages.groupBy(*MESSAGE_KEY).agg(
        F.first("value").alias("value"), F.first("broker_time").alias("broker_time"),
        F.count(F.lit(1)).alias("copies"),
    )


def _user_emails(spark: SparkSession, source: str) -> DataFrame:
    msgs = with_parsed(_messages(spark, source).where(F.col("topic") == USER_TOPIC)).where("_obj")
    email = J.as_string(J.field(F.col("_v"), "email"))
    return msgs.select("partition", "offset", email.alias("email")).where(F.col("email").isNotNull())


def new_vs_known_emails_job(spark: SparkSession, source: str) -> DataFrame:
    emails = _user_emails(spark, source)
    per_email = emails.groupBy("email").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    stored = ShopData(spark, source).users.select("email")
    known = per_email.select("email").join(stored, "email").distinct().withColumn("known", F.lit(True))
    return per_email.join(known, "email", "left").select(
        "email", F.coalesce(F.col("known"), F.lit(False)).alias("known"), "events",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
    )


def approx_distinct_event_emails_job(spark: SparkSession, source: str) -> DataFrame:
    """HyperLogLog++ estimate (relative error 0.5%) of distinct emails on the user topic."""
    return _user_emails(spark, source).agg(
        F.approx_count_distinct("email", 0.005).cast("long").alias("distinct_emails"),
        F.count(F.lit(1)).alias("messages"),
    )


def default_missing_review_times_job(
    spark: SparkSession, source: str, as_of: str = "2026-07-01T00:00:00"
) -> DataFrame:
    msgs = with_parsed(_messages(spark, source).where(F.col("topic") == REVIEW_TOPIC)).where("_obj")
    v = F.col("_v")
    fields = review_fields(v)
    created = J.field(v, "created_at")
    absent = created.isNull()
    created_at = F.when(absent, F.lit(as_of).cast("timestamp_ntz")).otherwise(fields["created_at"])
    out = msgs.select(
        "partition", "offset", fields["user_id"].alias("user_id"), fields["product_id"].alias("product_id"),
        fields["rating"].alias("rating"), created_at.alias("created_at"), absent.alias("defaulted"),
    )
    return out.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("rating").isNotNull())


def encode_review_events(reviews: DataFrame) -> DataFrame:
    """Reviews as keyless JSON review events: ``(review_id, topic, value)``."""
    payload = F.struct("user_id", "product_id", "rating", "review_text", "created_at")
    value = F.to_json(payload, {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    return reviews.select("review_id", F.lit(REVIEW_TOPIC).alias("topic"), value.alias("value"))


def encode_review_events_job(spark: SparkSession, source: str) -> DataFrame:
    """Publish the stored reviews to a message folder and return them."""
    out = f"{run_dir(spark, 'encode_review_events')}/messages"
    publish_messages(encode_review_events(ShopData(spark, source).reviews), folder=out)
    return spark.read.parquet(out).select("review_id", "topic", "value")


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

# Distinct messages with each user and review event's validity, as plain SQL over
# the exported topics (JSON kinds by json_type; absent keys give NULL kinds).
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"
_INT = r"'[+-]?[0-9]+'"


def _kind(field: str) -> str:
    return f"CASE WHEN obj THEN json_type(value, '$.{field}') END"


def _text(field: str) -> str:
    return f"CASE WHEN obj AND json_type(value, '$.{field}') = 'VARCHAR' THEN json_extract_string(value, '$.{field}') END"


def _integer(field: str) -> str:
    return (
        f"CASE WHEN {_kind(field)} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.{field}') AS BIGINT) "
        f"WHEN regexp_full_match({_text(field)}, {_INT}) THEN TRY_CAST({_text(field)} AS BIGINT) END"
    )


def _stamp(field: str) -> str:
    return f"CASE WHEN regexp_full_match({_text(field)}, {_TS}) THEN TRY_CAST({_text(field)} AS TIMESTAMP) END"


EVENTS_CTE = f"""
m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, broker_time
      FROM topic_messages ORDER BY topic, "partition", "offset"),
p AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj FROM m),
users_ev AS (
  SELECT topic, "partition", "offset", value, broker_time, obj,
    {_text('first_name')} AS first_name, {_text('last_name')} AS last_name, {_text('email')} AS email,
    {_text('phone')} AS phone, {_stamp('registration_date')} AS registration_date,
    {_text('loyalty_status')} AS loyalty_status,
    coalesce(obj
    AND {_kind('first_name')} = 'VARCHAR' AND length({_text('first_name')}) <= 100
    AND {_kind('last_name')} = 'VARCHAR' AND length({_text('last_name')}) <= 100
    AND {_kind('email')} = 'VARCHAR' AND length({_text('email')}) <= 255
    AND ({_kind('phone')} = 'NULL' OR ({_kind('phone')} = 'VARCHAR' AND length({_text('phone')}) <= 20))
    AND {_stamp('registration_date')} IS NOT NULL
    AND ({_kind('loyalty_status')} = 'NULL' OR {_text('loyalty_status')} IN ('Gold', 'Silver', 'Bronze')), false) AS valid
  FROM p WHERE topic = 'shop.user.created'),
reviews_ev AS (
  SELECT topic, "partition", "offset", value, broker_time, obj,
    {_integer('user_id')} AS user_id, {_integer('product_id')} AS product_id, {_integer('rating')} AS rating,
    {_text('review_text')} AS review_text, {_stamp('created_at')} AS created_at,
    coalesce(obj AND {_integer('user_id')} IS NOT NULL AND {_integer('product_id')} IS NOT NULL
    AND {_integer('rating')} BETWEEN 1 AND 5
    AND {_kind('review_text')} IN ('NULL', 'VARCHAR')
    AND ({_kind('created_at')} = 'NULL' OR {_stamp('created_at')} IS NOT NULL), false) AS well_formed
  FROM p WHERE topic = 'shop.review.created'),
first_users AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY broker_time, "partition", "offset") AS nth
  FROM users_ev u WHERE valid AND NOT EXISTS (SELECT 1 FROM rep_users s WHERE s.email = u.email)),
new_users AS (
  SELECT *, (SELECT max(user_id) FROM rep_users) + row_number() OVER (ORDER BY broker_time, "partition", "offset") AS user_id
  FROM first_users WHERE nth = 1),
good_reviews AS (
  SELECT * FROM reviews_ev r WHERE well_formed
    AND EXISTS (SELECT 1 FROM rep_users u WHERE u.user_id = r.user_id)
    AND EXISTS (SELECT 1 FROM rep_products x WHERE x.product_id = r.product_id)),
new_reviews AS (
  SELECT *, (SELECT max(review_id) FROM rep_reviews) + row_number() OVER (ORDER BY broker_time, "partition", "offset") AS review_id
  FROM good_reviews)
"""

INGEST_USER_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, first_name, last_name, email, phone, registration_date, loyalty_status,
       "partition" AS source_partition, "offset" AS source_offset FROM new_users
"""

ASSIGN_USER_KEYS_SQL = f"""
WITH {EVENTS_CTE}
SELECT "partition", "offset", email, user_id FROM new_users
"""

INGEST_REVIEW_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT review_id, user_id, product_id, CAST(rating AS INTEGER) AS rating, review_text, created_at,
       "partition" AS source_partition, "offset" AS source_offset FROM new_reviews
"""

LATE_REVIEW_EVENTS_SQL = f"""
WITH {EVENTS_CTE}, l AS (SELECT broker_time, created_at, epoch_us(broker_time) - epoch_us(created_at) AS us FROM good_reviews)
SELECT CAST(broker_time AS DATE) AS arrival_day, count(*)::BIGINT AS accepted,
       count(*) FILTER (WHERE us > 86400000000)::BIGINT AS late,
       max(floor(us / 1000000))::BIGINT AS max_lateness_seconds
FROM l GROUP BY ALL
"""

STREAMING_PRODUCT_RATINGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT product_id, count(*)::BIGINT AS event_reviews,
       ((200 * sum(rating) + count(*)) // (2 * count(*))) / 100.0 AS average_rating
FROM good_reviews GROUP BY product_id
"""

ROUTE_TOPICS_SQL = """
WITH k AS (SELECT topic, "partition", "offset", count(*) AS n FROM topic_messages GROUP BY ALL)
SELECT topic, CASE topic WHEN 'shop.user.created' THEN 'users' WHEN 'shop.review.created' THEN 'reviews' ELSE 'ignored' END AS handler,
       count(*)::BIGINT AS messages, sum(n - 1)::BIGINT AS copies
FROM k GROUP BY topic
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", any_value(value) AS value, any_value(broker_time) AS broker_time, count(*)::BIGINT AS copies
FROM topic_messages GROUP BY topic, "partition", "offset"
"""

CHECK_LOYALTY_STATUS_SQL = f"""
WITH {EVENTS_CTE}
SELECT "partition", "offset",
  CASE WHEN json_type(value, '$.loyalty_status') = 'VARCHAR' THEN json_extract_string(value, '$.loyalty_status')
       WHEN json_type(value, '$.loyalty_status') = 'NULL' THEN NULL
       ELSE CAST(json_extract(value, '$.loyalty_status') AS VARCHAR) END AS loyalty_status,
  json_type(value, '$.loyalty_status') = 'NULL' OR coalesce(loyalty_status IN ('Gold', 'Silver', 'Bronze'), false) AS valid_storage,
  coalesce(loyalty_status IN ('Gold', 'Silver', 'Bronze'), false) AS valid_strict
FROM users_ev WHERE obj AND json_type(value, '$.loyalty_status') IS NOT NULL
"""

NEW_VS_KNOWN_EMAILS_SQL = f"""
WITH {EVENTS_CTE}, e AS (SELECT "partition", "offset", {_text('email')} AS email FROM p WHERE topic = 'shop.user.created')
SELECT email, EXISTS (SELECT 1 FROM rep_users u WHERE u.email = e.email) AS known, count(*)::BIGINT AS events,
       arg_min("partition", ("partition", "offset")) AS first_partition, arg_min("offset", ("partition", "offset")) AS first_offset
FROM e WHERE email IS NOT NULL GROUP BY email
"""

DEFAULT_MISSING_REVIEW_TIMES_SQL = f"""
WITH {EVENTS_CTE}
SELECT "partition", "offset", user_id, product_id, CAST(rating AS INTEGER) AS rating,
       CASE WHEN json_type(value, '$.created_at') IS NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE created_at END AS created_at,
       json_type(value, '$.created_at') IS NULL AS defaulted
FROM reviews_ev WHERE obj AND user_id IS NOT NULL AND product_id IS NOT NULL AND rating BETWEEN -2147483648 AND 2147483647
"""

LAND_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, broker_time,
       CAST(broker_time AS DATE) AS arrival_date
FROM topic_messages ORDER BY topic, "partition", "offset"
"""

TOPIC_MESSAGE_RATE_SQL = f"""
WITH {EVENTS_CTE}
SELECT topic, date_trunc('minute', broker_time) AS window_start, count(*)::BIGINT AS messages,
       coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS value_bytes
FROM m GROUP BY ALL
"""

_USER_FIELD_LIST = ["email", "first_name", "last_name", "loyalty_status", "phone", "registration_date"]
_REVIEW_FIELD_LIST = ["created_at", "product_id", "rating", "review_text", "user_id"]


def _failed(field: str, check: str) -> str:
    return f"CASE WHEN NOT coalesce({check}, false) THEN '{field}' END"


CHECK_REQUIRED_TYPES_SQL = f"""
WITH {EVENTS_CTE},
f AS (
  SELECT topic, "partition", "offset", obj,
    CASE WHEN topic = 'shop.user.created' THEN list_filter([
      {_failed('email', _kind('email') + " = 'VARCHAR'")},
      {_failed('first_name', _kind('first_name') + " = 'VARCHAR'")},
      {_failed('last_name', _kind('last_name') + " = 'VARCHAR'")},
      {_failed('loyalty_status', _kind('loyalty_status') + " IN ('VARCHAR', 'NULL')")},
      {_failed('phone', _kind('phone') + " IN ('VARCHAR', 'NULL')")},
      {_failed('registration_date', _stamp('registration_date') + " IS NOT NULL")}], lambda x: x IS NOT NULL)
    ELSE list_filter([
      {_failed('created_at', "(" + _kind('created_at') + " = 'NULL' OR " + _stamp('created_at') + " IS NOT NULL)")},
      {_failed('product_id', _integer('product_id') + " IS NOT NULL")},
      {_failed('rating', _integer('rating') + " IS NOT NULL")},
      {_failed('review_text', _kind('review_text') + " IN ('VARCHAR', 'NULL')")},
      {_failed('user_id', _integer('user_id') + " IS NOT NULL")}], lambda x: x IS NOT NULL) END AS failed
  FROM p WHERE topic IN ('shop.user.created', 'shop.review.created'))
SELECT topic, "partition", "offset", obj AND len(failed) = 0 AS passed,
       CASE WHEN obj THEN failed ELSE ['value'] END AS failed_fields
FROM f
"""

DECODE_TOPIC_EVENTS_SQL = f"""
WITH {EVENTS_CTE},
u AS (SELECT topic, "partition", "offset", first_name, last_name, email, phone, registration_date, loyalty_status,
        NULL::BIGINT AS user_id, NULL::BIGINT AS product_id, NULL::INTEGER AS rating, NULL::VARCHAR AS review_text,
        NULL::TIMESTAMP AS created_at,
        list_filter(['email', 'first_name', 'last_name', 'loyalty_status', 'phone', 'registration_date'],
                    lambda x: json_type(value, '$.' || x) IS NULL) AS absent_fields
      FROM users_ev WHERE obj),
r AS (SELECT topic, "partition", "offset", NULL, NULL, NULL, NULL, NULL, NULL,
        user_id, product_id, CASE WHEN rating BETWEEN -2147483648 AND 2147483647 THEN CAST(rating AS INTEGER) END,
        review_text, created_at,
        list_filter(['created_at', 'product_id', 'rating', 'review_text', 'user_id'],
                    lambda x: json_type(value, '$.' || x) IS NULL)
      FROM reviews_ev WHERE obj)
SELECT * FROM u UNION ALL SELECT * FROM r
"""

_OUTCOMES_CTE = f"""
{EVENTS_CTE},
all_users AS (SELECT user_id FROM rep_users UNION ALL SELECT user_id FROM new_users),
outcome AS (
  SELECT topic, "partition", "offset", broker_time, 'ignored' AS outcome FROM p
  WHERE topic NOT IN ('shop.user.created', 'shop.review.created')
  UNION ALL
  SELECT topic, "partition", "offset", broker_time,
    CASE WHEN NOT valid THEN 'rejected'
         WHEN EXISTS (SELECT 1 FROM new_users n WHERE n."partition" = u."partition" AND n."offset" = u."offset")
         THEN 'user_inserted' ELSE 'user_duplicate' END
  FROM users_ev u
  UNION ALL
  SELECT topic, "partition", "offset", broker_time,
    CASE WHEN well_formed AND EXISTS (SELECT 1 FROM all_users a WHERE a.user_id = r.user_id)
              AND EXISTS (SELECT 1 FROM rep_products x WHERE x.product_id = r.product_id)
         THEN 'review_inserted' ELSE 'rejected' END
  FROM reviews_ev r)
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT topic, date_trunc('hour', broker_time) AS arrival_hour,
       count(*) FILTER (WHERE outcome IN ('user_inserted', 'review_inserted'))::BIGINT AS inserted,
       count(*) FILTER (WHERE outcome = 'user_duplicate')::BIGINT AS duplicates,
       count(*) FILTER (WHERE outcome = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE outcome = 'ignored')::BIGINT AS ignored
FROM outcome GROUP BY ALL
"""

# Outcome per message of the whole consumer (reasons are implementation codes, so not listed).
TOPIC_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT topic, "partition", "offset", outcome FROM outcome
"""
