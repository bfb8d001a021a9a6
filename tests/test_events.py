"""Consumer and event-report tests. Every user, email, review and message here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from shop_builder import message, shop_folder

from shoplane.plans import events as E
from shoplane.schemas import REVIEW_TOPIC, TOPIC_MESSAGES, USER_TOPIC
from shoplane.streaming.consumer import TopicConsumer, consume_folder, run_consumer
from shoplane.sources.topics import file_topic_stream

STORED_USER = (1, "Ann", "Lee", "ann@example.com", None, dt.datetime(2025, 1, 1), "gold")
PRODUCT = (7, "Lamp", None, None, None, 1, None)


def _user(email, tier="Gold", **extra):
    body = {
        "first_name": "Bo", "last_name": "Yu", "email": email, "phone": "+1 555 0100",
        "registration_date": "2026-06-01T10:00:00.123456", "loyalty_status": tier,
    }
    body.update(extra)
    return body


def _review(user_id=1, product_id=7, rating=4, text="fine", created_at="2026-06-10 09:00:00"):
    return {"user_id": user_id, "product_id": product_id, "rating": rating, "review_text": text, "created_at": created_at}


def _messages_folder(spark, batches):
    folder = tempfile.mkdtemp(prefix="messages-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        del i
    return folder


def _consume(spark, base, rows, **kwargs):
    folder = _messages_folder(spark, [rows])
    return consume_folder(spark, base, folder, tempfile.mkdtemp(prefix="consumer-"), **kwargs)


def _outcomes(consumer):
    return {(r.topic, r.offset): r.outcome for r in consumer.outcomes().collect()}


def test_first_valid_event_per_email_wins(spark):
    # Made-up events: one new email three times, the first with an unknown tier.
    base = shop_folder(spark, {"rep_users": [STORED_USER], "rep_products": [PRODUCT]})
    rows = [
        message(0, USER_TOPIC, _user("new@example.com", "Platinum")),
        message(1, USER_TOPIC, _user("new@example.com", "Gold")),
        message(2, USER_TOPIC, _user("new@example.com", "Silver")),
        message(3, USER_TOPIC, _user("A@example.com")),
        message(4, USER_TOPIC, _user("a@example.com")),
        message(5, USER_TOPIC, _user("ann@example.com")),
    ]
    consumer = _consume(spark, base, rows)
    assert _outcomes(consumer) == {
        (USER_TOPIC, 0): "rejected", (USER_TOPIC, 1): "user_inserted", (USER_TOPIC, 2): "user_duplicate",
        (USER_TOPIC, 3): "user_inserted", (USER_TOPIC, 4): "user_inserted", (USER_TOPIC, 5): "user_duplicate",
    }
    users = {r.email: (r.user_id, r.loyalty_status) for r in consumer.new_users().collect()}
    assert users == {"new@example.com": (2, "Gold"), "A@example.com": (3, "Gold"), "a@example.com": (4, "Gold")}


def test_absent_phone_is_rejected_and_null_phone_accepted(spark):
    base = shop_folder(spark, {"rep_users": [STORED_USER]})
    without = _user("p1@example.com")
    del without["phone"]
    rows = [message(0, USER_TOPIC, without), message(1, USER_TOPIC, _user("p2@example.com", phone=None))]
    consumer = _consume(spark, base, rows)
    assert _outcomes(consumer) == {(USER_TOPIC, 0): "rejected", (USER_TOPIC, 1): "user_inserted"}
    reasons = {r.offset: r.reasons for r in consumer.quarantine().collect()}
    assert reasons == {0: ["missing_phone"]}


def test_reviews_rules_and_no_deduplication(spark):
    base = shop_folder(spark, {"rep_users": [STORED_USER], "rep_products": [PRODUCT]})
    rows = [
        message(0, REVIEW_TOPIC, _review(rating=6)),
        message(1, REVIEW_TOPIC, _review(user_id=99)),
        message(2, REVIEW_TOPIC, _review()),
        message(3, REVIEW_TOPIC, "{oops"),            # made-up broken JSON
        message(4, REVIEW_TOPIC, _review()),
        message(5, REVIEW_TOPIC, _review(rating="4", created_at=None)),
        message(6, REVIEW_TOPIC, _review(rating=4.0)),
        message(7, "shop.debug", {"ping": 1}),
    ]
    consumer = _consume(spark, base, rows)
    assert _outcomes(consumer) == {
        (REVIEW_TOPIC, 0): "rejected", (REVIEW_TOPIC, 1): "rejected", (REVIEW_TOPIC, 2): "review_inserted",
        (REVIEW_TOPIC, 3): "rejected", (REVIEW_TOPIC, 4): "review_inserted", (REVIEW_TOPIC, 5): "review_inserted",
        (REVIEW_TOPIC, 6): "rejected", ("shop.debug", 7): "ignored",
    }
    reviews = sorted((r.source_offset, r.rating, r.created_at) for r in consumer.new_reviews().collect())
    assert reviews == [(2, 4, dt.datetime(2026, 6, 10, 9)), (4, 4, dt.datetime(2026, 6, 10, 9)), (5, 4, None)]
    bad = {r.offset: r.value for r in consumer.quarantine().collect()}
    assert bad[3] == "{oops"


def test_restart_neither_loses_nor_repeats(spark):
    base = shop_folder(spark, {"rep_users": [STORED_USER], "rep_products": [PRODUCT]})
    first = [message(0, USER_TOPIC, _user("u0@example.com")), message(0, REVIEW_TOPIC, _review())]
    second = [
        message(0, USER_TOPIC, _user("u0@example.com")),   # redelivered copy of a message already handled
        message(1, USER_TOPIC, _user("u1@example.com")),
        message(1, REVIEW_TOPIC, _review(text="again")),
    ]
    folder = tempfile.mkdtemp(prefix="messages-")
    target = tempfile.mkdtemp(prefix="consumer-")
    spark.createDataFrame(first, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    consumer = TopicConsumer(spark, base, target)
    run_consumer(spark, consumer, file_topic_stream(spark, folder))
    spark.createDataFrame(second, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    restarted = TopicConsumer(spark, base, target)
    run_consumer(spark, restarted, file_topic_stream(spark, folder))
    # A batch replayed after a crash rewrites its own partitions only.
    restarted.process_batch(spark.createDataFrame(second, TOPIC_MESSAGES), 1)
    users = sorted((r.user_id, r.email) for r in restarted.new_users().collect())
    assert users == [(2, "u0@example.com"), (3, "u1@example.com")]
    assert restarted.new_reviews().count() == 2
    assert restarted.outcomes().count() == 4


def test_ids_continue_without_reading_the_tables_again(spark, monkeypatch):
    consumer = TopicConsumer(spark, shop_folder(spark, {"rep_users": [STORED_USER], "rep_products": [PRODUCT]}), tempfile.mkdtemp())
    batches = [
        spark.createDataFrame([message(2 * n + i, REVIEW_TOPIC, _review(text=str(n))) for i in range(2)], TOPIC_MESSAGES) for n in range(3)
    ]
    consumer.process_batch(batches[0], 0)
    with monkeypatch.context() as patched:
        patched.setattr(consumer, "reviews_table", lambda **_: None)
        consumer.process_batch(batches[1], 1)
    consumer.process_batch(batches[1], 1)
    consumer.process_batch(batches[2], 2)
    assert sorted((r.source_offset, r.review_id) for r in consumer.new_reviews().collect()) == [(n, n + 1) for n in range(6)]


def test_batch_reports_match_sql(spark, sf001):
    from oracle import assert_same

    for job, sql in [
        (E.decode_topic_events_job, E.DECODE_TOPIC_EVENTS_SQL),
        (E.check_required_types_job, E.CHECK_REQUIRED_TYPES_SQL),
        (E.check_loyalty_status_job, E.CHECK_LOYALTY_STATUS_SQL),
        (E.route_topics_job, E.ROUTE_TOPICS_SQL),
        (E.new_vs_known_emails_job, E.NEW_VS_KNOWN_EMAILS_SQL),
        (E.default_missing_review_times_job, E.DEFAULT_MISSING_REVIEW_TIMES_SQL),
    ]:
        assert_same(job(spark, sf001), sql, sf001)


def test_consumer_outcomes_match_sql(spark, odd):
    from oracle import duckdb_frame, rows, spark_rows
    from shoplane.streaming import jobs

    got = spark_rows(jobs.ingest_topic_events_job(spark, odd), ["topic", "partition", "offset", "outcome"])
    want = rows(duckdb_frame(E.TOPIC_OUTCOMES_SQL, odd), ["topic", "partition", "offset", "outcome"])
    assert got == want


def test_encoded_reviews_decode_back(spark, sf001):
    from shoplane.sources.tables import ShopData

    reviews = ShopData(spark, sf001).reviews
    encoded = E.encode_review_events(reviews)
    msgs = encoded.select(
        F.lit(REVIEW_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("review_id").alias("offset"), "value",
    )
    parsed = E.with_parsed(msgs)
    fields = E.review_fields(F.col("_v"))
    decoded = parsed.select(F.col("offset").alias("review_id"), *[c.alias(n) for n, c in fields.items()])
    a = sorted(tuple(r) for r in decoded.collect())
    b = sorted(tuple(r) for r in reviews.select("review_id", "user_id", "product_id", "rating", "review_text", "created_at").collect())
    assert a == b
    keys = {tuple(sorted(r.k)) for r in encoded.select(F.json_object_keys("value").alias("k")).collect()}
    assert keys == {("created_at", "product_id", "rating", "review_text", "user_id")}


def test_approx_distinct_emails_within_two_percent(spark, sf001):
    from oracle import duckdb_frame

    got = E.approx_distinct_event_emails_job(spark, sf001).first()
    exact = duckdb_frame(
        f"WITH {E.EVENTS_CTE} SELECT count(DISTINCT email) AS d, count(*) AS n FROM "
        "(SELECT " + E._text("email") + " AS email FROM p WHERE topic = 'shop.user.created') WHERE email IS NOT NULL",
        sf001,
    ).iloc[0]
    assert got.messages == exact["n"]
    assert abs(got.distinct_emails - exact["d"]) <= 0.02 * exact["d"]


def test_file_stream_reads_a_single_file(spark, sf0001):
    path = os.path.join(sf0001, "topic_messages.parquet")
    q = file_topic_stream(spark, path).writeStream.format("memory").queryName("single_file").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("single_file").count() == spark.read.parquet(path).count()


def test_batches_leave_nothing_cached_and_damaged_values_are_rejected(spark):
    # Made-up events; one is damaged on purpose.
    base = shop_folder(spark, {"rep_users": [STORED_USER], "rep_products": [PRODUCT]})
    consumer = TopicConsumer(spark, base, tempfile.mkdtemp(prefix="consumer-"))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for n in range(3):
        rows = [message(2 * n, USER_TOPIC, _user(f"u{n}@example.com")), message(2 * n + 1, REVIEW_TOPIC, _review())]
        rows.append(message(100 + n, REVIEW_TOPIC, '{"user_id": 1} and more'))
        consumer.process_batch(spark.createDataFrame(rows, TOPIC_MESSAGES), n)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before + 2  # checkpoints of the last batch
    outcomes = {(r.offset, r.outcome, tuple(r.reasons)) for r in consumer.outcomes().collect() if r.offset >= 100}
    assert outcomes == {(100 + n, "rejected", ("not_object",)) for n in range(3)}


def test_message_rates_do_not_depend_on_batches(spark):
    """Made-up messages in three files: a late one, and a copy that comes again."""
    from shoplane.streaming import jobs

    folder = tempfile.mkdtemp(prefix="messages-")
    at = [dt.datetime(2026, 6, 1, 10, 0, 5), dt.datetime(2026, 6, 1, 10, 0, 59), dt.datetime(2026, 6, 2, 0, 0)]
    for rows in (
        [(0, 0, "ab", at[0], "t"), (0, 1, None, at[2], "t")],
        [(0, 0, "ab", at[0], "t"), (0, 2, "é", at[1], "t")],
        [(0, 3, "x", at[2], "u")],
    ):
        frame = spark.createDataFrame(rows, "partition int, offset long, value string, broker_time timestamp_ntz, topic string")
        frame.select(*TOPIC_MESSAGES.names).coalesce(1).write.mode("append").parquet(folder)
    rates = jobs.message_rates(spark, file_topic_stream(spark, folder, 1), tempfile.mkdtemp(prefix="rates-"))
    assert {tuple(r) for r in rates.select("topic", "window_start", "messages", "value_bytes").collect()} == {
        ("t", dt.datetime(2026, 6, 1, 10), 2, 4), ("t", at[2], 1, 0), ("u", at[2], 1, 1),
    }


def test_streamed_tables_match_sql(spark, odd, sf001):
    from oracle import assert_same
    from shoplane.streaming import jobs

    for folder in (odd, sf001):
        assert_same(jobs.topic_message_rate_job(spark, folder), E.TOPIC_MESSAGE_RATE_SQL, folder)
        assert_same(jobs.land_topic_messages_job(spark, folder), E.LAND_TOPIC_MESSAGES_SQL, folder)
        assert_same(jobs.streaming_user_activity_job(spark, folder), jobs.STREAMING_USER_ACTIVITY_SQL, folder)
