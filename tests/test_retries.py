"""Retrying rejected reviews; all shop rows and messages are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from shop_builder import change, message, shop_folder, user_payload

from shoplane.plans.merging import merge_pending_changes
from shoplane.schemas import REVIEW_TOPIC
from shoplane.sources.sinks import write_batch
from shoplane.streaming import retries
from shoplane.streaming.consumer import consume_folder


def _review(user_id, product_id, **other) -> dict:
    return {"user_id": user_id, "product_id": product_id, "rating": 4, "review_text": None, "created_at": None, **other}


@pytest.fixture(scope="module")
def source(spark):
    at = dt.datetime(2026, 1, 2)
    return shop_folder(spark, {
        "rep_users": [(1, "Ann", "Lee", "a@example.com", None, at, None), (2, "Bo", "Ek", "b@example.com", None, at, None)],
        "rep_products": [(1, "pen", None, None, None, 1, None)],
        "rep_reviews": [(7, 1, 1, 5, None, at)],
        "audit_log": [change(1, "users", "INSERT", user_payload(3, "c@example.com")), change(2, "users", "DELETE", None, {"user_id": 2})],
        "topic_messages": [
            message(0, REVIEW_TOPIC, _review(1, 1)), message(1, REVIEW_TOPIC, _review(2, 1)),  # accepted; user 2 goes later
            message(2, REVIEW_TOPIC, _review(3, 1)), message(3, REVIEW_TOPIC, _review("3", 1)), message(3, REVIEW_TOPIC, _review("3", 1)),
            message(4, REVIEW_TOPIC, _review(3, 9)), message(5, REVIEW_TOPIC, _review(8, 9)), message(6, REVIEW_TOPIC, _review(2, 9)),
            message(7, REVIEW_TOPIC, _review(3, 1, rating=6)), message(8, REVIEW_TOPIC, "no json"), message(9, REVIEW_TOPIC, _review(None, 9)),
            message(10, "shop.user.created", {"email": None}),
        ],
    })


def _tried(result) -> dict:
    return {r.offset: (r.outcome, r.unknown_keys) for r in result.collect()}


EXPECTED = {
    2: ("inserted", []), 3: ("inserted", []), 4: ("waiting", ["product_id"]), 5: ("waiting", ["product_id", "user_id"]),
    6: ("waiting", ["product_id", "user_id"]), 7: ("invalid", []), 8: ("invalid", []), 9: ("invalid", []),
}


def test_reviews_load_once_their_users_exist(spark, source):
    target = tempfile.mkdtemp()
    consumer = consume_folder(spark, source, f"{source}/topic_messages.parquet", target, reviews_see_new_users=False)
    assert {r.offset for r in consumer.quarantine().collect()} == {*EXPECTED, 10}
    tables = merge_pending_changes(spark, source, f"{target}/replica")
    users, products = tables["rep_users"], tables["rep_products"]

    assert _tried(retries.retry_rejected_reviews(consumer, users, products)) == EXPECTED
    ids = {r.source_offset: r.review_id for r in consumer.retried_reviews().collect()}
    assert ids == {2: 10, 3: 11} and consumer.reviews_table().count() == 5
    assert {r.offset for r in consumer.quarantine().collect()} == {4, 5, 6, 7, 8, 9, 10}

    again = _tried(retries.retry_rejected_reviews(consumer, users, products))
    assert again == {k: v for k, v in EXPECTED.items() if v[0] != "inserted"} and consumer.reviews_table().count() == 5


def test_a_stopped_retry_is_repeated(spark, source, monkeypatch):
    target = tempfile.mkdtemp()
    consumer = consume_folder(spark, source, f"{source}/topic_messages.parquet", target, reviews_see_new_users=False)
    tables = merge_pending_changes(spark, source, f"{target}/replica")

    def stopping(rows, base, seq):
        if base.endswith("/retries"):
            raise RuntimeError("stopped")
        write_batch(rows, base, seq)

    monkeypatch.setattr(retries, "write_batch", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        retries.retry_rejected_reviews(consumer, tables["rep_users"], tables["rep_products"])
    monkeypatch.undo()
    assert _tried(retries.retry_rejected_reviews(consumer, tables["rep_users"], tables["rep_products"])) == EXPECTED
    assert sorted(r.review_id for r in consumer.reviews_table().collect()) == [7, 8, 9, 10, 11]


def test_job_over_odd_tables(spark, odd):
    found = retries.retry_rejected_reviews_job(spark, odd)
    rows = found.collect()
    assert rows and len({(r.partition, r.offset) for r in rows}) == len(rows)
    assert all(bool(r.unknown_keys) == (r.outcome == "waiting") for r in rows)
