"""Erasing users from the log and the topics; all people, emails and messages are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from oracle import assert_same
from shop_builder import change, message, shop_folder, user_payload

from shoplane.plans import erasure
from shoplane.schemas import AUDIT_LOG, TOPIC_MESSAGES
from shoplane.sources.sinks import read_published


def test_all_records_of_a_user_go(spark):
    at = dt.datetime(2026, 1, 2)
    source = shop_folder(spark, {
        "rep_users": [(1, "Ann", "Lee", "Now@example.com", None, at, "gold"), (2, "Bo", "Ek", "bo@example.com", None, at, None)],
        "rep_orders": [(10, 1, at, None, "pending", None), (20, 2, at, None, "pending", None)],
        "audit_log": [
            change(1, "users", "UPDATE", user_payload(1, "now@example.com"), user_payload(1, "before@example.com"), processed=True),
            change(2, "orderdetails", "INSERT", {"order_detail_id": 1, "order_id": 10}),
            change(3, "orders", "UPDATE", {"order_id": 11, "user_id": 2}, {"order_id": 11, "user_id": 1}),
            change(4, "orderdetails", "DELETE", None, {"order_detail_id": 2, "order_id": 11}),
            change(5, "reviews", "INSERT", {"review_id": 1, "user_id": 1}),
            change(6, "orders", "INSERT", {"order_id": 20, "user_id": 2}),
            change(7, "products", "INSERT", {"product_id": 1, "name": "user_id 1"}), change(8, "users", "INSERT", None),
            (9, 9, "users", "INSERT", None, None, None, '{"user_id": 1', False),
        ],
        "topic_messages": [
            message(1, "shop.user.created", {"email": "BEFORE@example.com"}), message(1, "shop.user.created", {"email": "BEFORE@example.com"}),
            message(2, "shop.review.created", {"user_id": "1"}), message(3, "other", {"user_id": 1, "x": []}),
            message(4, "shop.user.created", {"email": " now@example.com"}), message(5, "shop.review.created", {"user_id": 2}),
            message(6, "shop.review.created", "user_id 1"), message(7, "shop.review.created", None), message(8, "other", [{"user_id": 1}]),
            message(9, "other", {"user_id": 1.5, "email": None}),
        ],
    })
    target = tempfile.mkdtemp()
    removed = erasure.erase_user_traces(spark, source, f"{target}/run", {1}).collect()
    assert sorted(r.log_id for r in removed if r.source == "audit_log") == [1, 2, 3, 4, 5]
    assert sorted((r.topic, r.partition, r.offset) for r in removed if r.source == "topic_messages") == [
        ("other", 0, 3), ("shop.review.created", 0, 2), ("shop.user.created", 0, 1),
    ]
    kept = read_published(spark, f"{target}/run/audit_log", AUDIT_LOG)
    assert kept.columns == AUDIT_LOG.names and sorted(r.log_id for r in kept.collect()) == [6, 7, 8, 9]
    left = read_published(spark, f"{target}/run/topic_messages", TOPIC_MESSAGES)
    assert left.columns == TOPIC_MESSAGES.names and sorted(r.offset for r in left.collect()) == [4, 5, 6, 7, 8, 9]
    assert {tuple(r) for r in spark.read.parquet(f"{target}/run/unread").collect()} == {("audit_log", 1), ("topic_messages", 2)}
    assert erasure.erase_user_traces(spark, source, f"{target}/none", set()).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_erased_records_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(erasure.erase_user_traces_job(spark, source), erasure.ERASE_USER_TRACES_SQL, source)
