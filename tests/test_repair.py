"""Lost changes, inferred tables and the effect of loyalty rewards; all shop rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from oracle import assert_same
from shop_builder import change, shop_folder, user_payload

from shoplane.plans import loyalty, quality, repair
from shoplane.schemas import AUDIT_LOG
from shoplane.sources.sinks import read_published


def test_lost_changes_are_queued_again(spark):
    def stored(user_id, email, tier="gold"):
        return (user_id, "Ann", "Lee", email, "+15550100", dt.datetime(2026, 1, 2, 3, 4, 6), tier)

    source = shop_folder(spark, {
        "rep_users": [stored(1, "a@example.com"), stored(2, "old@example.com", None), stored(3, "c@example.com"), stored(5, "e@example.com")],
        "rep_categories": [(1, "a", None)],
        "audit_log": [
            change(1, "users", "INSERT", user_payload(1, "a@example.com"), processed=True),           # as logged
            change(2, "users", "UPDATE", user_payload(2, "b@example.com"), {}, processed=True),       # stale
            change(3, "users", "DELETE", None, user_payload(3, "c@example.com"), processed=None),     # undeleted
            change(4, "users", "INSERT", user_payload(4, "d@example.com"), processed=True),           # missing
            change(5, "users", "DELETE", None, user_payload(5, "e@example.com"), processed=True),
            change(6, "users", "INSERT", user_payload(5, "f@example.com"), processed=False),          # comes with the next run
            change(7, "users", "INSERT", {"user_id": None}, processed=True), change(8, "wishlists", "INSERT", {"wish_id": 1}, processed=True),
        ],
        "category_log": [change(9, "productcategories", "INSERT", {"category_id": 2, "name": "b", "parent_category_id": None}, processed=True)],
    })
    target = tempfile.mkdtemp()
    found = {(r.table_name, r.row_key, r.problem, r.change_id, tuple(r.changed_columns)) for r in repair.requeue_lost_changes(spark, source, target).collect()}
    assert found == {
        ("users", 2, "stale", 2, ("email", "loyalty_status")), ("users", 3, "undeleted", 3, ()), ("users", 4, "missing", 4, ()),
        ("productcategories", 2, "missing", 9, ()),
    }
    flags = {r.change_id: r.is_processed for r in read_published(spark, f"{target}/audit_log", AUDIT_LOG).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: True, 8: True}


def test_inserts_take_their_types_from_the_payloads(spark):
    log = [
        change(1, "orders", "INSERT", {"order_id": 1, "Note": "a", "note": 2, "it's \"1.5\"": 1.5, "flag": True, "change_id": 7}),
        change(2, "orders", "INSERT", {"order_id": 2, "Note": [1, 2], "note": None, "it's \"1.5\"": 3, "flag": None}),
        change(3, "orders", "INSERT", None), change(4, "users", "INSERT", {"user_id": 1}),
        change(5, "orders", "INSERT", {"order_id": 9, "gone": 1}, processed=True),
    ]
    log.append((6, 6, "orders", "INSERT", None, None, None, '{"order_id": 3} {"order_id": 4}', False))
    found = quality.inferred_inserts(spark, shop_folder(spark, {"audit_log": log}))
    assert dict(found.dtypes) == {
        "change_id": "bigint", "order_id": "bigint", "Note": "string", "note": "bigint", "it's \"1.5\"": "double", "flag": "boolean",
        "payload_change_id": "bigint",
    }
    rows = {r[0]: dict(zip(found.columns, r, strict=True)) for r in found.collect()}
    assert set(rows) == {1, 2} and rows[1]["Note"] == "a" and rows[2]["Note"] == "[1,2]" and rows[2]["it's \"1.5\""] == 3.0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_loyalty_effect_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(loyalty.loyalty_program_effect_job(spark, source), loyalty.LOYALTY_PROGRAM_EFFECT_SQL, source)
