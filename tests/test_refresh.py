"""Marts kept up from changes equal marts built anew; all shop rows are made up."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from shop_builder import change, shop_folder, user_payload

from shoplane.operators import diff
from shoplane.operators.diff import changed_ranges
from shoplane.plans import marts, merging, refresh


def _order(order_id, user_id, amount, status="Completed"):
    return {"order_id": order_id, "user_id": user_id, "order_date": "2026-05-01T00:00:00", "total_amount": amount,
            "status": status, "delivery_date": None}


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _anew(tables):
    return {
        "mart_average_check": marts.average_check(tables["rep_orders"], tables["rep_users"]).drop("orders"),
        "mart_user_activity": marts.user_activity(tables["rep_users"], tables["rep_orders"], tables["rep_reviews"]),
        "mart_products_rating": marts.products_rating(tables["rep_products"], tables["rep_reviews"], tables["rep_categories"]),
    }


def test_marts_follow_every_kind_of_change(spark):
    review = {"review_id": 1, "user_id": 1, "product_id": 5, "rating": None, "review_text": "x", "created_at": None}
    first = [
        change(1, "users", "INSERT", user_payload(1, "a@example.com")), change(2, "users", "INSERT", user_payload(2, "b@example.com", None)),
        *[change(10 + i, "orders", "INSERT", _order(i, 1 + i % 3, 10.25 * i)) for i in range(9)],
        change(30, "orders", "INSERT", _order(50, 1, None, None)), change(31, "reviews", "INSERT", review),
    ]
    second = [
        change(40, "users", "UPDATE", user_payload(1, "a@example.com", "Silver"), user_payload(1, "a@example.com")),
        change(41, "users", "INSERT", user_payload(3, "c@example.com")),            # its orders were unknown before
        change(42, "orders", "DELETE", None, _order(4, 2, 41)), change(43, "orders", "INSERT", _order(60, 2, 7.77, "Failed")),
        change(44, "orders", "UPDATE", _order(1, 2, 99.99), _order(1, 2, 10.25)),
        change(45, "reviews", "INSERT", review | {"review_id": 2, "rating": 4}),
    ]
    target = tempfile.mkdtemp()
    for log in (first, first + second, first + second):
        source = shop_folder(spark, {"audit_log": log})
        found = refresh.refresh_all_marts(spark, source, target)
        for name, mart in _anew(merging.merged_tables(spark, source, target)).items():
            assert _rows(found.where(F.col("mart") == name).select(*mart.columns)) == _rows(mart)
    assert merging.batch_seqs(spark, f"{target}/average_check_totals") == [1, 2]
    checks = {(r.order_status, r.loyalty_status) for r in found.where("mart = 'mart_average_check'").collect()}
    assert ("failed", None) in checks and ("completed", "gold") in checks and (None, "silver") in checks


def test_only_ranges_with_changes_are_compared(spark, monkeypatch):
    monkeypatch.setattr(diff, "KEY_RANGES", 100)
    draw = random.Random(1)
    rows = {i: (i, draw.choice([None, "a", "b"]), draw.choice([None, "a", "b"])) for i in range(5000)}
    rows[120] = (120, None, "a")  # the same values once nulls are left out
    changed = dict(rows)
    changed[120] = (120, "a", None)
    changed[4000] = (4000, "new", None)
    del changed[4001]
    folder = tempfile.mkdtemp()
    for name, content in (("old", rows), ("new", changed)):
        spark.createDataFrame(list(content.values()), "id long, a string, b string").write.parquet(f"{folder}/{name}")
    old, new = (spark.read.parquet(f"{folder}/{name}") for name in ("old", "new"))
    left, right = changed_ranges(old, new, "id")
    assert set(map(tuple, left.collect())) ^ set(map(tuple, right.collect())) == set(rows.values()) ^ set(changed.values())
    assert left.count() <= 110
    same = changed_ranges(old, old, "id")
    assert same[0].isEmpty() and same[1].isEmpty()
    # Rows are filtered before they are shuffled for the comparison.
    plan = left.join(right, "id", "full_outer")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" in line]
    assert len(joins) == 2
