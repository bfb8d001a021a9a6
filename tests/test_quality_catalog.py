from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from oracle import assert_same, duckdb_frame
from pyspark.sql import functions as F
from shop_builder import change, message, shop_folder

from shoplane.functions.columns import clean_phone, email_is_valid, round_to_second, truncate_ntz
from shoplane.plans import analytics as A
from shoplane.plans import catalog as C
from shoplane.plans import quality as Q
from shoplane.plans import rating_model
from shoplane.schemas import SHOP_TABLES
from shoplane.sources.tables import ShopData


def test_clean_phone(spark):
    cases = [
        ("+1-(555) 010-9999x12", "+1555010999912"),
        ("(555) 123", "555123"),
        ("+44 +7 123", "+44+7123"),
        ("٣٤-5", "٣٤5"),     # Arabic-Indic digits are decimal digits too
        ("n/a", ""),
        ("1234567890123456789012345", "12345678901234567890"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "p string")
    got = [r.c for r in df.select(clean_phone(F.col("p")).alias("c")).collect()]
    assert got == [b for _, b in cases]
    again = [r.c for r in df.select(clean_phone(clean_phone(F.col("p"))).alias("c")).collect()]
    assert again == got


@pytest.mark.parametrize("email,valid", [
    ("ann.lee@example.com", True),
    ("Ann.Lee@Example.COM", True),
    ("ümit.fen@mail.example.com", True),
    ("a_b%c+d-e@ex-ample.co", True),
    ("noatsign.example.com", False),
    ("a@@example.com", False),
    (" a@example.com", False),
    ("a@example.com ", False),
    ("a@example.com\n", False),
    (".a@example.com", False),
    ("a.@example.com", False),
    ("a..b@example.com", False),
    ("a@example", False),
    ("a@-example.com", False),
    ("a@example.c", False),
    ("a@example.c0m", False),
    ("x" * 65 + "@example.com", False),
    ("x" * 64 + "@example.com", True),
])
def test_email_rule(spark, email, valid):
    got = spark.createDataFrame([(email,)], "e string").select(email_is_valid(F.col("e")).alias("v")).first().v
    assert got is valid


def test_round_and_truncate_timestamps(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 10, 59, 59, 500000),), (dt.datetime(2026, 1, 1, 10, 0, 0, 499999),)],
        "t timestamp_ntz",
    )
    rows = df.select(round_to_second(F.col("t")).alias("r"), truncate_ntz(F.col("t"), "hour").alias("h")).collect()
    assert [r.r for r in rows] == [dt.datetime(2026, 1, 1, 11, 0, 0), dt.datetime(2026, 1, 1, 10, 0, 0)]
    assert [r.h for r in rows] == [dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10)]


def test_delivery_date_rule(spark):
    t = dt.datetime(2026, 3, 1, 12)
    src = shop_folder(spark, {"rep_orders": [
        (1, 1, t, Decimal("1.00"), "pending", t - dt.timedelta(seconds=1)),
        (2, 1, t, Decimal("1.00"), "pending", t),
        (3, 1, t, Decimal("1.00"), "pending", None),
    ]})
    got = {r.order_id: r.valid for r in Q.check_delivery_date_job(spark, src).collect()}
    assert got == {1: False, 2: True, 3: True}


GOLDEN = {
    "rep_users": [(1, "Ann", "Lee", "ann@x.com", None, dt.datetime(2025, 1, 1), "gold"),
                  (3, "Cy", "Fox", "cy@x.com", None, dt.datetime(2025, 1, 1), "gold")],
    "rep_categories": [(1, "Electronics", None), (2, "Laptops", 1), (3, "Audio", 1)],
    "rep_products": [(1, "alpha", None, 2, Decimal("1.00"), 1, None), (2, "alpha", None, 3, Decimal("1.00"), 1, None),
                     (3, "beta", None, 2, Decimal("1.00"), 1, None), (4, "gamma", None, None, Decimal("1.00"), 1, None)],
    "rep_orderdetails": [(500, 10, 1, 1, Decimal("1.00"), Decimal("1.00")), (501, 10, 4, 2, Decimal("1.00"), Decimal("2.00"))],
    "rep_reviews": [(100, 1, 1, 5, None, None), (101, 1, 1, 4, None, None), (102, 1, 2, 4, None, None),
                    (103, 3, 1, 1, None, None), (104, 4, 4, 3, None, None)],
}


def test_cascade_delete_category_golden(spark):
    src = shop_folder(spark, GOLDEN)
    root = sorted(tuple(r) for r in C.cascade_delete_category_job(spark, src, category_id=1).collect())
    assert root == [("rep_categories", 1, "deleted"), ("rep_categories", 2, "parent_set_null"),
                    ("rep_categories", 3, "parent_set_null")]
    leaf = sorted(tuple(r) for r in C.cascade_delete_category_job(spark, src, category_id=2).collect())
    assert leaf == [("rep_categories", 2, "deleted"), ("rep_orderdetails", 500, "deleted"),
                    ("rep_products", 1, "deleted"), ("rep_products", 3, "deleted"),
                    ("rep_reviews", 100, "deleted"), ("rep_reviews", 101, "deleted"), ("rep_reviews", 103, "deleted")]


def test_cascade_delete_user_removes_orders_of_unknown_user_ids(spark):
    src = shop_folder(spark, {
        "rep_orders": [(10, 99, dt.datetime(2026, 1, 1), Decimal("1.00"), "pending", None),
                       (11, 1, dt.datetime(2026, 1, 1), Decimal("1.00"), "pending", None)],
        "rep_orderdetails": [(500, 10, 1, 1, Decimal("1.00"), Decimal("1.00")), (501, 11, 1, 1, Decimal("1.00"), Decimal("1.00"))],
        "rep_loyaltypoints": [(7, 99, 10, "Order", None)],
    })
    got = sorted(tuple(r) for r in C.cascade_delete_user_job(spark, src, user_ids=(99,)).collect())
    assert got == [("rep_loyaltypoints", 7), ("rep_orderdetails", 500), ("rep_orders", 10)]


def test_category_tree_with_cycle_and_missing_parent(spark):
    cats = spark.createDataFrame(
        [(1, "a", None), (2, "b", 1), (3, "c", 2), (4, "d", 5), (5, "e", 4), (6, "f", 4), (7, "g", 70), (8, "h", 8)],
        SHOP_TABLES["productcategories"].schema,
    )
    got = {r.category_id: (r.root_category_id, r.depth, r.path, r.child_count) for r in C.category_tree(spark, cats).collect()}
    assert got == {
        1: (1, 1, [1], 1), 2: (1, 2, [1, 2], 1), 3: (1, 3, [1, 2, 3], 0),
        4: (None, None, None, 2), 5: (None, None, None, 1), 6: (None, None, None, 0),
        7: (7, 1, [7], 0), 8: (None, None, None, 1),
    }


@pytest.mark.parametrize("name", [
    "category_tree", "category_revenue_rollup", "category_rating_rollup", "check_foreign_keys", "check_email",
    "check_lengths", "check_ranges", "clean_phones", "line_totals_check", "recompute_order_totals",
    "audit_order_timeline", "check_unique_keys", "conform_user_images", "email_case_collisions",
    "upsert_replica_orders", "snapshot_diff_orders",
])
def test_reports_match_sql(spark, odd, name):
    module = C if hasattr(C, f"{name}_job") else Q
    job = getattr(module, f"{name}_job")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, odd), sql, odd)


def test_capture_round_trip(spark, sf0001):
    data = ShopData(spark, sf0001)
    records = C.capture_inserts({spec.replica: data(spec.replica) for spec in SHOP_TABLES.values()})
    assert records.select("change_id").distinct().count() == records.count()
    for name, spec in SHOP_TABLES.items():
        decoded = records.where(F.col("table_name") == name).select(
            F.from_json("new_data", spec.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")
        ).select("r.*")
        original = data(spec.replica)
        assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
    sample = json.loads(records.where(F.col("table_name") == "orders").first().new_data)
    assert set(sample) == set(SHOP_TABLES["orders"].columns)


def test_validate_change_images_names_rules(spark):
    src = shop_folder(spark, {"audit_log": [
        change(1, "users", "INSERT", {"user_id": 1, "first_name": "A" * 51, "last_name": "B", "email": "bad",
                                      "phone": None, "registration_date": "2026-01-01T00:00:00", "loyalty_status": "gold"}),
        change(2, "orders", "INSERT", {"order_id": 2, "user_id": 1, "order_date": "2026-07-02T00:00:00",
                                       "total_amount": -1, "status": "Done", "delivery_date": "2026-07-01T00:00:00"}),
        change(3, "reviews", "INSERT", {"review_id": 3, "user_id": 1, "product_id": 1, "rating": 5}),
    ]})
    got = {r.change_id: r.failed_rules for r in Q.validate_change_images(ShopData(spark, src).audit_log).collect()}
    assert got == {
        1: ["email", "length", "required", "tier"],
        2: ["delivery_date", "future_order", "range", "status"],
        3: [],
    }


def test_approximate_summaries_within_their_bounds(spark, sf001):
    reviews = duckdb_frame(
        "SELECT product_id, count(DISTINCT user_id) AS d, count(*) AS n FROM rep_reviews GROUP BY product_id", sf001
    ).set_index("product_id")
    got = A.approx_distinct_reviewers_job(spark, sf001).collect()
    assert len(got) == len(reviews)
    for r in got:
        exact = reviews.loc[r.product_id, "d"]
        assert abs(r.reviewers - exact) <= (2 if exact < 40 else 0.05 * exact)
        assert r.reviews == reviews.loc[r.product_id, "n"]
    orders = duckdb_frame("SELECT status, total_amount FROM rep_orders", sf001)
    for r in A.approx_order_value_quantiles_job(spark, sf001).collect():
        values = sorted(orders[orders.status == r.status].total_amount)
        n = len(values)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    lines = duckdb_frame(
        "SELECT product_id, count(*) AS n FROM rep_orderdetails WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC",
        sf001,
    )
    top = A.approx_top_products_job(spark, sf001).collect()
    assert len(top) == 20
    exact = dict(zip(lines.product_id, lines.n))
    for r in top:
        assert abs(r.lines - exact[r.product_id]) <= 0.001 * lines.n.sum()


def test_rating_model_predicts_every_review(spark, sf001):
    predictions = rating_model.predict_review_rating_job(spark, sf001)
    rows = predictions.collect()
    assert len(rows) == ShopData(spark, sf001).reviews.count()
    assert {r.predicted_rating for r in rows} <= {1, 2, 3, 4, 5}
    share = sum(r.held_out for r in rows) / len(rows)
    assert 0.1 < share < 0.3
    kept = [r for r in rows if r.held_out]
    commonest = max(Counter(r.rating for r in kept).values()) / len(kept)
    assert sum(r.rating == r.predicted_rating for r in kept) / len(kept) >= commonest


def test_ranges_report_ratings_of_any_size(spark):
    # Made-up events: ratings beyond 32 bits, in range and out of range.
    ratings = [3_000_000_000, 4, 0, "6", 10**15]
    folder = shop_folder(spark, {"topic_messages": [
        message(i, "shop.review.created", {"rating": rating}) for i, rating in enumerate(ratings)
    ]})
    found = {r.row_key: r.value for r in Q.check_ranges_job(spark, folder).collect()}
    assert found == {0: Decimal(3_000_000_000), 2: Decimal(0), 3: Decimal(6), 4: None}


def test_rule_reports_scan_each_table_once(spark):
    folder = shop_folder(spark)
    for job, tables in ((Q.check_lengths_job, 4), (Q.check_ranges_job, 5), (Q.audit_order_timeline_job, 2)):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == tables, job.__name__


def test_validate_change_images_reads_the_log_once(spark, odd, sf001):
    from oracle import assert_same

    plan = Q.validate_change_images(ShopData(spark, odd).audit_log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    for folder in (odd, sf001):
        assert_same(Q.validate_change_images_job(spark, folder), Q.VALIDATE_CHANGE_IMAGES_SQL, folder)
