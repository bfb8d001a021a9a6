from __future__ import annotations

import re

import pytest
from oracle import assert_same
from shop_builder import shop_folder

from shoplane.plans import analytics as A


@pytest.mark.parametrize("name", [
    "daily_order_summary", "loyalty_balances", "user_order_status_breakdown", "top_selling_products",
    "top_reviewers", "repeated_reviews", "order_status_transitions", "products_bought_together", "customer_retention",
])
def test_analytics_match_sql(spark, odd, name):
    assert_same(getattr(A, f"{name}_job")(spark, odd), getattr(A, f"{name.upper()}_SQL"), odd)


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    lines = spark.createDataFrame(
        [(1, p) for p in range(40)] + [(2, 3), (2, 5), (2, 5), (3, 5), (None, 3), (4, None)], "order_id long, product_id long"
    )
    whole = sorted(map(tuple, A.products_bought_together(lines, 39).collect()))
    assert len(whole) == 40 * 39
    assert [r[2:] for r in whole if r[:2] == (5, 1)] == [(3, 2, 2 / 3)]
    monkeypatch.setattr(A, "PAIRING_BLOCK", 7)
    assert sorted(map(tuple, A.products_bought_together(lines, 39).collect())) == whole


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch, capsys):
    lines = spark.createDataFrame([(o, o % 7 + p) for o in range(100) for p in range(5)], "order_id long, product_id long")
    whole = sorted(map(tuple, A.products_bought_together(lines).collect()))
    monkeypatch.setattr(A, "PAIRS_PER_TASK", 40)
    split = A.products_bought_together(lines)
    assert sorted(map(tuple, split.collect())) == whole
    split.explain()
    # 100 orders of 10 pairs each.
    assert re.search(r"hashpartitioning\(product_id#\w+, companion_id#\w+, 26\)", capsys.readouterr().out)


def test_few_reviewers_are_told_apart_exactly(spark):
    folder = shop_folder(spark, {"rep_reviews": [
        (p * 20 + u, u * 7919 + p, p, 5, None, None) for p in range(1000) for u in range(20)
    ]})
    got = A.approx_distinct_reviewers_job(spark, folder).collect()
    assert len(got) == 1000
    assert {(r.reviewers, r.reviews) for r in got} == {(20, 20)}


def test_top_lists_rank_without_gaps(spark, sf001):
    ranks = [r.rank for r in A.top_selling_products_job(spark, sf001).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 100
    ranks = [r.rank for r in A.top_reviewers_job(spark, sf001).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 50


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from shoplane.plans import marts, quality
    from shoplane.streaming import jobs

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(jobs.quarantine_summary_job(spark, sf001), jobs.events.QUARANTINE_SUMMARY_SQL, sf001)
        assert_same(quality.conform_user_images_job(spark, sf001), quality.CONFORM_USER_IMAGES_SQL, sf001)
        assert_same(marts.monthly_average_check_job(spark, sf001), marts.MONTHLY_AVERAGE_CHECK_SQL, sf001)
        assert_same(A.daily_order_summary_job(spark, sf001), A.DAILY_ORDER_SUMMARY_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
