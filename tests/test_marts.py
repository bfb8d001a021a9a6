from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same

from shoplane.plans import marts

D = Decimal
T0 = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_average_check_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(marts.mart_average_check_job(spark, root), marts.MART_AVERAGE_CHECK_SQL, root)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_activity_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(marts.mart_user_activity_job(spark, root), marts.MART_USER_ACTIVITY_SQL, root)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_rating_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    result = marts.mart_products_rating_job(spark, root)
    assert_same(result, marts.MART_PRODUCTS_RATING_SQL, root)
    ratings = [r.average_rating for r in result.collect()]
    assert ratings == sorted(ratings, reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loyalty_mart_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(marts.user_loyalty_points_mart_job(spark, root), marts.USER_LOYALTY_POINTS_MART_SQL, root)


def test_monthly_average_check_matches_sql(spark, sf001):
    assert_same(marts.monthly_average_check_job(spark, sf001), marts.MONTHLY_AVERAGE_CHECK_SQL, sf001)


def _golden(spark):
    users = spark.createDataFrame(
        [(1, "Ann", "Lee", "Gold"), (2, "Bob", "Ray", "Silver"), (3, "Cy", "Fox", "Gold"),
         (4, "Di", "Orr", None), (5, "Ed", "Poe", "Bronze")],
        "user_id long, first_name string, last_name string, loyalty_status string",
    )
    orders = spark.createDataFrame(
        [(10, 1, D("100.00"), "Completed"), (11, 1, D("50.01"), "Completed"), (12, 2, D("20.00"), "Canceled"),
         (13, 4, D("10.00"), "Pending"), (14, None, D("999.00"), "Completed"), (15, 99, D("5.00"), "Failed")],
        "order_id long, user_id long, total_amount decimal(10,2), status string",
    )
    categories = spark.createDataFrame(
        [(1, "Electronics", None), (2, "Laptops", 1), (3, "Audio", 1)],
        "category_id long, name string, parent_category_id long",
    )
    products = spark.createDataFrame(
        [(1, "alpha", 2), (2, "alpha", 3), (3, "beta", 2), (4, "gamma", None)],
        "product_id long, name string, category_id long",
    )
    reviews = spark.createDataFrame(
        [(100, 1, 1, 5), (101, 1, 1, 4), (102, 1, 2, 4), (103, 3, 1, 1), (104, 4, 4, 3)],
        "review_id long, user_id long, product_id long, rating int",
    )
    return users, orders, categories, products, reviews


def test_golden_marts(spark):
    users, orders, categories, products, reviews = _golden(spark)
    m1 = {(r.order_status, r.loyalty_status): r.average_check for r in marts.average_check(orders, users).collect()}
    assert m1 == {("Completed", "Gold"): D("75.01"), ("Canceled", "Silver"): D("20.00"), ("Pending", None): D("10.00")}
    m2 = sorted(tuple(r) for r in marts.user_activity(users, orders, reviews).collect())
    assert m2 == [(1, "Ann", "Lee", 2, D("150.01"), 3, 4.33), (4, "Di", "Orr", 1, D("10.00"), 1, 3.0)]
    m3 = [tuple(r) for r in marts.sorted_best_first(marts.products_rating(products, reviews, categories)).collect()]
    assert m3 == [(2, "alpha", "Audio", 4.0, 1), (1, "alpha", "Laptops", 3.33, 3)]


def test_rounding_ties_go_up(spark):
    users = spark.createDataFrame([(1, "A", "B", "gold")], "user_id long, first_name string, last_name string, loyalty_status string")
    # Three orders with mean 0.00499999...: 6 decimals give 0.005000, then 2 give 0.01.
    orders = spark.createDataFrame(
        [(1, 1, D("0.01"), "x"), (2, 1, D("0.00"), "x"), (3, 1, D("0.00"), "x")],
        "order_id long, user_id long, total_amount decimal(10,2), status string",
    )
    # exact mean 0.003333 -> 0.003333 -> 0.00
    assert marts.average_check(orders, users).first().average_check == D("0.00")
    reviews = spark.createDataFrame(
        [(i, 1, 1, r) for i, r in enumerate([1, 1] + [2] * 198)],
        "review_id long, user_id long, product_id long, rating int",
    )
    # mean 1.99 exactly; a mean of x.xx5 rounds up
    reviews2 = spark.createDataFrame(
        [(i, 1, 1, r) for i, r in enumerate([1] + [2] * 199)],
        "review_id long, user_id long, product_id long, rating int",
    )
    got = marts.user_activity(users, orders, reviews).first().average_rating
    assert got == 1.99
    got2 = marts.user_activity(users, orders, reviews2).first().average_rating
    assert got2 == 2.0  # 1.995 rounds half up to 2.00
