"""The shop's marts: average check, user activity and product ratings.

Each mart is a pure function of replica DataFrames plus a job that reads the
replica folder, builds the mart and publishes it as one snapshot (readers see
the previous mart or the new one, never a partial one).

Plans are shaped for large fact tables: the facts (orders, reviews) are
aggregated to one row per join key *before* they meet a dimension, so joins
never fan out and skewed keys (one user or product holding a large share of
the facts) are absorbed by map-side partial aggregation. Joins carry no
hints; adaptive execution broadcasts a side only when its measured size is
under the broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.columns import mean_2dp, money_mean_6_then_2, to_cents
from shoplane.session import run_dir
from shoplane.sources.sinks import publish_snapshot, read_published
from shoplane.sources.tables import ShopData

# ------------------------------------------------------------------ builders


def average_check(orders: DataFrame, users: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Mean order value per order status and loyalty tier (a null tier is its own group).

    Orders whose user is null or unknown drop out (inner join). The mean is the
    exact quotient rounded half up to 6 places and then to 2. ``extra_keys``
    are ``(name, column)`` pairs over ``orders`` that refine the grouping.
    """
    names = [name for name, _ in extra_keys]
    # Orders move at most once, for the join (a user's share of them is split by adaptive execution);
    # after it every task reduces its rows to a few groups.
    known = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", *[expr.alias(name) for name, expr in extra_keys], "status", "total_amount"
    )
    joined = known.join(users.select("user_id", "loyalty_status"), "user_id")
    return with_average_check(joined.groupBy(*names, F.col("status").alias("order_status"), "loyalty_status").agg(
        F.sum(to_cents(F.col("total_amount"))).alias("cents"), F.count("total_amount").alias("amounts"),
        F.count(F.lit(1)).alias("orders"),
    )).drop("cents", "amounts")


def with_average_check(totals: DataFrame) -> DataFrame:
    """Add the mean of ``amounts`` orders that are worth ``cents`` together, null where no order has an amount."""
    amounts = F.nullif(F.col("amounts"), F.lit(0))
    return totals.withColumn("average_check", money_mean_6_then_2(F.col("cents"), amounts))


def user_activity(users: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per user with at least one order and one review.

    Orders and reviews are each reduced to one row per user first, so a user
    with 3 orders and 4 reviews counts 3 and 4, never 12.
    """
    order_totals = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_spent"))
    )
    review_totals = (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_reviews"), F.sum("rating").alias("_rating_sum"),
            F.nullif(F.count("rating"), F.lit(0)).alias("_ratings"),
        )
    )
    return (
        users.select("user_id", "first_name", "last_name")
        .join(order_totals, "user_id")
        .join(review_totals, "user_id")
        .select(
            "user_id", "first_name", "last_name", "order_count",
            F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
            "total_reviews",
            mean_2dp(F.col("_rating_sum"), F.col("_ratings")).alias("average_rating"),
        )
    )


def products_rating(products: DataFrame, reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per reviewed product whose own category exists, best rated first."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.sum("rating").alias("_rating_sum"),
        F.nullif(F.count("rating"), F.lit(0)).alias("_ratings"),
    )
    return (
        per_product.join(products.select("product_id", F.col("name").alias("product_name"), "category_id"), "product_id")
        .join(categories.select("category_id", F.col("name").alias("category_name")), "category_id")
        .select(
            "product_id", "product_name", "category_name",
            mean_2dp(F.col("_rating_sum"), F.col("_ratings")).alias("average_rating"),
            "total_reviews",
        )
    )


def sorted_best_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("average_rating"), F.asc("product_id"))


# ------------------------------------------------------------------ jobs


def _publish(spark: SparkSession, df: DataFrame, job: str, target: str | None) -> DataFrame:
    base = target or f"{run_dir(spark, job)}/mart"
    publish_snapshot(df, base)
    return read_published(spark, base)


def mart_average_check_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build and publish the average-check mart from the replica tables under ``source``."""
    data = ShopData(spark, source)
    mart = average_check(data.orders, data.users).drop("orders")
    return _publish(spark, mart, "mart_average_check", target)


def mart_user_activity_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    data = ShopData(spark, source)
    mart = user_activity(data.users, data.orders, data.reviews)
    return _publish(spark, mart, "mart_user_activity", target)


def mart_products_rating_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Publish the product-ratings mart; written sorted best first and read back sorted."""
    data = ShopData(spark, source)
    mart = sorted_best_first(products_rating(data.products, data.reviews, data.categories))
    return sorted_best_first(_publish(spark, mart, "mart_products_rating", target))


def user_loyalty_points_mart_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The activity mart's users that have loyalty records, with their tier and points balance."""
    data = ShopData(spark, source)
    balances = data.loyalty.groupBy("user_id").agg(F.sum("points").alias("balance"))
    tiers = data.users.select("user_id", "loyalty_status")
    activity = user_activity(data.users, data.orders, data.reviews)
    mart = activity.join(balances, "user_id").join(tiers, "user_id").select(
        "user_id", "first_name", "last_name", "loyalty_status", "balance",
        "order_count", "total_spent", "total_reviews", "average_rating",
    )
    return _publish(spark, mart, "user_loyalty_points_mart", target)


def monthly_average_check_job(spark: SparkSession, source: str) -> DataFrame:
    """The average-check mart broken down by calendar month of the order."""
    data = ShopData(spark, source)
    month = F.trunc(F.col("order_date"), "month")
    return average_check(data.orders, data.users, extra_keys=(("order_month", month),))


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

MART_AVERAGE_CHECK_SQL = """
SELECT o.status AS order_status, u.loyalty_status,
       CAST(((((20000 * sum(CAST(o.total_amount * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) * 2 + 10000) // 20000) / 100.0
            AS DECIMAL(11,2)) AS average_check
FROM rep_orders o JOIN rep_users u ON o.user_id = u.user_id
GROUP BY o.status, u.loyalty_status
"""

MART_USER_ACTIVITY_SQL = """
WITH o AS (SELECT user_id, count(*) AS order_count, sum(total_amount) AS total_spent
           FROM rep_orders WHERE user_id IS NOT NULL GROUP BY user_id),
     r AS (SELECT user_id, count(*) AS total_reviews, sum(rating) AS s
           FROM rep_reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.first_name, u.last_name, CAST(o.order_count AS BIGINT) AS order_count,
       CAST(o.total_spent AS DECIMAL(20,2)) AS total_spent, CAST(r.total_reviews AS BIGINT) AS total_reviews,
       ((200 * r.s + r.total_reviews) // (2 * r.total_reviews)) / 100.0 AS average_rating
FROM rep_users u JOIN o ON u.user_id = o.user_id JOIN r ON u.user_id = r.user_id
"""

MART_PRODUCTS_RATING_SQL = """
WITH r AS (SELECT product_id, count(*) AS total_reviews, sum(rating) AS s FROM rep_reviews GROUP BY product_id)
SELECT p.product_id, p.name AS product_name, c.name AS category_name,
       ((200 * r.s + r.total_reviews) // (2 * r.total_reviews)) / 100.0 AS average_rating,
       CAST(r.total_reviews AS BIGINT) AS total_reviews
FROM r JOIN rep_products p ON r.product_id = p.product_id
JOIN rep_categories c ON p.category_id = c.category_id
ORDER BY average_rating DESC, product_id
"""

MONTHLY_AVERAGE_CHECK_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.status AS order_status,
       u.loyalty_status, CAST(count(*) AS BIGINT) AS orders,
       CAST(((((20000 * sum(CAST(o.total_amount * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) * 2 + 10000) // 20000) / 100.0
            AS DECIMAL(11,2)) AS average_check
FROM rep_orders o JOIN rep_users u ON o.user_id = u.user_id
GROUP BY ALL
"""


def user_activity_sql(users: str, orders: str, reviews: str) -> str:
    """The user activity mart as DuckDB SQL over the given relations (SQL names or subqueries)."""
    return f"""
o AS (SELECT user_id, count(*) AS order_count, sum(total_amount) AS total_spent
      FROM {orders} WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, count(*) AS total_reviews, sum(rating) AS s
      FROM {reviews} WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.first_name, u.last_name, CAST(o.order_count AS BIGINT) AS order_count,
       CAST(o.total_spent AS DECIMAL(20,2)) AS total_spent, CAST(r.total_reviews AS BIGINT) AS total_reviews,
       ((200 * r.s + r.total_reviews) // (2 * r.total_reviews)) / 100.0 AS average_rating
FROM {users} u JOIN o ON u.user_id = o.user_id JOIN r ON u.user_id = r.user_id
"""


USER_LOYALTY_POINTS_MART_SQL = f"""
WITH activity AS ({MART_USER_ACTIVITY_SQL})
SELECT a.user_id, a.first_name, a.last_name, u.loyalty_status, p.balance,
       a.order_count, a.total_spent, a.total_reviews, a.average_rating
FROM activity a JOIN rep_users u ON a.user_id = u.user_id
JOIN (SELECT user_id, CAST(sum(points) AS BIGINT) AS balance FROM rep_loyaltypoints GROUP BY user_id) p ON a.user_id = p.user_id
"""
