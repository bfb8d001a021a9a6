"""Shop analytics: daily orders, loyalty balances, top lists and approximate summaries.

Top lists rank an aggregate that already has one row per product or user, so
the ranking window sorts the (small) aggregate, not the facts; the top-k
limit is the feature of these reports. Approximate summaries use Spark's
mergeable sketches (HyperLogLog++, the Greenwald-Khanna quantile summary) so
partial results combine map-side, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions import json as J
from shoplane.functions.columns import mean_2dp
from shoplane.sources.tables import ShopData


def daily_order_summary_job(spark: SparkSession, source: str) -> DataFrame:
    orders = ShopData(spark, source).orders
    return orders.groupBy(F.to_date("order_date").alias("order_day"), "status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(20,2)").alias("order_value")
    )


def loyalty_balances_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    p = F.col("points")
    balances = data.loyalty.groupBy("user_id").agg(
        F.sum(p).cast("long").alias("balance"),
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0)).cast("long").alias("earned"),
        F.coalesce(F.sum(F.when(p < 0, -p)), F.lit(0)).cast("long").alias("redeemed"),
        F.count(F.lit(1)).alias("records"),
    )
    return balances.join(data.users.select("user_id", "loyalty_status"), "user_id", "left")


def user_order_status_breakdown_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    per_user = data.orders.where(F.col("user_id").isNotNull()).groupBy("user_id", "status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(20,2)").alias("total_spent")
    )
    return per_user.join(data.users.select("user_id"), "user_id", "left_semi")


def top_selling_products_job(spark: SparkSession, source: str, top: int = 100) -> DataFrame:
    data = ShopData(spark, source)
    per_product = data.order_details.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("line_count")
    )
    ranked = per_product.orderBy(F.desc("units"), F.asc("product_id")).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product_id"))))
    names = data.products.select("product_id", F.col("name").alias("product_name"))
    return ranked.join(names, "product_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "units", "line_count"
    )


def top_reviewers_job(spark: SparkSession, source: str, top: int = 50) -> DataFrame:
    data = ShopData(spark, source)
    per_user = data.reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_s")
    )
    ranked = per_user.orderBy(F.desc("review_count"), F.asc("user_id")).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("review_count"), F.asc("user_id"))))
    known = ranked.select("user_id").join(data.users.select("user_id"), "user_id").withColumn("known_user", F.lit(True))
    return ranked.join(known, "user_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "user_id", "review_count",
        mean_2dp(F.col("_s"), F.col("review_count")).alias("average_rating"),
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def repeated_reviews_job(spark: SparkSession, source: str) -> DataFrame:
    """Reviews stored more than once with identical content (null text equals null text)."""
    reviews = ShopData(spark, source).reviews
    groups = reviews.groupBy("user_id", "product_id", "rating", "review_text").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("review_id")).alias("review_ids")
    )
    return groups.where(F.col("copies") >= 2)


def approx_distinct_reviewers_job(spark: SparkSession, source: str) -> DataFrame:
    """HyperLogLog distinct reviewers per product (relative error 1%), with the exact review count.

    A sketch takes a few bytes for each reviewer until it reaches its full 16 KB,
    so the many products with few reviews stay small in memory and in the shuffle.
    """
    reviews = ShopData(spark, source).reviews
    return reviews.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("long").alias("reviewers"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_order_value_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Approximate p50, p90 and p99 order value per status (rank error under 0.1%)."""
    orders = ShopData(spark, source).orders
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "status", "orders",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_products_job(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """The 20 products in the most order lines.

    Line counts per product come from a map-side combined aggregation, which is
    exact and as cheap as a sketch here: the skewed product collapses into one
    partial count per task before the shuffle.
    """
    lines = ShopData(spark, source).order_details.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(top)


#: An order of more products than this is paired in several tasks.
PAIRING_BLOCK = 1_000
#: About as many pairs as one task counts or ranks.
PAIRS_PER_TASK = 500_000


def products_bought_together(lines: DataFrame, companions: int = 10) -> DataFrame:
    """For each product, the ``companions`` products that share most orders with it.

    Each pair of an order is made once, from its smaller id, and pairs are counted
    before they move. One side of an order with many products is cut into blocks of
    about ``PAIRING_BLOCK``, so no task pairs a whole large order. The number of
    tasks follows the number of pairs, so a task holds no more as orders grow.
    """
    baskets = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = baskets.select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    made, largest = sizes.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2), F.max("_n")).first()
    tasks = int((made or 0) // PAIRS_PER_TASK) + 1

    small = baskets
    if (largest or 0) > PAIRING_BLOCK:
        blocks = F.ceil(F.col("_n") / PAIRING_BLOCK).cast("int").alias("_blocks")
        large = sizes.where(F.col("_n") > PAIRING_BLOCK).select("order_id", blocks)
        small = baskets.join(large, "order_id", "left_anti")
        large = baskets.join(large, "order_id")
    # Orders meet in a numbered task, which counts its own pairs first.
    small = small.withColumn("_task", F.pmod(F.xxhash64("order_id"), F.lit(tasks))).repartition(tasks, "_task")
    small = small.groupBy("_task", "order_id").agg(F.collect_list("product_id").alias("_products"))
    pairs = small.select("_task", "_products", F.explode("_products").alias("product_id")).select(
        "_task", "product_id", F.explode("_products").alias("companion_id")
    ).where(F.col("product_id") < F.col("companion_id"))
    pairs = pairs.groupBy("_task", "product_id", "companion_id").agg(F.count(F.lit(1)).alias("_n")).drop("_task")
    if (largest or 0) > PAIRING_BLOCK:
        left = large.select("order_id", "product_id", F.pmod(F.hash("product_id"), F.col("_blocks")).alias("_block"))
        right = large.select(
            "order_id", F.col("product_id").alias("companion_id"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
        )
        met = left.join(right, ["order_id", "_block"]).where(F.col("product_id") < F.col("companion_id"))
        pairs = pairs.unionByName(met.select("product_id", "companion_id", F.lit(1).cast("long").alias("_n")))
    shared = pairs.repartition(tasks, "product_id", "companion_id").groupBy("product_id", "companion_id").agg(
        F.sum("_n").alias("shared_orders")
    )
    both_ways = F.explode(F.array(
        F.struct(F.col("product_id").alias("p"), F.col("companion_id").alias("c")),
        F.struct(F.col("companion_id").alias("p"), F.col("product_id").alias("c")),
    ))
    shared = shared.select(both_ways.alias("_p"), "shared_orders").select(
        F.col("_p.p").alias("product_id"), F.col("_p.c").alias("companion_id"), "shared_orders"
    )
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    shared = shared.repartition(tasks, "product_id")
    top = shared.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= companions)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return top.join(orders, "product_id").select(
        "product_id", "position", "companion_id", "shared_orders",
        (F.col("shared_orders") / F.col("_orders")).alias("share"),
    )


def products_bought_together_job(spark: SparkSession, source: str, companions: int = 10) -> DataFrame:
    return products_bought_together(ShopData(spark, source).order_details, companions)


def customer_retention_job(spark: SparkSession, source: str) -> DataFrame:
    """Per registration month, how many users ordered in it and in later months, and for how much."""
    data = ShopData(spark, source)

    def month(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    users = data.users.where(F.col("registration_date").isNotNull()).select(
        "user_id", F.trunc("registration_date", "month").alias("cohort_month"), month("registration_date").alias("_joined")
    )
    # A user's orders of a month become one row before they meet the users.
    active = data.orders.where(F.col("user_id").isNotNull()).groupBy("user_id", month("order_date").alias("_month")).agg(
        F.sum("total_amount").alias("_spent")
    )
    since = (F.col("_month") - F.col("_joined")).alias("months_since")
    found = active.join(users, "user_id").where(F.col("_month") >= F.col("_joined")).groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_spent").cast("decimal(20,2)").alias("revenue")
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return found.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"), "revenue",
    )


DAILY_ORDER_SUMMARY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, status, count(*)::BIGINT AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS order_value
FROM rep_orders GROUP BY ALL
"""

LOYALTY_BALANCES_SQL = """
SELECT l.user_id, sum(points)::BIGINT AS balance,
       coalesce(sum(points) FILTER (WHERE points > 0), 0)::BIGINT AS earned,
       coalesce(sum(-points) FILTER (WHERE points < 0), 0)::BIGINT AS redeemed,
       count(*)::BIGINT AS records, any_value(u.loyalty_status) AS loyalty_status
FROM rep_loyaltypoints l LEFT JOIN rep_users u ON l.user_id = u.user_id GROUP BY l.user_id
"""

USER_ORDER_STATUS_BREAKDOWN_SQL = """
SELECT o.user_id, o.status, count(*)::BIGINT AS order_count, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM rep_orders o JOIN rep_users u ON o.user_id = u.user_id GROUP BY ALL
"""

TOP_SELLING_PRODUCTS_SQL = """
WITH t AS (SELECT product_id, sum(quantity)::BIGINT AS units, count(*)::BIGINT AS line_count
           FROM rep_orderdetails WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, product_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.name AS product_name, units, line_count
FROM r LEFT JOIN rep_products p ON r.product_id = p.product_id WHERE rank <= 100
"""

TOP_REVIEWERS_SQL = """
WITH t AS (SELECT user_id, count(*)::BIGINT AS review_count, sum(rating) AS s FROM rep_reviews GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY review_count DESC, user_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, r.user_id, review_count,
       ((200 * s + review_count) // (2 * review_count)) / 100.0 AS average_rating,
       EXISTS (SELECT 1 FROM rep_users u WHERE u.user_id = r.user_id) AS known_user
FROM r WHERE rank <= 50
"""

REPEATED_REVIEWS_SQL = """
SELECT user_id, product_id, rating, review_text, count(*)::BIGINT AS copies, list_sort(list(review_id)) AS review_ids
FROM rep_reviews GROUP BY user_id, product_id, rating, review_text HAVING count(*) >= 2
"""


def order_status_transitions_job(spark: SparkSession, source: str) -> DataFrame:
    """How logged order updates move orders between statuses: one row per (from, to) pair that occurs.

    Reads every orders UPDATE in the change log, processed or not, and counts
    those whose status differs between the old and the new image (statuses as
    logged). ``orders`` counts distinct orders making that move.
    """
    log = ShopData(spark, source).audit_log.where(
        (F.col("table_name") == "orders") & (F.col("operation") == "UPDATE")
    ).select(
        "change_id", J.parse(F.col("old_data")).alias("_o"), J.parse(F.col("new_data")).alias("_n"),
    )
    moves = log.select(
        "change_id",
        F.try_variant_get(J.field(F.col("_o"), "order_id"), "$", "bigint").alias("order_id"),
        F.try_variant_get(J.field(F.col("_o"), "status"), "$", "string").alias("from_status"),
        F.try_variant_get(J.field(F.col("_n"), "status"), "$", "string").alias("to_status"),
    ).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("order_id").alias("orders")
    )


ORDER_STATUS_TRANSITIONS_SQL = """
WITH u AS (SELECT change_id,
             CASE WHEN json_valid(old_data) THEN TRY_CAST(json_extract(old_data, '$.order_id') AS BIGINT) END AS order_id,
             CASE WHEN json_valid(old_data) THEN json_extract_string(old_data, '$.status') END AS from_status,
             CASE WHEN json_valid(new_data) THEN json_extract_string(new_data, '$.status') END AS to_status
           FROM audit_log WHERE table_name = 'orders' AND operation = 'UPDATE')
SELECT from_status, to_status, count(*)::BIGINT AS changes, count(DISTINCT order_id)::BIGINT AS orders
FROM u WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM rep_orderdetails WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS position FROM s)
SELECT product_id, position::INTEGER AS position, companion_id, shared_orders, shared_orders / n AS share
FROM r JOIN (SELECT product_id, count(*) AS n FROM b GROUP BY product_id) USING (product_id) WHERE position <= 10
"""

CUSTOMER_RETENTION_SQL = """
WITH u AS (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM rep_users
           WHERE registration_date IS NOT NULL),
o AS (SELECT cohort_month, datediff('month', cohort_month, order_date)::INTEGER AS months_since, user_id, total_amount
      FROM rep_orders JOIN u USING (user_id))
SELECT cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_size AS retention, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1) USING (cohort_month)
WHERE months_since >= 0 GROUP BY cohort_month, months_since, cohort_size
"""
