"""What users order before and after loyalty rewards.

Orders aren't paired with rewards. The orders in a window are those before its
end less those before its start, and both come from running totals: inside a day
of one user, and over that user's days. A user with a large share of all orders
is thus dealt over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions.columns import to_cents
from shoplane.sources.tables import ShopData


def program_effect(
    rewards: DataFrame, orders: DataFrame, *, window_days: int = 30,
    history_from: str = "2025-01-01T00:00:00", history_to: str = "2026-07-01T00:00:00",
) -> DataFrame:
    """Orders and spend of the rewarded users in the windows before and after, per reason.

    Reasons are lower-cased and lose outer blanks. Rewards without a whole window
    of history on both sides drop out. An order at the moment of the reward is after it.
    """
    span = F.make_dt_interval(F.lit(window_days))
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (history_from, history_to))
    reason = F.lower(F.btrim(F.col("reason"), F.lit(" ")))
    used = rewards.where((F.col("created_at") >= first + span) & (F.col("created_at") <= last - span)).select(
        "user_id", reason.alias("reason"), F.col("created_at").alias("t")
    )
    records = used.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))

    # Every bound of a window counts the orders before it, for (+1) or against (-1) the two sums.
    bound = [F.struct(t.alias("t"), F.lit(b).alias("before"), F.lit(a).alias("after")) for t, b, a in (
        (F.col("t") - span, -1, 0), (F.col("t"), 1, -1), (F.col("t") + span, 0, 1),
    )]
    none = F.lit(0).cast("decimal(38,0)")
    bounds = used.select("user_id", "reason", F.inline(F.array(*bound))).select(
        "user_id", "reason", "t", "before", "after", F.lit(0).alias("n"), none.alias("cents")
    )
    sold = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "user_id", F.lit(None).cast("string").alias("reason"), F.col("order_date").alias("t"), F.lit(0).alias("before"),
        F.lit(0).alias("after"), F.lit(1).alias("n"), F.coalesce(to_cents(F.col("total_amount")), none).alias("cents"),
    )
    events = bounds.unionByName(sold).withColumn("day", F.to_date("t"))
    so_far = Window.partitionBy("user_id", "day").orderBy("t", "n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("n_here", F.sum("n").over(so_far)).withColumn("cents_here", F.sum("cents").over(so_far))

    sides = ("before", "after")
    inside = [F.sum(F.col(side) * F.col(f"{what}_here")).alias(f"{what}_{side}") for what in ("n", "cents") for side in sides]
    days = placed.groupBy("user_id", "day", "reason", (F.col("n") == 1).alias("_order")).agg(
        *[F.sum(c).alias(c) for c in ("n", "cents", *sides)], *inside
    )
    earlier = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    for what in ("n", "cents"):
        days = days.withColumn(f"{what}_earlier", F.coalesce(F.sum(what).over(earlier), F.lit(0)))
    totals = days.where(~F.col("_order")).groupBy("reason").agg(*[
        F.sum(F.col(f"{what}_{side}") + F.col(side) * F.col(f"{what}_earlier")).alias(f"{what}_{side}")
        for what in ("n", "cents") for side in sides
    ])
    return records.join(totals, records["reason"].eqNullSafe(totals["reason"])).select(
        records["reason"], "records", *[F.col(f"n_{side}").cast("long").alias(f"orders_{side}") for side in sides],
        *[(F.col(f"cents_{side}") / 100).cast("decimal(20,2)").alias(f"spend_{side}") for side in sides],
    )


def loyalty_program_effect_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    return program_effect(data.loyalty, data.orders)


LOYALTY_PROGRAM_EFFECT_SQL = """
WITH r AS (SELECT loyalty_id, user_id, created_at AS t, lower(trim(reason, ' ')) AS reason FROM rep_loyaltypoints
           WHERE created_at >= TIMESTAMP '2025-01-31 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'),
w AS (SELECT r.reason, o.total_amount, o.order_date < r.t AS before FROM r JOIN rep_orders o ON o.user_id = r.user_id
      AND o.order_date >= r.t - INTERVAL 30 DAY AND o.order_date < r.t + INTERVAL 30 DAY),
s AS (SELECT reason, count(*) FILTER (WHERE before) AS b, count(*) FILTER (WHERE NOT before) AS a,
             sum(total_amount) FILTER (WHERE before) AS sb, sum(total_amount) FILTER (WHERE NOT before) AS sa
      FROM w GROUP BY reason),
n AS (SELECT reason, count(*) AS records FROM r GROUP BY reason)
SELECT n.reason, n.records::BIGINT AS records, coalesce(b, 0)::BIGINT AS orders_before, coalesce(a, 0)::BIGINT AS orders_after,
       coalesce(sb, 0)::DECIMAL(20,2) AS spend_before, coalesce(sa, 0)::DECIMAL(20,2) AS spend_after
FROM n LEFT JOIN s ON n.reason IS NOT DISTINCT FROM s.reason
"""
