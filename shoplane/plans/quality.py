"""Data quality reports and row rules over the replica tables and the change log.

Every check is a column predicate or a keyed join evaluated over the whole
table in one pass; reports list the failing rows (or every row with a flag),
and the ``validate_*`` functions split rows into accepted and rejected with
the names of the rules they fail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import json as J
from shoplane.functions.columns import clean_phone, email_is_valid
from shoplane.functions.images import field_values, key_of
from shoplane.operators.rules import Rule, failed_rules, fail_fast
from shoplane.plans.events import distinct_messages, with_parsed
from shoplane.schemas import (
    BY_REPLICA, FOREIGN_KEYS, REVIEW_TOPIC, SHOP_TABLES, SOURCE_STATUSES, SOURCE_TIERS, STRICT_LENGTHS,
)
from shoplane.sources.tables import ShopData

AS_OF = "2026-07-01T00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ single-table checks


def _failing_values(df: DataFrame, key: str, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``row_key``, ``column_name`` and ``value`` for each of ``checks`` (a condition and the value to
    report, by column) that a row fails; one pass over ``df``."""
    failed = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("column_name"), value.alias("value"))) for name, (bad, value) in checks.items()
    ]))
    return df.select(F.col(key).alias("row_key"), F.explode(failed).alias("_f")).select("row_key", "_f.*")


def check_lengths_job(spark: SparkSession, source: str) -> DataFrame:
    """Every text value longer than its strict limit (code points, nothing trimmed)."""
    data = ShopData(spark, source)
    frames = []
    for table, limits in STRICT_LENGTHS.items():
        lengths = {c: F.char_length(F.col(c)).cast("int") for c in limits}
        checks = {
            c: (lengths[c] > limit, F.struct(lengths[c].alias("length"), F.lit(limit).alias("max_length")))
            for c, limit in limits.items()
        }
        found = _failing_values(data(table), BY_REPLICA[table].key, checks)
        frames.append(found.select(F.lit(table).alias("table_name"), "row_key", "column_name", "value.*"))
    return _union(frames)


def check_email_job(spark: SparkSession, source: str) -> DataFrame:
    users = ShopData(spark, source).users
    return users.select("user_id", "email", F.coalesce(email_is_valid(F.col("email")), F.lit(False)).alias("valid"))


def check_order_status_job(spark: SparkSession, source: str) -> DataFrame:
    log = ShopData(spark, source).audit_log.where((F.col("table_name") == "orders") & F.col("new_data").isNotNull())
    log = log.withColumn("_v", J.parse(F.col("new_data")))
    v = F.col("_v")
    status = F.try_variant_get(J.field(v, "status"), "$", "string")
    order_id = F.try_variant_get(J.field(v, "order_id"), "$", "bigint")
    return log.select(
        "change_id", order_id.alias("order_id"), status.alias("status"),
        F.coalesce(status.isin(*SOURCE_STATUSES), F.lit(False)).alias("valid"),
    )


def check_ranges_job(spark: SparkSession, source: str) -> DataFrame:
    """Numeric values outside their ranges, in the replica tables and in review events."""
    data = ShopData(spark, source)
    specs = [
        ("rep_products", {"price": (0, None), "stock_quantity": (0, None)}),
        ("rep_orders", {"total_amount": (0, None)}),
        ("rep_orderdetails", {"quantity": (1, None), "price_per_unit": (0, None), "total_price": (0, None)}),
        ("rep_reviews", {"rating": (1, 5)}),
    ]
    columns = ["source", "partition", "row_key", "column_name", "value"]
    frames = []
    for table, rules in specs:
        checks = {}
        for column, (lo, hi) in rules.items():
            c = F.col(column)
            checks[column] = (c < lo if hi is None else ~c.between(lo, hi), c.cast("decimal(12,2)"))
        found = _failing_values(data(table), BY_REPLICA[table].key, checks)
        frames.append(found.withColumns({"source": F.lit(table), "partition": F.lit(None).cast("int")}).select(columns))
    msgs = with_parsed(distinct_messages(data.topic_messages.where(F.col("topic") == REVIEW_TOPIC))).where("_obj")
    # Ratings of any size are reported; a value beyond ten digits is shown as null.
    rating = J.as_integer(J.field(F.col("_v"), "rating"))
    frames.append(
        msgs.select("partition", "offset", rating.alias("rating")).where(~F.col("rating").between(1, 5)).select(
            F.lit(REVIEW_TOPIC).alias("source"), "partition", F.col("offset").alias("row_key"),
            F.lit("rating").alias("column_name"), F.col("rating").try_cast("decimal(12,2)").alias("value"),
        )
    )
    return _union(frames)


def check_delivery_date_job(spark: SparkSession, source: str) -> DataFrame:
    orders = ShopData(spark, source).orders
    ok = F.col("delivery_date").isNull() | (F.col("delivery_date") >= F.col("order_date"))
    return orders.select("order_id", F.coalesce(ok, F.lit(False)).alias("valid"))


def check_order_not_future_job(spark: SparkSession, source: str, as_of: str = AS_OF) -> DataFrame:
    orders = ShopData(spark, source).orders
    return orders.where(F.col("order_date") > F.lit(as_of).cast("timestamp_ntz")).select("order_id", "order_date")


def clean_phones_job(spark: SparkSession, source: str) -> DataFrame:
    users = ShopData(spark, source).users.where(F.col("phone").isNotNull())
    return users.select("user_id", "phone", clean_phone(F.col("phone")).alias("clean_phone"))


def line_totals_check_job(spark: SparkSession, source: str) -> DataFrame:
    """Each line's total recomputed exactly as quantity times unit price."""
    lines = ShopData(spark, source).order_details
    exact = F.col("quantity").cast("decimal(38,0)") * F.col("price_per_unit")
    expected = F.when(F.abs(exact) <= 99_999_999.99, exact.cast("decimal(10,2)"))
    return lines.select(
        "order_detail_id", "total_price", expected.alias("expected_total"),
    ).withColumn("matches", F.coalesce(F.col("expected_total") == F.col("total_price"), F.lit(False)))


def recompute_order_totals_job(spark: SparkSession, source: str) -> DataFrame:
    """Every order's total from its lines, next to the stored total."""
    data = ShopData(spark, source)
    per_order = data.order_details.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_price").cast("decimal(20,2)").alias("lines_total")
    )
    return data.orders.select("order_id", F.col("total_amount").alias("stored_total")).join(
        per_order, "order_id", "left"
    ).select(
        "order_id", "stored_total", "lines_total",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("lines_total") == F.col("stored_total"), F.lit(False)).alias("matches"),
    )


# ------------------------------------------------------------------ cross-table checks


def check_foreign_keys_job(spark: SparkSession, source: str) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row."""
    data = ShopData(spark, source)
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        child_key = BY_REPLICA[child].key
        parent_key = BY_REPLICA[parent].key
        parents = data(parent).select(F.col(parent_key).alias(column))
        orphans = data(child).where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"), F.col(child_key).alias("row_key"),
                F.lit(column).alias("fk_column"), F.col(column).alias("missing_value"),
            )
        )
    return _union(frames)


def audit_order_timeline_job(spark: SparkSession, source: str) -> DataFrame:
    """Orders placed before their user registered, or delivered over 30 days after the order."""
    data = ShopData(spark, source)
    joined = data.orders.join(data.users.select("user_id", "registration_date"), "user_id")
    rules = {
        "before_registration": F.col("order_date") < F.col("registration_date"),
        "late_delivery": F.col("delivery_date") > F.col("order_date") + F.expr("INTERVAL 30 DAYS"),
    }
    broken = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules.items()]))
    return joined.select("order_id", F.explode(broken).alias("rule"), "user_id")


# ------------------------------------------------------------------ change images


def strict_rules(
    table: str, as_of: str = AS_OF, any_case: bool = False, c: Callable[[str], Column] = F.col
) -> list[Rule]:
    """The strict row rules of each entity, over columns decoded from a source image.

    With ``any_case``, status and tier may be in any letter case, and categories have rules too.
    ``c`` gives the column of a field.
    """

    def unknown(column: str, values: tuple[str, ...]) -> Column:
        return ~F.lower(c(column)).isin(*map(str.lower, values)) if any_case else ~c(column).isin(*values)

    def req(*cols: str) -> list[Rule]:
        return [Rule("required", c(x).isNull()) for x in cols]

    if table == "users":
        return req("first_name", "last_name", "email", "phone", "registration_date", "loyalty_status") + [
            Rule("length", F.char_length(c("first_name")) > 50),
            Rule("length", F.char_length(c("last_name")) > 50),
            Rule("length", F.char_length(c("email")) > 255),
            Rule("length", F.char_length(c("phone")) > 20),
            Rule("email", ~email_is_valid(c("email"))),
            Rule("tier", unknown("loyalty_status", SOURCE_TIERS)),
        ]
    if table == "products":
        return req("name", "price", "stock_quantity") + [
            Rule("length", F.char_length(c("name")) > 100),
            Rule("range", c("price") < 0),
            Rule("range", c("stock_quantity") < 0),
        ]
    if table == "orders":
        return req("user_id", "order_date", "total_amount", "status") + [
            Rule("range", c("total_amount") < 0),
            Rule("status", unknown("status", SOURCE_STATUSES)),
            Rule("delivery_date", c("delivery_date") < c("order_date")),
            Rule("future_order", c("order_date") > F.lit(as_of).cast("timestamp_ntz")),
        ]
    if table == "orderdetails":
        return req("product_id", "quantity", "price_per_unit", "total_price") + [
            Rule("range", c("quantity") <= 0),
            Rule("range", c("price_per_unit") < 0),
            Rule("range", c("total_price") < 0),
        ]
    if table == "reviews":
        return req("user_id", "product_id", "rating") + [Rule("range", ~c("rating").between(1, 5))]
    if table == "loyaltypoints":
        return req("user_id", "points", "reason") + [Rule("length", F.char_length(c("reason")) > 255)]
    if table == "productcategories" and any_case:
        return req("name") + [Rule("length", F.char_length(c("name")) > 100)]
    return []


def validate_change_images(log_df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every logged INSERT image checked against its entity's strict rules, in one pass over the log.

    Tables without a specification have no rules to fail.
    """
    table = F.col("table_name")
    rows = log_df.where(F.col("operation") == "INSERT").select(
        "change_id", "table_name", J.parse(F.col("new_data")).alias("_v")
    )
    fields, failed = [], F.array().cast("array<string>")
    for name, spec in SHOP_TABLES.items():
        own = table == name
        fields += [F.when(own, col).alias(f"{name}_{field}") for field, col in field_values(F.col("_v"), spec).items()]
        rules = strict_rules(name, as_of, c=lambda field, name=name: F.col(f"{name}_{field}"))
        failed = F.when(own, failed_rules(rules)).otherwise(failed)
    decoded = rows.select("change_id", "table_name", key_of(table, F.col("_v")).alias("row_key"), *fields)
    return decoded.select("change_id", "table_name", "row_key", failed.alias("failed_rules")).select(
        "change_id", "table_name", "row_key", (F.size("failed_rules") == 0).alias("accepted"), "failed_rules"
    )


def validate_change_images_job(spark: SparkSession, source: str, *, strict_fail_fast: bool = False) -> DataFrame:
    """Split captured insert images into accepted and rejected outputs (or stop at the first reject)."""
    from shoplane.session import run_dir

    checked = validate_change_images(ShopData(spark, source).audit_log)
    if strict_fail_fast:
        fail_fast(checked)
    # One pass writes both outputs: accepted=true and accepted=false folders.
    out = f"{run_dir(spark, 'validate_change_images')}/images"
    checked.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def check_unique_keys_job(spark: SparkSession, source: str) -> DataFrame:
    """Inserts repeating a key an earlier insert of the same table already logged."""
    log = ShopData(spark, source).audit_log.where(F.col("operation") == "INSERT")
    keyed = log.select("change_id", "table_name", key_of(F.col("table_name"), J.parse(F.col("new_data"))).alias("row_key"))
    keyed = keyed.where(F.col("row_key").isNotNull())
    from shoplane.operators.keys import min_per_key

    kept = min_per_key(keyed, ["table_name", "row_key"], "change_id", "kept_change_id")
    return keyed.join(kept, ["table_name", "row_key"]).where(F.col("change_id") != F.col("kept_change_id")).select(
        "change_id", "table_name", "row_key", "kept_change_id"
    )


def conform_user_images_job(spark: SparkSession, source: str) -> DataFrame:
    """Pending captured user rows in replica form: lower-case tier, whole-second times."""
    from shoplane.functions.columns import round_to_second
    from shoplane.plans.replication import pending

    log = pending(ShopData(spark, source).audit_log).where(
        (F.col("table_name") == "users") & (F.col("operation") == "INSERT")
    )
    spec = SHOP_TABLES["users"]
    log = log.withColumn("_v", J.parse(F.col("new_data")))
    f = field_values(F.col("_v"), spec)
    return log.select(
        "change_id", f["user_id"].alias("user_id"), f["first_name"].alias("first_name"),
        f["last_name"].alias("last_name"), f["email"].alias("email"), f["phone"].alias("phone"),
        round_to_second(f["registration_date"]).alias("registration_date"),
        F.lower(f["loyalty_status"]).alias("loyalty_status"),
    )


def email_case_collisions_job(spark: SparkSession, source: str) -> DataFrame:
    """Stored and pending user emails that differ only in letter case."""
    from shoplane.plans.replication import pending

    data = ShopData(spark, source)
    v = F.col("_v")
    pending_users = pending(data.audit_log).where(
        (F.col("table_name") == "users") & (F.col("operation") == "INSERT")
    ).withColumn("_v", J.parse(F.col("new_data"))).select(
        F.try_variant_get(J.field(v, "email"), "$", "string").alias("email"),
        F.try_variant_get(J.field(v, "user_id"), "$", "bigint").alias("user_id"),
    )
    emails = data.users.select("email", "user_id").unionByName(pending_users).where(F.col("email").isNotNull())
    groups = emails.groupBy(F.lower("email").alias("email_lower")).agg(
        F.array_sort(F.collect_set("email")).alias("variants"),
        F.array_sort(F.array_compact(F.collect_set("user_id"))).alias("user_ids"),
    )
    return groups.where(F.size("user_ids") >= 2)


def infer_payload_schema_job(spark: SparkSession, source: str) -> DataFrame:
    """Field names and types of the captured insert payloads, per logged table."""
    return inferred_fields(ShopData(spark, source).audit_log.where(F.col("operation") == "INSERT"))


def inferred_fields(inserts: DataFrame) -> DataFrame:
    """``table_name, field, inferred_type, nullable`` over the objects in ``new_data``."""
    spark = inserts.sparkSession
    log = inserts.select("table_name", J.parse(F.col("new_data")).alias("v"))
    payloads = log.groupBy("table_name").agg(F.count(F.when(J.is_object(F.col("v")), 1)).alias("_payloads"))
    fields = spark.sql(
        "SELECT l.table_name, e.key AS field, schema_of_variant(e.value) AS kind "
        "FROM {log} l, LATERAL variant_explode(l.v) e WHERE schema_of_variant(l.v) LIKE 'OBJECT%'",
        log=log,
    )
    k = F.col("kind")
    is_int = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_frac = k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    per_field = fields.groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("_present"),
        F.count(F.when(k != "VOID", 1)).alias("_non_null"),
        F.count(F.when(is_int, 1)).alias("_int"),
        F.count(F.when(is_frac, 1)).alias("_frac"),
        F.count(F.when(k == "BOOLEAN", 1)).alias("_bool"),
    )
    n = F.col("_non_null")
    inferred = (
        F.when(n == 0, F.lit("string"))
        .when(F.col("_int") == n, F.lit("bigint"))
        .when(F.col("_int") + F.col("_frac") == n, F.lit("double"))
        .when(F.col("_bool") == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return per_field.join(payloads, "table_name").select(
        "table_name", "field", inferred.alias("inferred_type"), (n < F.col("_payloads")).alias("nullable")
    )


def inferred_inserts(spark: SparkSession, source: str, table_name: str = "orders") -> DataFrame:
    """The pending inserts of one logged table, with the columns and types that their own payloads show.

    A record is left out where its payload isn't one JSON object and nothing
    else. A value of another kind than its column's appears as JSON text, which
    only text columns have. A payload field called ``change_id`` becomes
    ``payload_change_id``. Only the field names and types reach the driver.
    """
    from shoplane.plans.replication import pending

    log = pending(ShopData(spark, source).audit_log).where(
        (F.col("table_name") == table_name) & (F.col("operation") == "INSERT")
    )
    fields = inferred_fields(log).select("field", "inferred_type").orderBy("field").collect()
    parsed = log.select("change_id", J.parse(F.col("new_data")).alias("_v")).where(J.is_object(F.col("_v")))
    # Fields are looked up in a map: a path can't hold every name.
    parsed = parsed.select("change_id", F.try_variant_get("_v", "$", "map<string,variant>").alias("_fields"))
    columns = []
    for name, kind in fields:
        value = F.try_element_at("_fields", F.lit(name))
        typed = J.as_json_text(value) if kind == "string" else F.try_variant_get(value, "$", kind)
        columns.append(typed.alias("payload_change_id" if name == "change_id" else name))
    return parsed.select("change_id", *columns)


def read_inferred_inserts_job(spark: SparkSession, source: str) -> DataFrame:
    """Pending orders as their payloads describe them."""
    return inferred_inserts(spark, source)


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

CHECK_LENGTHS_SQL = """
SELECT 'rep_users' AS table_name, user_id AS row_key, 'first_name' AS column_name, length(first_name)::INT AS length, 50 AS max_length FROM rep_users WHERE length(first_name) > 50
UNION ALL SELECT 'rep_users', user_id, 'last_name', length(last_name)::INT, 50 FROM rep_users WHERE length(last_name) > 50
UNION ALL SELECT 'rep_users', user_id, 'email', length(email)::INT, 255 FROM rep_users WHERE length(email) > 255
UNION ALL SELECT 'rep_users', user_id, 'phone', length(phone)::INT, 20 FROM rep_users WHERE length(phone) > 20
UNION ALL SELECT 'rep_categories', category_id, 'name', length(name)::INT, 100 FROM rep_categories WHERE length(name) > 100
UNION ALL SELECT 'rep_products', product_id, 'name', length(name)::INT, 100 FROM rep_products WHERE length(name) > 100
UNION ALL SELECT 'rep_loyaltypoints', loyalty_id, 'reason', length(reason)::INT, 255 FROM rep_loyaltypoints WHERE length(reason) > 255
"""

CHECK_EMAIL_SQL = r"""
WITH p AS (SELECT user_id, email, split_part(email, '@', 1) AS local, split_part(email, '@', 2) AS domain,
                  length(email) - length(replace(email, '@', '')) AS ats FROM rep_users)
SELECT user_id, email, coalesce(
    ats = 1 AND length(local) BETWEEN 1 AND 64
    AND regexp_full_match(local, '[\p{L}\p{Nd}._%+\-]+')
    AND NOT starts_with(local, '.') AND NOT ends_with(local, '.') AND position('..' IN local) = 0
    AND regexp_full_match(domain, '(([\p{L}\p{Nd}]|[\p{L}\p{Nd}][\p{L}\p{Nd}\-]{0,61}[\p{L}\p{Nd}])\.)+\p{L}{2,63}'),
  false) AS valid
FROM p
"""

CHECK_ORDER_STATUS_SQL = """
SELECT change_id,
       CASE WHEN json_valid(new_data) THEN TRY_CAST(json_extract(new_data, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_valid(new_data) THEN json_extract_string(new_data, '$.status') END AS status,
       coalesce(CASE WHEN json_valid(new_data) THEN json_extract_string(new_data, '$.status') END
                IN ('Pending','Completed','Canceled','Processing','Shipped','Delivered','Returned','Failed'), false) AS valid
FROM audit_log WHERE table_name = 'orders' AND new_data IS NOT NULL
"""

CHECK_RANGES_SQL = r"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value FROM topic_messages
           WHERE topic = 'shop.review.created'),
r AS (SELECT "partition", "offset",
        CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN
          CASE WHEN json_type(value, '$.rating') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.rating') AS BIGINT)
               WHEN json_type(value, '$.rating') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.rating'), '[+-]?[0-9]+')
               THEN TRY_CAST(json_extract_string(value, '$.rating') AS BIGINT) END END AS rating
      FROM m)
SELECT 'rep_products' AS source, NULL::INT AS "partition", product_id AS row_key, 'price' AS column_name, price::DECIMAL(12,2) AS value FROM rep_products WHERE price < 0
UNION ALL SELECT 'rep_products', NULL, product_id, 'stock_quantity', stock_quantity::DECIMAL(12,2) FROM rep_products WHERE stock_quantity < 0
UNION ALL SELECT 'rep_orders', NULL, order_id, 'total_amount', total_amount::DECIMAL(12,2) FROM rep_orders WHERE total_amount < 0
UNION ALL SELECT 'rep_orderdetails', NULL, order_detail_id, 'quantity', quantity::DECIMAL(12,2) FROM rep_orderdetails WHERE quantity <= 0
UNION ALL SELECT 'rep_orderdetails', NULL, order_detail_id, 'price_per_unit', price_per_unit::DECIMAL(12,2) FROM rep_orderdetails WHERE price_per_unit < 0
UNION ALL SELECT 'rep_orderdetails', NULL, order_detail_id, 'total_price', total_price::DECIMAL(12,2) FROM rep_orderdetails WHERE total_price < 0
UNION ALL SELECT 'rep_reviews', NULL, review_id, 'rating', rating::DECIMAL(12,2) FROM rep_reviews WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'shop.review.created', "partition", "offset", 'rating', TRY_CAST(rating AS DECIMAL(12,2)) FROM r
          WHERE rating NOT BETWEEN 1 AND 5
"""

CHECK_DELIVERY_DATE_SQL = """
SELECT order_id, coalesce(delivery_date IS NULL OR delivery_date >= order_date, false) AS valid FROM rep_orders
"""

CHECK_ORDER_NOT_FUTURE_SQL = """
SELECT order_id, order_date FROM rep_orders WHERE order_date > TIMESTAMP '2026-07-01 00:00:00'
"""

CLEAN_PHONES_SQL = r"""
SELECT user_id, phone, left(regexp_replace(phone, '[^\p{Nd}+]', '', 'g'), 20) AS clean_phone
FROM rep_users WHERE phone IS NOT NULL
"""

LINE_TOTALS_CHECK_SQL = """
WITH e AS (SELECT order_detail_id, total_price, CAST(quantity AS DECIMAL(18,0)) * price_per_unit AS x FROM rep_orderdetails)
SELECT order_detail_id, total_price,
       CASE WHEN abs(x) <= 99999999.99 THEN CAST(x AS DECIMAL(10,2)) END AS expected_total,
       coalesce(CASE WHEN abs(x) <= 99999999.99 THEN CAST(x AS DECIMAL(10,2)) END = total_price, false) AS matches
FROM e
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, sum(total_price) AS s FROM rep_orderdetails WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(l.s AS DECIMAL(20,2)) AS lines_total,
       coalesce(l.n, 0)::BIGINT AS line_count, coalesce(l.s = o.total_amount, false) AS matches
FROM rep_orders o LEFT JOIN l ON o.order_id = l.order_id
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'rep_orders' AS child_table, order_id AS row_key, 'user_id' AS fk_column, user_id AS missing_value FROM rep_orders c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_users p WHERE p.user_id = c.user_id)
UNION ALL SELECT 'rep_orderdetails', order_detail_id, 'order_id', order_id FROM rep_orderdetails c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'rep_orderdetails', order_detail_id, 'product_id', product_id FROM rep_orderdetails c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'rep_reviews', review_id, 'user_id', user_id FROM rep_reviews c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_users p WHERE p.user_id = c.user_id)
UNION ALL SELECT 'rep_reviews', review_id, 'product_id', product_id FROM rep_reviews c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'rep_loyaltypoints', loyalty_id, 'user_id', user_id FROM rep_loyaltypoints c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_users p WHERE p.user_id = c.user_id)
UNION ALL SELECT 'rep_products', product_id, 'category_id', category_id FROM rep_products c
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_categories p WHERE p.category_id = c.category_id)
UNION ALL SELECT 'rep_categories', category_id, 'parent_category_id', parent_category_id FROM rep_categories c
  WHERE parent_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rep_categories p WHERE p.category_id = c.parent_category_id)
"""

AUDIT_ORDER_TIMELINE_SQL = """
SELECT o.order_id, 'before_registration' AS rule, o.user_id FROM rep_orders o JOIN rep_users u ON o.user_id = u.user_id
  WHERE o.order_date < u.registration_date
UNION ALL
SELECT o.order_id, 'late_delivery', o.user_id FROM rep_orders o JOIN rep_users u ON o.user_id = u.user_id
  WHERE o.delivery_date > o.order_date + INTERVAL 30 DAY
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (SELECT change_id, table_name, CASE table_name
    WHEN 'users' THEN TRY_CAST(json_extract(new_data, '$.user_id') AS BIGINT)
    WHEN 'productcategories' THEN TRY_CAST(json_extract(new_data, '$.category_id') AS BIGINT)
    WHEN 'products' THEN TRY_CAST(json_extract(new_data, '$.product_id') AS BIGINT)
    WHEN 'orders' THEN TRY_CAST(json_extract(new_data, '$.order_id') AS BIGINT)
    WHEN 'orderdetails' THEN TRY_CAST(json_extract(new_data, '$.order_detail_id') AS BIGINT)
    WHEN 'reviews' THEN TRY_CAST(json_extract(new_data, '$.review_id') AS BIGINT)
    WHEN 'loyaltypoints' THEN TRY_CAST(json_extract(new_data, '$.loyalty_id') AS BIGINT) END AS row_key
  FROM audit_log WHERE operation = 'INSERT' AND json_valid(new_data)),
m AS (SELECT *, min(change_id) OVER (PARTITION BY table_name, row_key) AS kept_change_id FROM k WHERE row_key IS NOT NULL)
SELECT change_id, table_name, row_key, kept_change_id FROM m WHERE change_id <> kept_change_id
"""

CONFORM_USER_IMAGES_SQL = """
WITH u AS (SELECT change_id, new_data AS j FROM audit_log
           WHERE table_name = 'users' AND operation = 'INSERT' AND is_processed = false),
t AS (SELECT change_id, TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
        json_extract_string(j, '$.first_name') AS first_name, json_extract_string(j, '$.last_name') AS last_name,
        json_extract_string(j, '$.email') AS email, json_extract_string(j, '$.phone') AS phone,
        TRY_CAST(json_extract_string(j, '$.registration_date') AS TIMESTAMP) AS ts,
        lower(json_extract_string(j, '$.loyalty_status')) AS loyalty_status FROM u)
SELECT change_id, user_id, first_name, last_name, email, phone,
       date_trunc('second', ts + INTERVAL 500 MILLISECOND) AS registration_date, loyalty_status FROM t
"""

EMAIL_CASE_COLLISIONS_SQL = """
WITH e AS (
  SELECT email, user_id FROM rep_users
  UNION ALL
  SELECT json_extract_string(new_data, '$.email'), TRY_CAST(json_extract(new_data, '$.user_id') AS BIGINT)
  FROM audit_log WHERE table_name = 'users' AND operation = 'INSERT' AND is_processed = false)
SELECT lower(email) AS email_lower, list_sort(list(DISTINCT email)) AS variants,
       list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)) AS user_ids
FROM e WHERE email IS NOT NULL GROUP BY lower(email)
HAVING count(DISTINCT user_id) >= 2
"""


def _email_sql(e: str) -> str:
    """DuckDB predicate: email expression ``e`` is well formed (same grammar as ``EMAIL_PATTERN``)."""
    local = f"split_part({e}, '@', 1)"
    domain = f"split_part({e}, '@', 2)"
    return (
        f"(length({e}) - length(replace({e}, '@', '')) = 1 AND length({local}) BETWEEN 1 AND 64 "
        rf"AND regexp_full_match({local}, '[\p{{L}}\p{{Nd}}._%+\-]+') "
        f"AND NOT starts_with({local}, '.') AND NOT ends_with({local}, '.') AND position('..' IN {local}) = 0 "
        rf"AND regexp_full_match({domain}, '(([\p{{L}}\p{{Nd}}]|[\p{{L}}\p{{Nd}}][\p{{L}}\p{{Nd}}\-]{{0,61}}[\p{{L}}\p{{Nd}}])\.)+\p{{L}}{{2,63}}'))"
    )


def _strict_sql_rules(table: str) -> list[tuple[str, str]]:
    """(rule name, failure condition) in DuckDB SQL over decoded columns, per entity."""
    def req(*cols):
        return [("required", f"{c} IS NULL") for c in cols]

    if table == "users":
        return req("first_name", "last_name", "email", "phone", "registration_date", "loyalty_status") + [
            ("length", "length(first_name) > 50"), ("length", "length(last_name) > 50"),
            ("length", "length(email) > 255"), ("length", "length(phone) > 20"),
            ("email", f"NOT {_email_sql('email')}"),
            ("tier", "loyalty_status NOT IN ('Gold', 'Silver', 'Bronze')"),
        ]
    if table == "products":
        return req("name", "price", "stock_quantity") + [
            ("length", "length(name) > 100"), ("range", "price < 0"), ("range", "stock_quantity < 0")]
    if table == "orders":
        return req("user_id", "order_date", "total_amount", "status") + [
            ("range", "total_amount < 0"),
            ("status", "status NOT IN ('Pending','Completed','Canceled','Processing','Shipped','Delivered','Returned','Failed')"),
            ("delivery_date", "delivery_date < order_date"),
            ("future_order", "order_date > TIMESTAMP '2026-07-01 00:00:00'"),
        ]
    if table == "orderdetails":
        return req("product_id", "quantity", "price_per_unit", "total_price") + [
            ("range", "quantity <= 0"), ("range", "price_per_unit < 0"), ("range", "total_price < 0")]
    if table == "reviews":
        return req("user_id", "product_id", "rating") + [("range", "rating NOT BETWEEN 1 AND 5")]
    if table == "loyaltypoints":
        return req("user_id", "points", "reason") + [("length", "length(reason) > 255")]
    return []


def _validate_images_sql() -> str:
    from shoplane.plans.replication import _sql_field

    parts = []
    for name, spec in SHOP_TABLES.items():
        fields = ", ".join(f"{_sql_field(spec, f)} AS {f}" for f in spec.columns)
        flags = ", ".join(f"CASE WHEN {cond} THEN '{rule}' END" for rule, cond in _strict_sql_rules(name)) or "NULL"
        parts.append(
            f"SELECT change_id, table_name, {spec.key} AS row_key, "
            f"list_sort(list_distinct(list_filter([{flags}], lambda x: x IS NOT NULL))) AS failed_rules "
            f"FROM (SELECT change_id, table_name, {fields} FROM (SELECT change_id, table_name, "
            f"CASE WHEN json_valid(new_data) THEN new_data END AS j FROM audit_log "
            f"WHERE operation = 'INSERT' AND table_name = '{name}'))"
        )
    parts.append(
        "SELECT change_id, table_name, NULL::BIGINT, []::VARCHAR[] FROM audit_log WHERE operation = 'INSERT' "
        f"AND coalesce(table_name, '') NOT IN ({', '.join(repr(n) for n in SHOP_TABLES)})"
    )
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT change_id, table_name, row_key, len(failed_rules) = 0 AS accepted, failed_rules FROM ({union})"


VALIDATE_CHANGE_IMAGES_SQL = _validate_images_sql()

INFER_PAYLOAD_SCHEMA_SQL = """
WITH i AS (SELECT table_name, new_data AS j FROM audit_log
           WHERE operation = 'INSERT' AND json_valid(new_data) AND json_type(new_data) = 'OBJECT'),
payloads AS (SELECT table_name, count(*) AS n FROM i GROUP BY table_name),
f AS (SELECT table_name, unnest(json_keys(j)) AS field, j FROM i),
k AS (SELECT table_name, field, json_type(j, '$."' || field || '"') AS kind, json_extract(j, '$."' || field || '"') AS raw FROM f),
agg AS (SELECT table_name, field, count(*) AS present,
          count(*) FILTER (WHERE kind <> 'NULL') AS non_null,
          count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) AS ints,
          count(*) FILTER (WHERE kind = 'DOUBLE') AS fracs,
          count(*) FILTER (WHERE kind = 'BOOLEAN') AS bools
        FROM k GROUP BY table_name, field)
SELECT a.table_name, a.field,
  CASE WHEN non_null = 0 THEN 'string' WHEN ints = non_null THEN 'bigint'
       WHEN ints + fracs = non_null THEN 'double' WHEN bools = non_null THEN 'boolean' ELSE 'string' END AS inferred_type,
  non_null < p.n AS nullable
FROM agg a JOIN payloads p USING (table_name)
"""
