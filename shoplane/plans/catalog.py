"""Category hierarchy, cascading deletes, change capture and merges of the replica.

The category table is a dimension (tens of rows in a shop, at most thousands);
it is resolved with a recursive query and joined to the facts after they are
aggregated per product, so no fact row waits on the recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import json as J
from shoplane.functions.columns import mean_2dp
from shoplane.functions.images import decoded_columns, replica_form
from shoplane.operators.cascade import Dependency, cascade_delete
from shoplane.operators.diff import snapshot_diff
from shoplane.operators.hierarchy import child_counts, resolve_tree
from shoplane.operators.keys import first_per_key
from shoplane.plans.replication import pending
from shoplane.schemas import BY_REPLICA, SHOP_TABLES
from shoplane.session import run_dir
from shoplane.sources.sinks import publish_snapshot, read_published
from shoplane.sources.tables import ShopData

# ------------------------------------------------------------------ hierarchy


def category_tree(spark: SparkSession, categories: DataFrame) -> DataFrame:
    tree = resolve_tree(spark, categories, "category_id", "parent_category_id")
    return tree.join(child_counts(categories, "category_id", "parent_category_id"), "category_id").select(
        "category_id", F.col("root_id").alias("root_category_id"), F.col("depth").cast("int").alias("depth"),
        "path", "child_count",
    )


def category_tree_job(spark: SparkSession, source: str) -> DataFrame:
    return category_tree(spark, ShopData(spark, source).categories)


def _product_roots(spark: SparkSession, data: ShopData) -> DataFrame:
    """Each product's root category (null when the category is null, unknown or rootless)."""
    tree = category_tree(spark, data.categories).select("category_id", "root_category_id")
    return data.products.select("product_id", "category_id").join(tree, "category_id", "left").select(
        "product_id", "root_category_id"
    )


def category_revenue_rollup_job(spark: SparkSession, source: str) -> DataFrame:
    """Units and revenue per root category; lines are summed per product before meeting the tree."""
    data = ShopData(spark, source)
    per_product = data.order_details.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"), F.sum("total_price").alias("r")
    )
    roots = _product_roots(spark, data)
    rolled = per_product.join(roots, "product_id", "left").groupBy("root_category_id").agg(
        F.sum("n").cast("long").alias("line_count"), F.sum("u").cast("long").alias("units"),
        F.sum("r").cast("decimal(20,2)").alias("revenue"),
    )
    names = data.categories.select(F.col("category_id").alias("root_category_id"), F.col("name").alias("root_name"))
    return rolled.join(names, "root_category_id", "left").select(
        "root_category_id", "root_name", "line_count", "units", "revenue"
    )


def category_rating_rollup_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    per_product = data.reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    roots = _product_roots(spark, data).where(F.col("root_category_id").isNotNull())
    rolled = per_product.join(roots, "product_id").groupBy("root_category_id").agg(
        F.sum("n").alias("review_count"), F.count(F.lit(1)).alias("products"), F.sum("s").alias("_s")
    )
    return rolled.select(
        "root_category_id", F.col("review_count").cast("long").alias("review_count"),
        F.col("products").cast("long").alias("products"),
        mean_2dp(F.col("_s"), F.col("review_count")).alias("average_rating"),
    )


# ------------------------------------------------------------------ cascades

SHOP_DEPENDENCIES = [
    Dependency("rep_orders", "user_id", "rep_users", "cascade"),
    Dependency("rep_reviews", "user_id", "rep_users", "cascade"),
    Dependency("rep_loyaltypoints", "user_id", "rep_users", "cascade"),
    Dependency("rep_orderdetails", "order_id", "rep_orders", "cascade"),
    Dependency("rep_products", "category_id", "rep_categories", "cascade"),
    Dependency("rep_orderdetails", "product_id", "rep_products", "cascade"),
    Dependency("rep_reviews", "product_id", "rep_products", "cascade"),
    Dependency("rep_categories", "parent_category_id", "rep_categories", "set_null"),
]


def _cascade_job(spark: SparkSession, source: str, table: str, ids: list[int], job: str) -> DataFrame:
    data = ShopData(spark, source)
    names = {spec.replica for spec in SHOP_TABLES.values()}
    tables = {name: data(name) for name in names}
    keys = {name: BY_REPLICA[name].key for name in names}
    deleted = spark.createDataFrame([(int(i),) for i in ids], "k long")
    after, affected = cascade_delete(tables, keys, SHOP_DEPENDENCIES, table, deleted)
    out = run_dir(spark, job)
    touched = {r[0] for r in affected.select("table_name").distinct().collect()}
    for name in sorted(touched):
        publish_snapshot(after[name], f"{out}/{name}")
    return affected


def cascade_delete_user_job(spark: SparkSession, source: str, user_ids: tuple[int, ...] = (17,)) -> DataFrame:
    """Erase users and every replica row depending on them; the changed tables are republished."""
    return _cascade_job(spark, source, "rep_users", list(user_ids), "cascade_delete_user").select(
        "table_name", "row_key"
    )


def cascade_delete_category_job(spark: SparkSession, source: str, category_id: int = 12) -> DataFrame:
    return _cascade_job(spark, source, "rep_categories", [category_id], "cascade_delete_category")


# ------------------------------------------------------------------ merges and diffs


def merge_changes(current: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Apply inserts, updates and deletes of ``table`` to ``current``; the latest change per key wins.

    The changes are reduced to the last one per key (a partially aggregated
    ``max`` over ``change_id``, so a key with many changes is reduced inside
    every task), the merge is one anti join plus a union, and replaying the
    same changes gives the same table.
    """
    spec = SHOP_TABLES[table]
    rows = changes.where(F.col("table_name") == table)
    payload = F.when(F.col("operation") == "DELETE", F.col("old_data")).otherwise(F.col("new_data"))
    keyed = rows.withColumn("_key", F.try_variant_get(J.field(J.parse(payload), spec.key), "$", "bigint"))
    keyed = keyed.where(F.col("_key").isNotNull())
    last = first_per_key(keyed.select("_key", "change_id", "operation", "new_data"), ["_key"], ["change_id"], last=True)
    touched = last.select(F.col("_key").alias(spec.key))
    upserts = last.where(F.col("operation").isin("INSERT", "UPDATE")).select(J.parse(F.col("new_data")).alias("_v"))
    upserts = upserts.select(*decoded_columns(F.col("_v"), spec)).select(*replica_form(spec))
    upserts = upserts.where(F.col(spec.key).isNotNull())
    return current.join(touched, spec.key, "left_anti").unionByName(upserts)


def upsert_replica_orders_job(spark: SparkSession, source: str) -> DataFrame:
    """Merge all pending order changes into the orders replica and publish it as one snapshot."""
    data = ShopData(spark, source)
    merged = merge_changes(data.orders, pending(data.audit_log), "orders")
    base = f"{run_dir(spark, 'upsert_replica_orders')}/rep_orders"
    publish_snapshot(merged, base)
    return read_published(spark, base, SHOP_TABLES["orders"].schema)


def snapshot_diff_orders_job(spark: SparkSession, source: str) -> DataFrame:
    data = ShopData(spark, source)
    merged = merge_changes(data.orders, pending(data.audit_log), "orders")
    return snapshot_diff(data.orders, merged, "order_id")


# ------------------------------------------------------------------ capture

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def capture_inserts(tables: dict[str, DataFrame]) -> DataFrame:
    """One INSERT change record per row of each table, carrying the whole row as JSON.

    ``change_id`` is ``key * 8 + table position`` (unique for keys below 2^59),
    computed per row with no shuffle.
    """
    frames = []
    for position, (name, spec) in enumerate(SHOP_TABLES.items()):
        df = tables[spec.replica]
        frames.append(df.select(
            (F.col(spec.key) * 8 + position).alias("change_id"), F.lit(name).alias("table_name"),
            F.col(spec.key).alias("row_key"), F.lit("INSERT").alias("operation"),
            F.to_json(F.struct(*spec.columns), JSON_OPTIONS).alias("new_data"),
            F.lit(False).alias("is_processed"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def capture_table_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """Capture every replica row as a change record and append them to a change-log folder."""
    data = ShopData(spark, source)
    records = capture_inserts({spec.replica: data(spec.replica) for spec in SHOP_TABLES.values()})
    out = f"{run_dir(spark, 'capture_table_changes')}/change_log"
    records.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def capture_snapshot_changes(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Change records between two snapshots of ``table``: INSERT (new image), UPDATE (both), DELETE (old).

    One full outer join on the key carries both rows and compares them
    null-safely, so a no-op update, or several updates between the snapshots,
    leave no record. ``change_id`` is ``key * 8 + table position``, as in ``capture_inserts``.
    """
    spec = SHOP_TABLES[table]
    before = old.select(F.col(spec.key).alias("row_key"), F.struct(*spec.columns).alias("_old"))
    after = new.select(F.col(spec.key).alias("row_key"), F.struct(*spec.columns).alias("_new"))
    changed = before.join(after, "row_key", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    operation = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").otherwise("UPDATE")
    return changed.select(
        (F.col("row_key") * 8 + list(SHOP_TABLES).index(table)).alias("change_id"),
        F.lit(table).alias("table_name"), "row_key", operation.alias("operation"),
        F.to_json("_old", JSON_OPTIONS).alias("old_data"), F.to_json("_new", JSON_OPTIONS).alias("new_data"),
        F.lit(False).alias("is_processed"),
    )


# ------------------------------------------------------------------ the same results in SQL (checked with DuckDB)

_TREE_CTE = """
tree(category_id, root_category_id, depth, path) AS (
  SELECT c.category_id, c.category_id, 1, [c.category_id] FROM rep_categories c
  WHERE c.parent_category_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM rep_categories p WHERE p.category_id = c.parent_category_id)
  UNION ALL
  SELECT c.category_id, t.root_category_id, t.depth + 1, list_append(t.path, c.category_id)
  FROM rep_categories c JOIN tree t ON c.parent_category_id = t.category_id)
"""

CATEGORY_TREE_SQL = f"""
WITH RECURSIVE {_TREE_CTE},
kids AS (SELECT parent_category_id AS category_id, count(*) AS n FROM rep_categories
         WHERE parent_category_id IS NOT NULL GROUP BY 1)
SELECT c.category_id, t.root_category_id, CAST(t.depth AS INTEGER) AS depth, t.path,
       coalesce(k.n, 0)::BIGINT AS child_count
FROM rep_categories c LEFT JOIN tree t USING (category_id) LEFT JOIN kids k USING (category_id)
"""

CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH RECURSIVE {_TREE_CTE},
lines AS (SELECT t.root_category_id, d.quantity, d.total_price FROM rep_orderdetails d
          LEFT JOIN rep_products p ON d.product_id = p.product_id
          LEFT JOIN tree t ON p.category_id = t.category_id)
SELECT l.root_category_id, c.name AS root_name, count(*)::BIGINT AS line_count, sum(quantity)::BIGINT AS units,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM lines l LEFT JOIN rep_categories c ON l.root_category_id = c.category_id
GROUP BY l.root_category_id, c.name
"""

CATEGORY_RATING_ROLLUP_SQL = f"""
WITH RECURSIVE {_TREE_CTE},
r AS (SELECT t.root_category_id, v.product_id, v.rating FROM rep_reviews v
      JOIN rep_products p ON v.product_id = p.product_id JOIN tree t ON p.category_id = t.category_id)
SELECT root_category_id, count(*)::BIGINT AS review_count, count(DISTINCT product_id)::BIGINT AS products,
       ((200 * sum(rating) + count(*)) // (2 * count(*))) / 100.0 AS average_rating
FROM r GROUP BY root_category_id
"""

CASCADE_DELETE_USER_SQL = """
WITH o AS (SELECT order_id FROM rep_orders WHERE user_id IN (17))
SELECT 'rep_users' AS table_name, user_id AS row_key FROM rep_users WHERE user_id IN (17)
UNION ALL SELECT 'rep_orders', order_id FROM o
UNION ALL SELECT 'rep_orderdetails', order_detail_id FROM rep_orderdetails WHERE order_id IN (SELECT order_id FROM o)
UNION ALL SELECT 'rep_reviews', review_id FROM rep_reviews WHERE user_id IN (17)
UNION ALL SELECT 'rep_loyaltypoints', loyalty_id FROM rep_loyaltypoints WHERE user_id IN (17)
"""

CASCADE_DELETE_CATEGORY_SQL = """
WITH p AS (SELECT product_id FROM rep_products WHERE category_id = 12)
SELECT 'rep_categories' AS table_name, category_id AS row_key, 'deleted' AS action FROM rep_categories WHERE category_id = 12
UNION ALL SELECT 'rep_categories', category_id, 'parent_set_null' FROM rep_categories
  WHERE parent_category_id = 12 AND category_id <> 12
UNION ALL SELECT 'rep_products', product_id, 'deleted' FROM p
UNION ALL SELECT 'rep_orderdetails', order_detail_id, 'deleted' FROM rep_orderdetails WHERE product_id IN (SELECT product_id FROM p)
UNION ALL SELECT 'rep_reviews', review_id, 'deleted' FROM rep_reviews WHERE product_id IN (SELECT product_id FROM p)
"""

_ORDER_CHANGES = """
c AS (SELECT change_id, operation,
        CASE WHEN operation = 'DELETE' THEN old_data ELSE new_data END AS j, new_data
      FROM audit_log WHERE is_processed = false AND table_name = 'orders'),
k AS (SELECT *, TRY_CAST(json_extract(j, '$.order_id') AS BIGINT) AS order_id FROM c),
last AS (SELECT * FROM k WHERE order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1),
up AS (SELECT TRY_CAST(json_extract(new_data, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract(new_data, '$.user_id') AS BIGINT) AS user_id,
         date_trunc('second', TRY_CAST(json_extract_string(new_data, '$.order_date') AS TIMESTAMP) + INTERVAL 500 MILLISECOND) AS order_date,
         TRY_CAST(json_extract(new_data, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
         lower(json_extract_string(new_data, '$.status')) AS status,
         date_trunc('second', TRY_CAST(json_extract_string(new_data, '$.delivery_date') AS TIMESTAMP) + INTERVAL 500 MILLISECOND) AS delivery_date
       FROM last WHERE operation IN ('INSERT', 'UPDATE')),
merged AS (SELECT * FROM rep_orders o WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.order_id = o.order_id)
           UNION ALL SELECT * FROM up WHERE order_id IS NOT NULL)
"""

UPSERT_REPLICA_ORDERS_SQL = f"""
WITH {_ORDER_CHANGES}
SELECT * FROM merged
"""

SNAPSHOT_DIFF_ORDERS_SQL = f"""
WITH {_ORDER_CHANGES},
j AS (SELECT coalesce(o.order_id, n.order_id) AS order_id, o.order_id IS NOT NULL AS in_old, n.order_id IS NOT NULL AS in_new,
        list_filter(['delivery_date', 'order_date', 'order_id', 'status', 'total_amount', 'user_id'],
          lambda x: CASE x WHEN 'delivery_date' THEN o.delivery_date IS DISTINCT FROM n.delivery_date
                      WHEN 'order_date' THEN o.order_date IS DISTINCT FROM n.order_date
                      WHEN 'order_id' THEN o.order_id IS DISTINCT FROM n.order_id
                      WHEN 'status' THEN o.status IS DISTINCT FROM n.status
                      WHEN 'total_amount' THEN o.total_amount IS DISTINCT FROM n.total_amount
                      ELSE o.user_id IS DISTINCT FROM n.user_id END) AS changed
      FROM rep_orders o FULL OUTER JOIN merged n ON o.order_id = n.order_id)
SELECT order_id, CASE WHEN in_old AND in_new THEN 'UPDATE' WHEN in_new THEN 'INSERT' ELSE 'DELETE' END AS operation,
       CASE WHEN in_old AND in_new THEN changed
            ELSE ['delivery_date', 'order_date', 'order_id', 'status', 'total_amount', 'user_id'] END AS changed_columns
FROM j WHERE NOT (in_old AND in_new AND len(changed) = 0)
"""
