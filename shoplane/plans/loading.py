"""Loading the seven shop tables into an empty store, where every row rule, unique email and foreign key holds.

Tables are checked parents first; each one's accepted keys decide about the rows
that name them, so a rejected row takes all its dependants with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.hierarchy import resolve_tree
from shoplane.operators.rules import fail_fast, failed_rules
from shoplane.plans.quality import AS_OF, strict_rules
from shoplane.schemas import FOREIGN_KEYS, SHOP_TABLES
from shoplane.session import run_dir
from shoplane.sources.tables import ShopData

#: Rows that fail no rule.
_CLEAN = "size(failed_rules) = 0"


def _fail_where(rows: DataFrame, bad, name: str) -> DataFrame:
    also = F.array_sort(F.array_union(F.col("failed_rules"), F.array(F.lit(name))))
    return rows.withColumn("failed_rules", F.when(bad, also).otherwise(F.col("failed_rules")))


def _unique(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Fail rows whose ``column`` equals that of a clean row with a smaller key."""
    first = rows.where(_CLEAN).where(F.col(column).isNotNull()).groupBy(column).agg(F.min(key).alias("_first"))
    rows = rows.join(first, column, "left")
    return _fail_where(rows, F.col("_first") < F.col(key), "unique").drop("_first")


def _rooted(spark: SparkSession, rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Keys of clean rows whose ancestors are all clean, up to one without a parent."""
    clean = rows.where(_CLEAN).select(key, parent)
    roots = clean.where(F.col(parent).isNull()).select(F.col(key).alias("root_id"))
    return resolve_tree(spark, clean, key, parent).join(roots, "root_id").select(key)


def load_shop_tables(
    spark: SparkSession, source: str, target: str, *, stop_at_bad_row: bool = False, as_of: str = AS_OF
) -> DataFrame:
    """Check all rows under ``source`` and write them; returns ``table_name, row_key, accepted, failed_rules``.

    Accepted rows of each table go to ``<target>/<table>/accepted=true``, the
    others with their rules to ``accepted=false``. With ``stop_at_bad_row`` the
    first table with a bad row raises ``RuleViolation``, and neither it nor any
    table after it is loaded.
    """
    data = ShopData(spark, source)
    checked: dict[str, DataFrame] = {}
    for name, spec in SHOP_TABLES.items():
        rows = data(spec.replica).withColumn("failed_rules", failed_rules(strict_rules(name, as_of, any_case=True)))
        for column in spec.case_blind_unique:
            rows = _unique(rows, column, spec.key)
        for child, column, parent in FOREIGN_KEYS:
            if child != spec.replica:
                continue
            if parent == child:
                known = _rooted(spark, rows, spec.key, column)
            else:
                known = checked[parent].where("accepted").select(next(s.key for s in SHOP_TABLES.values() if s.replica == parent))
            known = known.select(F.col(known.columns[0]).alias(column), F.lit(True).alias("_known"))
            rows = rows.join(known, column, "left")
            rows = _fail_where(rows, F.col(column).isNotNull() & F.col("_known").isNull(), "parent").drop("_known")
        rows = rows.select(*spec.columns, "failed_rules", F.expr(_CLEAN).alias("accepted"))
        if stop_at_bad_row:
            fail_fast(rows)
        rows.write.partitionBy("accepted").parquet(f"{target}/{spec.replica}")
        checked[spec.replica] = spark.read.schema(rows.schema).parquet(f"{target}/{spec.replica}")
    report = None
    for spec in SHOP_TABLES.values():
        part = checked[spec.replica].select(
            F.lit(spec.replica).alias("table_name"), F.col(spec.key).alias("row_key"), "accepted", "failed_rules"
        )
        report = part if report is None else report.unionByName(part)
    return report


def load_shop_tables_job(spark: SparkSession, source: str) -> DataFrame:
    return load_shop_tables(spark, source, run_dir(spark, "load_shop_tables"))
