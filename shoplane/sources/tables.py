"""Parquet tables read with their declared schemas.

A shop data folder holds one Parquet dataset per table (``<root>/<name>.parquet``),
either a single file or a folder of part files. Reading with the declared schema
skips inference, keeps ``timestamp_ntz`` and money as ``decimal(10,2)``, and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class ShopData:
    """Access to the tables of one shop data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # The last of a JSON object's equal keys counts; without this such objects are not read at all.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self("rep_users")

    @property
    def categories(self) -> DataFrame:
        return self("rep_categories")

    @property
    def products(self) -> DataFrame:
        return self("rep_products")

    @property
    def orders(self) -> DataFrame:
        return self("rep_orders")

    @property
    def order_details(self) -> DataFrame:
        return self("rep_orderdetails")

    @property
    def reviews(self) -> DataFrame:
        return self("rep_reviews")

    @property
    def loyalty(self) -> DataFrame:
        return self("rep_loyaltypoints")

    @property
    def audit_log(self) -> DataFrame:
        return self("audit_log")

    @property
    def category_log(self) -> DataFrame:
        return self("category_log")

    @property
    def topic_messages(self) -> DataFrame:
        return self("topic_messages")
