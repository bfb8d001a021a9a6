"""Helpers comparing Spark results with the same results written as SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SHOP_TABLES = (
    "rep_users", "rep_categories", "rep_products", "rep_orders", "rep_orderdetails",
    "rep_reviews", "rep_loyaltypoints", "audit_log", "category_log", "topic_messages",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    data = [tuple(_norm(v) for v in r) for r in sdf.select(*columns).collect()]
    return sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(sdf, sql: str, folder: str) -> None:
    columns = sdf.columns
    expected = rows(duckdb_frame(sql, folder), columns)
    actual = spark_rows(sdf, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  spark  {a}\n  duckdb {e}"
