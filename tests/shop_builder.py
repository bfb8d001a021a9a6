"""Builds small shop data folders for tests: every table present, rows given per test.

The people, emails and payloads the tests put in them are made up.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import SparkSession

from shoplane.schemas import AUDIT_LOG, TABLE_SCHEMAS, TOPIC_MESSAGES


def shop_folder(spark: SparkSession, tables: dict[str, list[tuple]] | None = None) -> str:
    """A fresh folder with ``<table>.parquet`` for every shop table; unlisted tables are empty."""
    folder = tempfile.mkdtemp(prefix="shop-")
    tables = tables or {}
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def change(change_id: int, table: str, operation: str, new: dict | None = None, old: dict | None = None,
           processed: bool | None = False) -> tuple:
    """One audit_log row; payloads are JSON-encoded dicts."""
    return (
        change_id, change_id, table, operation, None, None,
        json.dumps(old) if old is not None else None,
        json.dumps(new) if new is not None else None,
        processed,
    )


def user_payload(user_id: int, email: str, tier: str | None = "Gold") -> dict:
    return {
        "user_id": user_id, "first_name": "Ann", "last_name": "Lee", "email": email, "phone": "+15550100",
        "registration_date": "2026-01-02T03:04:05.600000", "loyalty_status": tier,
    }


def message(offset: int, topic: str, value, broker_time: str = "2026-06-20 10:00:00", partition: int = 0) -> tuple:
    """One topic message; dict values are JSON-encoded, strings kept as given."""
    import datetime as dt

    text = value if isinstance(value, str) or value is None else json.dumps(value)
    return (topic, partition, offset, text, dt.datetime.fromisoformat(broker_time) + dt.timedelta(seconds=offset))


__all__ = ["shop_folder", "change", "user_payload", "message", "AUDIT_LOG", "TOPIC_MESSAGES"]
