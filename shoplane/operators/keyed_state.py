"""Keyed tables that streams keep up to date by writing only the rows that a batch touches.

``<folder>/touched`` holds the new versions of each batch's rows and
``<folder>/whole`` the full table as of some batches. The newest version of a
row counts. After every few batches the table is written whole again, so
readers list a bounded number of folders. A replayed batch replaces its own
rows and starts from the state before it, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplane.operators.keys import first_per_key
from shoplane.sources.sinks import batch_seqs, read_batches, write_batch

#: Batches between two full versions of a table.
FOLD_BATCHES = 16


def _last_whole(spark: SparkSession, folder: str, before: int | None) -> int:
    return max((s for s in batch_seqs(spark, f"{folder}/whole") if before is None or s < before), default=-1)


def _versions(spark: SparkSession, folder: str, schema: T.StructType, whole: int, before: int | None) -> DataFrame:
    """Rows of the full table as of batch ``whole`` and of the batches after it, with ``seq``."""
    return read_batches(spark, f"{folder}/whole", schema, only=whole).unionByName(
        read_batches(spark, f"{folder}/touched", schema, after=whole, before=before)
    )


def current_rows(
    spark: SparkSession, folder: str, schema: T.StructType, key: str,
    *, before: int | None = None, among: DataFrame | None = None,
) -> DataFrame:
    """The table at ``folder``, one row per ``key``, optionally as of the batches below ``before``.

    With ``among``, only rows whose key it holds; they are picked before versions are compared.
    """
    rows = _versions(spark, folder, schema, _last_whole(spark, folder, before), before)
    if among is not None:
        rows = rows.join(among.select(key), key, "left_semi")
    return first_per_key(rows, [key], ["seq"], last=True).select(*schema.names)


def write_whole(rows: DataFrame, folder: str, seq: int) -> None:
    """Write the full table as of batch ``seq``."""
    write_batch(rows, f"{folder}/whole", seq)


def write_touched(rows: DataFrame, folder: str, schema: T.StructType, key: str, seq: int) -> None:
    """Write the new versions of the rows that batch ``seq`` changed or added."""
    spark = rows.sparkSession
    write_batch(rows.select(*schema.names), f"{folder}/touched", seq)
    whole = _last_whole(spark, folder, seq)
    if sum(whole < s <= seq for s in batch_seqs(spark, f"{folder}/touched")) >= FOLD_BATCHES:
        # From the full table before this batch: a repeated batch finds its own earlier one here.
        rows = _versions(spark, folder, schema, whole, seq + 1)
        write_whole(first_per_key(rows, [key], ["seq"], last=True).select(*schema.names), folder, seq)
