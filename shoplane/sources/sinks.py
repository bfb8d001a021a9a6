"""Table sinks on a file store: atomic snapshot publishing and replay-safe batches.

Plain Parquet has no transactions, so two layouts give readers a consistent view:

- **Published snapshots** (marts, merged tables): each write goes to its own
  ``v=<version>`` folder and becomes visible only when an empty marker file
  ``_published/<version>`` is created after the data commit. Readers take the
  newest marker, so they see the old or the new snapshot, never a partial one.
- **Batch-keyed appends** (replica deltas, acknowledgements, stream outputs):
  each batch writes its own ``seq=<n>`` partition, committed by a marker, so
  re-running a failed batch replaces its uncommitted output instead of
  doubling it. Readers that must not see the current batch read ``seq < n``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def touch_marker(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def publish_snapshot(df: DataFrame, base: str, *, partitions: int | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``base`` and make it current."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("error").parquet(f"{base}/v={version}")
    touch_marker(spark, f"{base}/_published/{version}")
    return version


def read_published(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current snapshot of the table at ``base``."""
    versions = [n for n in list_names(spark, f"{base}/_published") if not n.startswith(".")]
    if not versions:
        raise FileNotFoundError(f"no published snapshot under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base}/v={versions[-1]}")


def write_batch(df: DataFrame, base: str, seq: int, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``seq`` of the table at ``base`` and commit it.

    Each attempt writes its own ``seq=<n>/attempt=<id>`` folder and is made
    visible by an empty ``_committed/<n>-<id>`` marker; readers take the latest
    committed attempt of every batch. A failed attempt is simply never
    committed, so nothing is ever deleted and a re-run replaces the batch.
    """
    spark = df.sparkSession
    attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/seq={seq}/attempt={attempt}")
    touch_marker(spark, f"{base}/_committed/{seq:012d}-{attempt}")


def _committed(spark: SparkSession, base: str) -> dict[int, str]:
    """Latest committed attempt per batch number."""
    latest: dict[int, str] = {}
    for name in list_names(spark, f"{base}/_committed"):
        if name.startswith("."):
            continue
        seq, attempt = name.split("-", 1)
        latest[int(seq)] = max(attempt, latest.get(int(seq), ""))
    return latest


def batch_seqs(spark: SparkSession, base: str) -> list[int]:
    return sorted(_committed(spark, base))


def read_batches(
    spark: SparkSession,
    base: str,
    schema: T.StructType,
    *,
    before: int | None = None,
    after: int | None = None,
    only: int | None = None,
) -> DataFrame:
    """Rows of the committed batches at ``base``, with ``seq``; files of other batches aren't listed.

    ``before`` and ``after`` bound the batch numbers (both exclusive), ``only`` names a single batch.
    """
    committed = _committed(spark, base)
    if only is not None:
        committed = {s: a for s, a in committed.items() if s == only}
    if after is not None:
        committed = {s: a for s, a in committed.items() if s > after}
    if before is not None:
        committed = {s: a for s, a in committed.items() if s < before}
    full = T.StructType(list(schema.fields) + [T.StructField("seq", T.IntegerType(), True)])
    if not committed:
        return spark.createDataFrame([], full)
    paths = [f"{base}/seq={s}/attempt={a}" for s, a in sorted(committed.items())]
    with_attempt = T.StructType(list(full.fields) + [T.StructField("attempt", T.StringType(), True)])
    return spark.read.schema(with_attempt).option("basePath", base).parquet(*paths).drop("attempt")
