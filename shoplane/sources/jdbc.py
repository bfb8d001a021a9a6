"""JDBC sources and sinks for the source store, the replica and the marts.

Scans are partitioned on a numeric key so that a large table is read by many
tasks instead of one; a query scan is wrapped as an aliased subquery so it can
be partitioned the same way. Filters and projections on the returned
DataFrame are pushed into the database by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, driver: str | None, options: dict[str, str]):
    reader = spark.read.format("jdbc").option("url", url)
    if driver:
        reader = reader.option("driver", driver)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` ranges of ``partition_column`` if given."""
    opts = {"dbtable": table, "fetchsize": str(fetch_size), **options}
    if schema:
        opts["customSchema"] = schema
    if partition_column:
        opts.update({
            "partitionColumn": partition_column, "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound), "numPartitions": str(num_partitions or 8),
        })
    return _reader(spark, url, driver, opts).load()


def jdbc_query_scan(
    spark: SparkSession, url: str, sql: str, *, driver: str | None = None, **partitioning
) -> DataFrame:
    """Run ``sql`` in the database and read its result (partitionable like a table)."""
    return jdbc_table_scan(spark, url, f"({sql}) AS q", driver=driver, **partitioning)


def jdbc_append(df: DataFrame, url: str, table: str, *, driver: str | None = None, batch_size: int = 10_000, **options: str) -> None:
    """Append rows by column name."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if driver:
        writer = writer.option("driver", driver)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def jdbc_overwrite(df: DataFrame, url: str, table: str, *, driver: str | None = None, **options: str) -> None:
    """Replace a mart table's rows, keeping its definition (``truncate``)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    if driver:
        writer = writer.option("driver", driver)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
