"""Event topic sources and sinks.

Online, the topics come from Kafka (``subscribe`` from the earliest offset).
Offline, a folder or a single Parquet file of exported messages with the same
envelope ``(topic, partition, offset, value, broker_time)`` is read with the
file stream source. Both give a streaming DataFrame with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.schemas import TOPIC_MESSAGES
from shoplane.sources.sinks import _fs


def kafka_topic_stream(spark: SparkSession, servers: str, topics: list[str], **options: str) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset; values decoded as UTF-8 text."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
    )


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream exported messages from a folder of Parquet files or from one Parquet file."""
    fs, jpath = _fs(spark, path)
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent = path.rstrip("/").rsplit("/", 1)
        # The file source lists folders; a glob naming the one file keeps its parent as base.
        return reader.option("basePath", parent[0]).parquet(f"{parent[0]}/{parent[1][:-1]}[{parent[1][-1]}]")
    return reader.parquet(path)


def publish_messages(messages: DataFrame, servers: str | None = None, folder: str | None = None) -> None:
    """Send ``(topic, value)`` rows to Kafka (keyless) or append them to a message folder."""
    if servers:
        messages.select("topic", F.col("value").cast("binary").alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).save()
    elif folder:
        messages.write.mode("append").partitionBy("topic").parquet(folder)
    else:
        raise ValueError("give Kafka servers or a message folder")
