"""Topic messages: read and write records of the message shape.

A message has ``topic, partition, offset, timestamp, key, value, headers``.
With a broker address the Kafka connector is used; with a ``path`` the same
shape is read from or written to a folder of Parquet files (a topic dump),
which is also how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import MESSAGE


def read_topic(
    spark: SparkSession,
    servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
    stream: bool = False,
    starting_offsets: str = "earliest",
    include_headers: bool = True,
) -> DataFrame:
    """Messages of a topic, as a stream or a bounded batch.

    Start offsets are always explicit (``earliest`` by default).
    """
    if servers:
        reader = spark.readStream if stream else spark.read
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", str(include_headers).lower())
            .load()
        )
        return df.select(*MESSAGE.fieldNames())
    if path is None:
        raise ValueError("give either servers and topic, or a path")
    if stream:
        return spark.readStream.schema(MESSAGE).parquet(path)
    return spark.read.schema(MESSAGE).parquet(path)


def message_columns(key: Column, value: Column, headers: Column | None = None) -> list[Column]:
    """Columns of an outgoing message: binary key and value, optional headers."""
    cols = [key.cast("binary").alias("key"), value.cast("binary").alias("value")]
    if headers is not None:
        cols.append(headers.alias("headers"))
    return cols


def write_topic(df: DataFrame, servers: str | None = None, topic: str | None = None, path: str | None = None, mode: str = "append") -> None:
    """Write a batch of messages (``key``, ``value``, optional ``headers``).

    Delivery to a broker is at-least-once: a retried task may send again.
    """
    if servers:
        (
            df.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give either servers and topic, or a path")
    out = df if "topic" in df.columns else df.withColumn("topic", F.lit(topic))
    out.write.mode(mode).parquet(path)


def write_topic_stream(df: DataFrame, checkpoint: str, servers: str | None = None, topic: str | None = None, path: str | None = None, trigger: dict | None = None):
    """Start a streaming write of messages; returns the running query.

    With a path, Spark's file sink gives exactly-once output; a broker sink
    is at-least-once.
    """
    trigger = trigger or {"processingTime": "0 seconds"}
    if servers:
        return (
            df.writeStream.trigger(**trigger).format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out = df if "topic" in df.columns else df.withColumn("topic", F.lit(topic))
    return out.writeStream.trigger(**trigger).format("parquet").option("checkpointLocation", checkpoint).option("path", path).start()
