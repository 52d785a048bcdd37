"""Publishing keyed messages to a topic.

A message is a key (the ticker) and a value (a JSON text), both sent as
UTF-8 bytes. With ``fmt="kafka"`` the batch Kafka sink writes them to the
named topic; any file format writes ``key``, ``value`` and ``topic`` into a folder
that a file stream can read. Offsets are a broker's to give, so such records have
none: ingest them with ``dedupe=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.schemas import MESSAGE


def as_records(messages: DataFrame, topic: str) -> DataFrame:
    """Key and value text encoded as UTF-8 bytes, with the topic name."""
    return messages.select(
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(
    messages: DataFrame,
    topic: str,
    target: str | None = None,
    fmt: str = "kafka",
    bootstrap_servers: str | None = None,
    **options,
) -> None:
    """Send each ``(key, value)`` row as one message on ``topic``.

    For Kafka, ``bootstrap_servers`` names the brokers; for a file format,
    ``target`` is the folder standing in for the topic (appended to). Either way
    a micro-batch that is repeated after a failure can publish a message again.
    """
    records = as_records(messages, topic)
    if fmt == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the Kafka sink")
        options |= {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
        records.write.format("kafka").options(**options).save()
        return
    if not target:
        raise ValueError("target folder is required for a file-backed topic")
    records.write.mode("append").format(fmt).options(**options).save(target)


def read_published(spark, target: str, fmt: str = "parquet") -> DataFrame:
    """Messages of a file-backed topic, key and value decoded from UTF-8."""
    df = spark.read.format(fmt).schema(MESSAGE).load(target)
    return df.select(F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"))
