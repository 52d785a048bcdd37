"""Streaming sources: a message topic, or a folder of files standing in for one.

In production the topics are Kafka topics read with ``format("kafka")``; the
reader takes the servers and topic as arguments. A folder of Parquet (or
JSON) files with the broker record columns serves the same role where no
broker is reachable: the file source then reads new files as they land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A Kafka topic as a stream of broker records.

    ``fail_on_data_loss=False`` lets the bar ingest carry on when retention
    removed offsets it had not read; the tick feed keeps Spark's default and
    fails instead. ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.options(**options).load()


def bar_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "bars_1m", **options) -> DataFrame:
    """The bar topic from its earliest offset; offsets lost to retention are skipped, not fatal."""
    return kafka_messages(spark, bootstrap_servers, topic, "earliest", fail_on_data_loss=False, **options)


def tick_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "ticks_live", **options) -> DataFrame:
    """The live tick topic from the latest offset; lost offsets fail the query."""
    return kafka_messages(spark, bootstrap_servers, topic, "latest", fail_on_data_loss=True, **options)


def file_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records arriving as files, read as a stream with the record schema.

    ``path`` is a folder, or one file, in which case its folder is watched for
    files of that name only.
    """
    reader = spark.readStream.format(fmt).schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def file_table_stream(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of a stored table read as a stream (for replaying a table through a stream job)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
