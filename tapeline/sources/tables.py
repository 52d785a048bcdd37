"""Batch readers for the stored tables, each with its declared schema.

Passing the schema skips Spark's inference pass (a full extra scan for JSON)
and pins the types, so a column that happens to hold only small numbers in
one file still reads as ``bigint``. Readers select nothing and filter nothing:
Catalyst prunes columns and pushes filters into the scan for each job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.session import partitions_for


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_partitions(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Partitions for the rows of the largest of the tables ``names``; Parquet files state how many they hold."""
    return partitions_for(spark, max(spark.read.parquet(table_path(data_dir, name)).count() for name in names))


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_bar_archive(
    spark: SparkSession, path: str, fmt: str = "parquet", infer_schema: bool = False, **options
) -> DataFrame:
    """The bar archive (JSON lines as the ingest writes it, or Parquet), as declared bars.

    ``infer_schema=True`` lets Spark infer the types instead (a full extra
    pass over JSON, with integers read as whatever the sample suggests); it
    exists for inspecting archives of unknown shape, not for jobs.
    """
    if infer_schema:
        return spark.read.format(fmt).options(**options).load(path)
    return read_table(spark, path, schemas.BAR, fmt, **options)


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TICK, fmt)


def read_tick_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Trades stored as files that each hold one JSON array of trade objects.

    ``multiLine`` lets Spark read a whole file as one JSON document; each
    array element becomes a row with the wire schema of a live tick message.
    """
    return spark.read.schema(schemas.TICK_WIRE).option("multiLine", "true").json(path)


def read_companies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.COMPANY, fmt)


def read_index_members(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.INDEX_MEMBER, fmt)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A captured topic: broker records with key, value and coordinates."""
    return read_table(spark, path, schemas.MESSAGE, fmt)


class Tables:
    """The tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def bar_archive(self) -> DataFrame:
        return read_bar_archive(self.spark, self.path("bar_archive"))

    def ticks(self) -> DataFrame:
        return read_ticks(self.spark, self.path("ticks"))

    def companies(self) -> DataFrame:
        return read_companies(self.spark, self.path("companies"))

    def index_members(self) -> DataFrame:
        return read_index_members(self.spark, self.path("index_members"))

    def bar_messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("bar_messages"))

    def bar_capture(self) -> DataFrame:
        return read_messages(self.spark, self.path("bar_capture"))

    def tick_messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("tick_messages"))
