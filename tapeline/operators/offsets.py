"""Which offsets of a topic reached the ingest, and which were lost before it read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOPIC = ["topic", "partition"]


def offset_runs(records: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """Longest runs of offsets that are all present or all missing, with the ``bars`` archived from each.

    ``records`` has ``topic``, ``partition``, ``offset`` and ``bars``, one row per record.
    Runs are found within pieces of ``piece`` offsets; only the first and the last
    run of each piece are then joined across its borders. So the offsets of one
    topic partition spread over many tasks.
    """
    part = [*TOPIC, "piece"]
    placed = records.withColumn("piece", F.floor(F.col("offset") / piece))
    steady = F.col("offset") - F.row_number().over(Window.partitionBy(*part).orderBy("offset"))
    runs = placed.withColumn("run", steady).groupBy(*part, "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("bars").alias("bars")
    ).drop("run")
    order = Window.partitionBy(*part).orderBy("first_offset")
    before = F.lag("last_offset")
    runs = runs.withColumn("before", before.over(order)).withColumn("edge", F.col("before").isNull() | F.lead("first_offset").over(order).isNull())
    inner = runs.where("not edge")

    across = Window.partitionBy(*TOPIC).orderBy("first_offset")
    edges = runs.where("edge").withColumn("before", F.coalesce("before", before.over(across)))
    joined = F.coalesce(F.col("before") < F.col("first_offset") - 1, F.lit(True))
    edges = edges.withColumn("apart", joined.cast("int"))
    whole = edges.withColumn("run", F.sum("apart").over(across)).groupBy(*TOPIC, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("bars").alias("bars")
    )
    columns = [*TOPIC, "first_offset", "last_offset"]
    present = inner.select(*columns, "bars").unionByName(whole.select(*columns, "bars")).withColumn("lost", F.lit(False))
    holes = inner.select(*TOPIC, "before", "first_offset").unionByName(edges.select(*TOPIC, "before", "first_offset"))
    lost = holes.where("before < first_offset - 1").select(
        *TOPIC, (F.col("before") + 1).alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"),
        F.lit(0).cast("bigint").alias("bars"), F.lit(True).alias("lost"),
    )
    return present.unionByName(lost).select(*columns, "lost", "bars")
