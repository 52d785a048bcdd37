"""Records and micro-batches that arrive again, and snapshots that replace each other."""

import os

from pyspark.sql import functions as F

from tapeline.session import fresh_dir
from tapeline.sources.streams import file_messages
from tapeline.streaming import ingest as S


def test_a_record_redelivered_in_a_later_run_is_archived_once(spark, sf001):
    root = fresh_dir(spark, "test-redelivery")
    source, archive, checkpoint = (os.path.join(root, x) for x in ("source", "archive", "checkpoint"))
    topic = spark.read.parquet(os.path.join(sf001, "bar_messages.parquet"))
    bars = S.bar_records(topic.dropDuplicates(["partition", "offset"]).withColumn("n", F.lit(1)))
    some = topic.where("partition = 0").select("offset").distinct().orderBy("offset").limit(2).collect()
    first, second = (topic.where((F.col("partition") == 0) & (F.col("offset") == r["offset"])) for r in some)
    for i, part in enumerate((first, second, first)):
        part.write.parquet(os.path.join(source, f"run-{i}"))
        S.await_all(S.start_bar_ingest(file_messages(spark, os.path.join(source, "*")), archive, checkpoint, fmt="parquet"))
    expected = S.bar_records(first.union(second).dropDuplicates(["partition", "offset"]))
    assert spark.read.parquet(archive).count() == expected.count() <= bars.count()
