"""Connected components of large graphs, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later steps read it any number of times, and the loss of an executor costs
    only its running tasks.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``: the smallest b of its a. Sums up before the shuffle, so hubs are no burden."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(pairs: DataFrame) -> DataFrame:
    """``(id, root)`` for ids in ``pairs`` (columns a, b): the smallest id each is connected to.

    The smallest ids themselves are left out.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    edges never grows, and the number of steps grows with the logarithm of the
    graph's size. Pairs with a null or with equal ends link nothing.
    """
    edges = stored(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _least_neighbour(both).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        found = _least_neighbour(large)
        small = found.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        small = small.union(found.select("a", F.col("least").alias("b"))).distinct()
        edges = stored(small.select(F.col("b").alias("a"), F.col("a").alias("b")), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("root"))
        before = after
