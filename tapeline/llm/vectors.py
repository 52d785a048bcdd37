"""Exact search for the vectors with the highest inner products, by k-d trees over shards.

Each shard's vectors are split at the median of their widest dimension until
leaves are small, and every node keeps its tight bounding box. A box limits the
inner product of any vector inside it with a query, so nodes are visited by
that limit, best first, until none can beat the k-th result found. Queries search the
shard they belong to first; the k-th score found there goes along to the others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.graphs import stored

#: Vectors in a shard and queries in a block, about, and vectors in a leaf at most.
SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 256

#: Below every score.
LOWEST = -(2**63)

RESULT = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Tree:
    """Nodes of a k-d tree: rows [start, end) of the ordered vectors, boxes, and children (0: leaf)."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: list[tuple[int, int]]
    children: list[int]
    low: np.ndarray
    high: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Split at medians by position, so equal vectors are halved like any others."""
    order, spans, children = np.arange(len(ids)), [(0, len(ids))], [0]
    low, high = [], []
    for node, (start, end) in enumerate(spans):  # grows while it is read
        inside = vectors[order[start:end]]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        if end - start > LEAF_ROWS:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(inside[:, np.argmax(high[-1] - low[-1])], middle)]
            children[node] = len(spans)
            spans += [(start, start + middle), (start + middle, end)]
            children += [0, 0]
    return Tree(ids[order], vectors[order], spans, children, np.array(low, float), np.array(high, float))


def search(tree: Tree, query_id: int, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
    """The k best (score, -id) among vectors scoring ``least`` or more, without the query itself."""
    limits = tree.high @ np.maximum(query, 0) + tree.low @ np.minimum(query, 0)
    # Floating point may round a limit down, by far less than this share of the products' sizes.
    limits += 1e-12 * (np.maximum(np.abs(tree.high), np.abs(tree.low)) @ np.abs(query))
    best: list[tuple[int, int]] = []
    nodes = [(-limits[0], 0)]
    while nodes and -nodes[0][0] >= least:
        node = heapq.heappop(nodes)[1]
        if child := tree.children[node]:
            heapq.heappush(nodes, (-limits[child], child))
            heapq.heappush(nodes, (-limits[child + 1], child + 1))
            continue
        start, end = tree.spans[node]
        scores = tree.vectors[start:end] @ query
        near = np.flatnonzero((scores >= least) & (tree.ids[start:end] != query_id))
        best = heapq.nlargest(k, best + [(int(scores[i]), -int(tree.ids[start + i])) for i in near])
        if len(best) == k:
            least = max(least, best[-1][0])
    return best


def _answers(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    points, queries = points.drop_duplicates("vec_id"), queries.drop_duplicates("query_id")
    if len(points) and len(queries):
        tree = build(points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(np.int64))
        for query_id, vector, least in zip(queries["query_id"], queries["query"], queries["least"]):
            found = search(tree, query_id, np.asarray(vector, np.int64), k, least)
            rows += [(query_id, -negative, score) for score, negative in found]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's k highest inner products.

    ``vectors`` has ``vec_id`` and ``vector`` (integers, all of one length);
    rows where ``is_query`` holds are searched for among all others. Equal scores
    go to the smaller id. Rows with a null id or vector take no part; rows that
    repeat an id are taken as copies of one.
    """
    whole = vectors.where("vec_id is not null and vector is not null")
    shards = max(1, -(-whole.count() // SHARD_ROWS))
    points = whole.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    queries = points.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("shard").alias("home"))

    def run(asked: DataFrame, blocks: int) -> DataFrame:
        # Every task holds one shard and one block of queries, however many there are of either.
        asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        spread = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        pairs = spread.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return pairs.applyInPandas(lambda p, q: _answers(p, q, k), RESULT)

    asked = queries.select("query_id", "query", F.col("home").alias("shard"), F.lit(LOWEST).alias("least"))
    first = stored(run(asked, 1), "home-results")  # a shard has no more queries of its own than vectors
    if shards > 1:
        kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home")))
        blocks = max(1, -(-queries.count() // QUERY_ROWS))
        known = F.coalesce("least", F.lit(LOWEST)).alias("least")
        elsewhere = queries.join(kth, "query_id", "left").select("query_id", "query", others.alias("shard"), known)
        first = first.union(run(elsewhere, blocks))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
