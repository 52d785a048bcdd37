"""SimHash fingerprints of texts, and groups of documents whose fingerprints nearly agree.

A fingerprint's 64 bits are cut into 32 segments of two bits, and each segment
is replaced by its number of set bits. The Manhattan distance of two such count
vectors never exceeds the Hamming distance of the fingerprints, so vectors more
than ``MOST_BITS`` apart need no further look. The count vectors are placed on
a grid whose cells are half vectors: two vectors at distance three or less are
at distance one or less in at least one half, so a fingerprint looks into the
cells around its own, and the pairs found are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.graphs import components, stored
from tapeline.llm.text import words_of
from tapeline.operators.joins import bounded_broadcast

#: Largest number of differing bits between linked fingerprints; the grid is built for it.
MOST_BITS = 3

#: Words in a shingle.
SHINGLE = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The lower bit of each two-bit segment.
LOW_BITS = 0x5555555555555555


def shingle_hashes(text: Column, n: int = SHINGLE) -> Column:
    """XXH64 (seed 42) of each run of ``n`` words, repeats included; of all words if there are fewer."""
    words = words_of(F.translate(text, UPPER, LOWER))
    runs = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.least(F.size(w), F.lit(1)))),
        lambda x, i: F.xxhash64(F.array_join(F.slice(w, i + 1, n), " ")),
    )
    return F.transform(F.array(words), runs)[0]


def majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """For each list of 64-bit hashes, the bits set in over half of them (0 for an empty list).

    Eight bits of every hash are added at a time, one in each byte of a 64-bit
    sum; blocks of at most 255 hashes keep the bytes from overflowing.
    """
    offsets = np.asarray(hashes.offsets, dtype=np.int64)
    values = np.asarray(hashes.values).view(np.uint64)
    sizes = np.diff(offsets)
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(offsets[:-1], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    bits = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return bits
    values = values[: offsets[-1]]
    for k in range(8):
        lanes = np.add.reduceat((values >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first[full], axis=0)
        over = counts * 2 > sizes[full, None]
        for byte in range(8):
            bits[full] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + k)
    return bits


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint holding the 64 bits) of each row.

    Texts are lower-cased in A-Z only. A null, empty or blank text has
    fingerprint 0.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = majority_bits(batch.column("hashes")).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits)], ["key", "fingerprint"])

    hashed = docs.select(
        F.col(f"`{key}`").alias("key"), shingle_hashes(F.coalesce(F.col(f"`{text}`"), F.lit("")), shingle).alias("hashes")
    )
    kind = hashed.schema["key"].dataType.simpleString()
    return hashed.mapInArrow(vote, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def sorted_segments(bits: Column) -> Column:
    """The segments' popcounts in unary (0, 01 or 11), so that differing bits add up to the Manhattan distance."""
    half, low = F.shiftrightunsigned(bits, 1), F.lit(LOW_BITS)
    both = bits.bitwiseAND(half).bitwiseAND(low)
    return bits.bitwiseOR(half).bitwiseAND(low).bitwiseOR(F.shiftleft(both, 1))


def _cell(counts: Column, upper: bool) -> Column:
    """The grid cell of one half of a count vector, as one number."""
    if upper:
        return F.shiftrightunsigned(counts, 32) * 2 + 1
    return counts.bitwiseAND(F.lit(0xFFFFFFFF)) * 2


def near_pairs(marks: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids, a < b, whose fingerprints differ in at most three bits.

    ``marks`` has one row per distinct ``fingerprint`` with its ``id``. Each
    fingerprint is placed in the cells of its two half vectors and looks into
    these and the cells one count higher; cells one count lower are reached from
    the other side. That is about 28 short rows per fingerprint, however many agree.
    """
    placed = marks.select("id", "fingerprint", sorted_segments(F.col("fingerprint")).alias("counts"))
    signed = lambda bit: (1 << bit) - (1 << 64 if bit == 63 else 0)
    counts = F.col("counts")
    # A count rises by setting the lower bit of its segment, or the upper one once the lower is set.
    free = F.bitwise_not(counts).bitwiseAND(F.shiftleft(counts, 1).bitwiseOR(F.lit(LOW_BITS)))

    def higher(upper: bool) -> Column:
        steps = F.array(*[F.lit(signed(bit)).cast("bigint") for bit in range(32 * upper, 32 * upper + 32)])
        return F.transform(
            F.filter(steps, lambda m: F.col("free").bitwiseAND(m) != 0),
            lambda m: _cell(F.col("counts").bitwiseOR(m), upper),
        )

    own = F.array(_cell(counts, False), _cell(counts, True))
    homes = placed.select(F.explode(own).alias("cell"), F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
    looks = placed.withColumn("free", free).select(
        F.explode(F.concat(own, higher(False), higher(True))).alias("cell"),
        F.col("id").alias("a"), F.col("fingerprint").alias("fa"),
    )
    apart = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= MOST_BITS
    near = looks.join(
        homes,
        (looks["cell"] == homes["cell"]) & (F.col("a") != F.col("b"))
        & apart(sorted_segments(F.col("fa")), sorted_segments(F.col("fb"))) & apart(F.col("fa"), F.col("fb")),
    )
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component_id`` of each row.

    Rows are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest key reachable over links, the row's own
    included. Repeated rows stay. A row whose key is null gets the component of
    its fingerprint's other rows, or null if there are none, and links nothing.
    """
    marked = stored(fingerprints(docs, key, text, shingle).withColumnRenamed(key, "id"), "fingerprints")
    firsts = stored(marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = components(near_pairs(firsts))
    named = firsts.join(roots, "id", "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest key, columns as given.

    Rows with a null key are kept, since nothing names them. If a kept key is
    repeated, one of its rows stays.
    """
    grouped = stored(near_copies(docs, key, text, shingle).select(F.col(key).alias("id"), "component_id"), "components")
    dropped = grouped.where("id != component_id").select(F.col("id").alias(key)).distinct()
    kept = docs.join(bounded_broadcast(dropped), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = grouped.where("id = component_id").groupBy("id").count().where("count > 1").select("id")
    if repeated.isEmpty():
        return kept
    unnamed = kept.where(F.col(f"`{key}`").isNull())
    return kept.where(F.col(f"`{key}`").isNotNull()).dropDuplicates([key]).unionByName(unnamed)
