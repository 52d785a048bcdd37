"""Placing documents in shards through a permutation-filled lookup table.

Each shard lists the slots of a prime-sized table in an order of its own, and
shards take turns claiming the next free slot of their list until none is left.
Shards get nearly equal numbers of slots, and when a shard joins or leaves, few
documents move between the others. A document's slot is the hash of its key, so
placing it is one lookup in a table small enough to send to every executor.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.text import unused_name

#: Slots in the table; a prime, so that every step width visits all slots.
SLOTS = 5_003


def fill(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and at least one slot each")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    mark = lambda name, salt: zlib.crc32(f"{salt}:{name}".encode())
    at = [mark(s, "start") % slots for s in shards]
    step = [mark(s, "step") % (slots - 1) + 1 for s in shards]
    table = [-1] * slots
    free = slots
    while free:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
            if not free:
                break
    return table


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The documents with the name of their ``shard``; an input column of that name is replaced.

    Equal keys share a shard, null keys included.
    """
    kept = [c for c in docs.columns if c.lower() != "shard" or c == key]
    slot, name = unused_name(docs, "slot"), unused_name(docs, "placed")
    names = F.array(*[F.lit(s) for s in shards])
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(fill(shards, slots))), "array<int>")).alias(slot, "i")
    ).select(slot, F.get(names, F.col("i")).alias(name))
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int").alias(slot))
    return keyed.join(F.broadcast(table), slot).select(*[F.col(f"`{c}`") for c in kept], F.col(name).alias("shard"))
