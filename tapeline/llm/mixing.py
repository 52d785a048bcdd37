"""Mixing text sources by temperature, realised as permutations of blocks within a token budget.

A source with a share p of all tokens gets the weight p^a, divided by the sum
over sources. The exponent a runs from 1 (as found) to 0 (all sources alike) and
is bisected until the mix has a wanted entropy, or until the source repeated
most reaches a limit. Sizes come from a column of token counts or else are UTF-8
bytes, which also weigh scripts without spaces. Each source then fills its part
of the budget from its documents in a hashed order: whole passes first, then as
much of one more pass as the budget allows. Documents are dealt into as many
blocks as a block has documents, blocks are summed up and only the block where
the budget ends is looked at document by document. What remains is one small row
per source, so no source has to fit one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.graphs import stored
from tapeline.operators.joins import bounded_broadcast

#: Exponents tried in one pass over the sources, besides the lowest.
TRIED = 31


@dataclass(frozen=True)
class Goal:
    """How far to flatten: up to ``entropy`` (share of the largest possible, 0 to 1) and at most ``repeats`` times more passes over one source than over another."""

    entropy: float | None = None
    repeats: float | None = 2.0


def exponent(sources: DataFrame, goal: Goal, passes: int = 6) -> float:
    """The smallest exponent from 0 to 1 whose mix stays within the goal.

    ``sources`` has one row per source with its ``tokens`` (above 0). They are
    summed up in Spark for 32 exponents at a time, which bisects five times a pass.
    """
    count, total, most, least = sources.agg(
        F.count("*"), F.sum("tokens").cast("double"), F.max("tokens"), F.min("tokens")
    ).first()
    if count < 2:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(passes):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(TRIED + 1)]
        powers = [F.pow(share, F.lit(a)) for a in tried]
        sums = sources.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.log(p)) for p in powers]).first()

        def within(k: int) -> bool:
            # Both the entropy and the passes over the smallest source grow as the exponent falls.
            norm, weighted = sums[k], sums[k + len(tried)]
            entropy = (math.log(norm) - weighted / norm) / math.log(count)
            repeats = (most / least) ** (1 - tried[k])
            return (goal.entropy is None or entropy <= goal.entropy) and (goal.repeats is None or repeats <= goal.repeats)

        first = next((k for k in range(len(tried)) if within(k)), len(tried))
        if first == 0:
            return low
        low, high = tried[first - 1], (tried + [high])[first]
    return high


def weights(sources: DataFrame, goal: Goal, budget: int | None = None) -> DataFrame:
    """``sources`` with ``weight`` (adding up to 1) and ``budget``, the tokens to take from each source.

    Without a total ``budget``, the smallest one that shows every document at
    least once is used, so nothing is lost and smaller sources are repeated.
    """
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent(sources, goal)))
    norm, least = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    weight = power / F.lit(norm)
    part = F.round(weight * F.lit(float(budget or 0))) if budget is not None else F.ceil(power * F.lit(least) * (1 - 1e-12))
    return sources.withColumn("weight", weight).withColumn("budget", part.cast("bigint"))


def _place(key: str, seed: int) -> Column:
    """A document's place in its source's permutation."""
    return F.xxhash64(F.lit(seed), F.col(key))


def plan(docs: DataFrame, goal: Goal, budget: int | None, key: str, source: str, size: Column, seed: int) -> DataFrame:
    """One row per source: its ``weight``, the ``whole`` passes, and where one more pass ends.

    That is in block ``last`` of ``blocks``, after the document at place ``cut``.
    """
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("bigint")
    sized = stored(
        docs.select(F.col(f"`{source}`").alias("source"), _place(f"`{key}`", seed).alias("place"), size.alias("tokens")), "sizes"
    )
    sources = stored(sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    shares = stored(weights(sources, goal, budget).select(
        F.col("source").alias("name"), "weight", F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"), F.ceil(F.sqrt("docs")).alias("blocks"),
    ), "weights")
    dealt = sized.join(bounded_broadcast(shares), F.col("source").eqNullSafe(F.col("name"))).select(
        "name", "rest", "tokens", "place", F.pmod("place", "blocks").alias("block")
    )
    before = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("name", "rest", "block").agg(F.sum("tokens").alias("held"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    ends = stored(blocks.where("before <= rest and before + held > rest").select(
        F.col("name").alias("of"), F.col("block").alias("last"), "before"), "ends")
    # Rows at the same place (repeated keys) are taken or left together.
    so_far = F.sum("tokens").over(Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    same = F.col("name").eqNullSafe(F.col("of"))
    edge = dealt.join(bounded_broadcast(ends), same & (F.col("block") == F.col("last")))
    cuts = edge.withColumn("so_far", so_far).groupBy("of", "last").agg(
        F.max(F.when(F.col("before") + F.col("so_far") <= F.col("rest"), F.col("place"))).alias("cut")
    )
    return shares.join(cuts, same).select("name", "weight", "whole", "blocks", "last", "cut")


def doses(
    docs: DataFrame, goal: Goal = Goal(), budget: int | None = None,
    key: str = "doc_id", source: str = "source", text: str = "text", tokens: str | None = None, seed: int = 0,
) -> DataFrame:
    """``doc`` (the input row) with ``weight`` of its source, ``passes`` and its ``block`` and ``place``.

    ``passes`` says how often the document is taken; reading each pass by block
    and place gives the permutation. ``budget`` counts what the column ``tokens``
    counts, or bytes of ``text`` without one, at least one a document. Rows whose source is null form one source; repeated rows and null
    keys are documents like any other.
    """
    size = F.col(f"`{tokens}`") if tokens else F.octet_length(F.col(f"`{text}`"))
    sources = stored(plan(docs, goal, budget, key, source, size, seed), "mix")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _place(f"`{key}`", seed).alias("place"))
    rows = rows.join(bounded_broadcast(sources), F.col("doc")[source].eqNullSafe(F.col("name")))
    block = F.pmod("place", "blocks")
    more = (block < F.col("last")) | ((block == F.col("last")) & (F.col("place") <= F.col("cut")))
    passes = F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")
    return rows.select("doc", "weight", passes.alias("passes"), block.alias("block"), "blocks", "place")


def mix(docs: DataFrame, goal: Goal = Goal(), budget: int | None = None, **columns) -> DataFrame:
    """The mixed corpus: each document as often as its source's budget says, columns as given.

    Rows come in the order of the permutation: pass by pass, then by block and
    place. All sources go through their blocks at the same pace, so they alternate,
    and a document's copies lie far apart.
    """
    taken = doses(docs, goal, budget, **columns).where("passes > 0")
    pace = F.col("block") / F.col("blocks")
    passes = taken.select("doc", pace.alias("pace"), "place", F.explode(F.sequence(F.lit(1).cast("bigint"), "passes")).alias("pass"))
    return passes.orderBy("pass", "pace", "place").select("doc.*")
