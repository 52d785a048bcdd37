"""Conversations from messages that quote each other, as e-mail and forum exports hold them.

Lines that start with one or more > may be quotations. All lines quoted at one
level are hashed in normalised form and looked up among what earlier messages of
the conversation wrote themselves, the latest first. Most quotations are found
that way. Shortened or mixed ones are looked up by line and by pairs of lines.
Where a line was wrapped anew, windows of a few words are looked up too, which
line breaks don't change. The message that most quoted text comes from is the one
replied to. What was found is dropped from the text; lines
that quote nothing in the conversation, such as a book or a Python prompt, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.graphs import stored
from tapeline.llm.text import bind

QUOTED = r"^\s*>[>\s]*"

#: A word, or one character of a script that is written without spaces and wrapped anywhere.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"

#: Words in a window.
WINDOW = 5

#: Neighbouring turns of a conversation that are followed and numbered together.
PIECE = 1_000


def _level(line: Column) -> Column:
    """How deeply a line is quoted: the number of > before its text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTED, 0), r"\s", ""))


def _levels(text: Column) -> Column:
    """The text's lines by level, without quotation marks and lines that have no letter or digit."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    marked = F.transform(lines, lambda line: F.struct(
        _level(line).alias("level"), F.lower(F.regexp_replace(line, QUOTED, "")).alias("line")))
    return bind(marked, lambda every: F.transform(F.array_distinct(every["level"]), lambda level: F.struct(
        level.alias("level"), F.filter(every, lambda x: x["level"] == level)["line"].alias("lines"))))


def _hashed(runs: Column, line: bool) -> Column:
    """Each different run's hash and length, and whether it is a single line."""
    return F.transform(F.array_distinct(runs), lambda run: F.struct(
        F.xxhash64(run).alias("hash"), F.length(run).cast("bigint").alias("length"), F.lit(line).alias("line")))


def _bare(line: Column) -> Column:
    """A line without quotation marks and spacing, in lower case."""
    return F.regexp_replace(F.lower(F.regexp_replace(line, QUOTED, "")), r"\s+", "")


def _whole(lines: Column) -> Column:
    """All lines as one run, without spacing."""
    return _hashed(F.array(F.regexp_replace(F.array_join(lines, ""), r"\s+", "")), False)


def _line_runs(lines: Column) -> Column:
    """Single lines and neighbouring pairs, without spacing."""
    bare = F.transform(lines, lambda line: F.regexp_replace(line, r"\s+", ""))
    pairs = lambda xs: F.transform(F.slice(xs, 2, F.size(xs)), lambda x, i: F.concat(F.get(xs, i), x))
    return bind(bare, lambda xs: F.concat(_hashed(xs, True), _hashed(pairs(xs), False)))


def _word_runs(lines: Column) -> Column:
    """Every window of neighbouring words, across line breaks."""
    words = F.regexp_extract_all(F.array_join(lines, " "), F.lit(WORD), F.lit(0))
    return bind(words, lambda ws: _hashed(F.transform(
        F.slice(ws, WINDOW, F.size(ws)), lambda w, i: F.array_join(F.slice(ws, i + 1, WINDOW), " ")), False))


def _by_level(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level`` and its ``lines``."""
    return rows.select("conv_id", "turn", F.explode(_levels(F.col("text"))).alias("at")).select("conv_id", "turn", "at.*")


def _unclear(rows: DataFrame, left: DataFrame) -> DataFrame:
    """The levels in ``left``, and what the messages of their conversations wrote themselves."""
    levels = _by_level(rows.join(left.select("conv_id").distinct(), "conv_id", "left_semi"))
    return levels.join(left.withColumn("left", F.lit(True)), ["conv_id", "turn", "level"], "left").where("level = 0 or left")


def _origins(levels: DataFrame, runs: Column) -> DataFrame:
    """Each quoted run with ``origin``, the latest earlier turn that wrote it, null if none did."""
    rows = levels.select("conv_id", "turn", "level", F.explode(runs).alias("run")).select("conv_id", "turn", "level", "run.*")
    # A running maximum: a frequent run finds one message and not all, in one pass over its rows.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("origin", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
    return stored(found.where("level > 0"), "origins")


def without_quotes(text: Column, hashes: Column, levels: Column) -> Column:
    """The text without lines whose hash or level was found elsewhere, and without empty quotations if any was."""
    found = lambda line: F.when(
        line.rlike(r"[\p{L}\p{N}]"), F.array_contains(hashes, F.xxhash64(_bare(line))) | F.array_contains(levels, _level(line))
    ).otherwise((F.size(hashes) > 0) | (F.size(levels) > 0))
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: (_level(line) == 0) | ~found(line)), "\n"))


def thread_starts(replies: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``thread``, the turn at the end of its chain of ``origin`` turns.

    Every message answers one earlier message at most. Chains are followed
    within pieces of a conversation first. Only the turns at which chains enter
    another piece take part in the joins after that, each of which doubles the
    number of pieces looked back.
    """
    size = PIECE

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column("steps")
            turn, origin = (c.to_numpy() for c in steps.flatten().flatten())
            piece = np.repeat(np.arange(batch.num_rows), steps.value_lengths().to_numpy())
            place, wanted = piece * size + turn % size, piece * size + origin % size
            at = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
            above = np.where((origin // size == turn // size) & (place[at] == wanted), at, np.arange(len(place)))
            while not np.array_equal(above, above[above]):
                above = above[above]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(piece)), pa.array(turn), pa.array(origin[above])], ["conv_id", "turn", "thread"])

    piece = lambda turn: F.floor(F.col(turn) / size)
    steps = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("bigint"), F.col("origin").cast("bigint"))))
    pieces = replies.groupBy("conv_id", piece("turn").alias("piece")).agg(steps.alias("steps")).select("conv_id", "steps")
    kind = replies.schema["conv_id"].dataType.simpleString()
    found = stored(pieces.mapInArrow(follow, f"conv_id {kind}, turn bigint, thread bigint"), "threads")

    entered = found.where(piece("thread") != piece("turn")).select("conv_id", F.col("thread").alias("turn")).distinct()
    entries = stored(found.join(entered, ["conv_id", "turn"], "left_semi").withColumn("moved", F.lit(True)), "entries")
    onward = lambda: entries.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"))
    while not entries.where("moved").isEmpty():
        entries = stored(entries.join(onward(), ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("next", "thread").alias("thread"), F.col("next").isNotNull().alias("moved")), "entries")
    return found.join(onward(), ["conv_id", "thread"], "left").select("conv_id", "turn", F.coalesce("next", "thread").alias("thread"))


def in_reply_order(linked: DataFrame) -> DataFrame:
    """Adds ``position``, from 1, by thread and turn; long conversations are numbered in pieces."""
    placed = linked.withColumn("piece", F.floor(F.col("turn") / PIECE))
    piece = ["conv_id", "thread", "piece"]
    before = Window.partitionBy("conv_id").orderBy("thread", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*piece).count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in piece]
    within = F.row_number().over(Window.partitionBy(*[f"l.{c}" for c in piece]).orderBy("turn"))
    joined = placed.alias("l").join(sizes.alias("r"), same[0] & same[1] & same[2])
    return joined.select(*[f"l.{c}" for c in linked.columns], (F.col("before") + within).alias("position"))


def link(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: ``conv_id``, ``position``, ``turn``, ``role``, ``reply_to``, ``thread`` and ``text``.

    ``reply_to`` is the earlier turn that most text quoted once comes from (the
    later one of equals), null if there is none; ``thread`` is the turn that the
    chain of replies starts with. Long runs outweigh frequent short ones, since
    each counts by the square of its length. A message whose answered message is
    missing has no ``reply_to``, but joins the thread of what it quotes more
    deeply. By ``position``, every message follows the one it answers.

    ``text`` has no quotations of the conversation's own messages. A passage that
    was wrapped anew is dropped if half of its word windows or more were found.
    Null texts stay null; messages with a null turn are kept unlinked, ahead of
    the others. Messages that repeat a turn share its links.
    """
    rows = messages.select("conv_id", "turn", "role", "text")
    known = rows.where("conv_id is not null and turn is not null")
    turn, level = ["conv_id", "turn"], ["conv_id", "turn", "level"]
    by_level = _origins(_by_level(known), _whole(F.col("lines")))
    complete = by_level.groupBy(*level).agg(F.every(F.col("origin").isNotNull()).alias("complete"))
    partial = stored(complete.where("not complete").select(*level), "partial")
    by_line = _origins(_unclear(known, partial), _line_runs(F.col("lines")))
    changed = stored(by_line.where("line and origin is null").select(*level).distinct(), "changed")
    by_words = _origins(_unclear(known, changed), _word_runs(F.col("lines")))
    found = by_level.union(by_line).union(by_words).where("origin is not null")
    votes = found.groupBy("conv_id", "turn", "level", "origin").agg(F.sum(F.col("length").cast("double") ** 2).alias("votes"))
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "votes", "origin"))
    nearest = stored(votes.groupBy("conv_id", "turn").agg(best.alias("best")).select(
        "conv_id", "turn", F.col("best.origin").alias("origin"), (F.col("best.nearness") == -1).alias("direct")), "replies")

    known_lines = by_line.where("line and origin is not null").select(*turn, "hash", F.lit(None).cast("int").alias("level"))
    half = F.avg(F.col("origin").isNotNull().cast("int")) >= 0.5
    known_levels = complete.where("complete").union(by_words.groupBy(*level).agg(half.alias("half")).where("half"))
    quoted = known_lines.union(known_levels.select(*turn, F.lit(None).cast("bigint"), "level")).groupBy(*turn).agg(
        F.collect_set("hash").alias("hashes"), F.collect_set("level").alias("levels"))
    replies = nearest.select(*turn, F.when(F.col("direct"), F.col("origin")).alias("reply_to")).join(thread_starts(nearest), turn)
    text = F.when(F.col("hashes").isNull(), F.col("text")).otherwise(without_quotes(F.col("text"), F.col("hashes"), F.col("levels")))
    linked = rows.join(replies, turn, "left").join(quoted, turn, "left").select(
        *turn, "role", "reply_to", F.coalesce("thread", "turn").alias("thread"), text.alias("text"))
    return in_reply_order(linked).select("conv_id", "position", "turn", "role", "reply_to", "thread", "text")
