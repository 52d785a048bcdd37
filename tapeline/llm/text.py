"""Shared pieces of the text operators: what a word is, and documents with defined columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SEPARATORS = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for empty or blank text."""
    return F.array_remove(F.split(text, f"[{SEPARATORS}]+"), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, for use inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def unused_name(frame: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``frame`` does not have yet (names ignore case)."""
    taken = {c.lower() for c in frame.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def running_totals(values: Column, block: int = 512) -> Column:
    """Running totals of an array of bigint.

    Appending to an array copies it, so totals are built block by block and then
    shifted by the total of the blocks before: long arrays stay cheap.
    """

    def totals(xs: Column) -> Column:
        none = F.array().cast("array<bigint>")
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(xs, none, lambda done, x: F.concat(done, F.array(last(done) + x)))

    count = F.ceil(F.size(values) / block).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda b: totals(F.slice(values, b * block + 1, block)))
    last = lambda xs: F.get(xs, F.size(xs) - 1)
    shifted = lambda bs: bind(totals(F.transform(bs, last)), lambda sums: F.flatten(F.transform(
        bs, lambda xs, i: F.transform(xs, lambda x: x + F.coalesce(F.get(sums, i - 1), F.lit(0))))))
    return bind(blocks, shifted)
