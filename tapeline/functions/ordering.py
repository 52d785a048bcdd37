"""Sortable keys that let one hash aggregate find the open at the first and last time.

A metric needs, per group, the smallest non-null open among the bars at the
group's earliest (or latest) time. ``min(struct(time, open))`` states that
directly, but a struct aggregation buffer forces Spark onto a sort-based
aggregate, which sorts every input partition. Instead each bar gets one
``DECIMAL(38,0)`` key whose numeric order is the order we want; ``min`` and
``max`` of a decimal run in the hash aggregate with map-side combining, so a
group (however hot) reaches the shuffle as a single partial row, and the key
merges exactly across partial results and incremental updates.

Key layout: ``seconds * 10^20 + low`` where ``seconds`` is the time in whole
seconds since 0001-01-01 and ``low`` (< 10^20) encodes the open:

* first key: ``open + 2^63`` for a non-null open, ``10^20 - 1`` for a null
  open, so ``min`` prefers the earliest time, then a non-null open, then the
  smallest one;
* end key: ``2^64 - (open + 2^63)`` for a non-null open, ``0`` for a null open,
  so ``max`` prefers the latest time, then a non-null open, then the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.times import epoch_seconds_ntz

_KEY_TYPE = "decimal(38,0)"
_SHIFT = 10**20
_HALF = 2**63
_NULL_FIRST = _SHIFT - 1
# Seconds from 0001-01-01 to 1970-01-01, so that every key is non-negative.
_EPOCH_OFFSET = 62135596800


def _dec(value: int) -> Column:
    return F.lit(str(value)).cast(_KEY_TYPE)


def _seconds(ts: Column) -> Column:
    return (epoch_seconds_ntz(ts) + _EPOCH_OFFSET).cast(_KEY_TYPE)


def first_open_key(ts: Column, open_: Column) -> Column:
    """Key whose ``min`` picks the earliest time and the smallest non-null open there."""
    low = F.when(open_.isNull(), _dec(_NULL_FIRST)).otherwise(open_.cast(_KEY_TYPE) + _dec(_HALF))
    return F.when(ts.isNotNull(), _seconds(ts) * _dec(_SHIFT) + low)


def end_open_key(ts: Column, open_: Column) -> Column:
    """Key whose ``max`` picks the latest time and the smallest non-null open there."""
    low = F.when(open_.isNull(), _dec(0)).otherwise(_dec(2 * _HALF) - (open_.cast(_KEY_TYPE) + _dec(_HALF)))
    return F.when(ts.isNotNull(), _seconds(ts) * _dec(_SHIFT) + low)


def open_from_first_key(key: Column) -> Column:
    """The open stored in a first key (null for a null key or a null open)."""
    low = F.pmod(key, _dec(_SHIFT))
    return F.when(low != _dec(_NULL_FIRST), (low - _dec(_HALF)).cast("long"))


def open_from_end_key(key: Column) -> Column:
    """The open stored in an end key (null for a null key or a null open)."""
    low = F.pmod(key, _dec(_SHIFT))
    return F.when(low != _dec(0), (_dec(_HALF) - low).cast("long"))


def trade_key(seconds: Column, seq: Column) -> Column:
    """Key that orders a day's trades by second, then by trade number."""
    return seconds.cast(_KEY_TYPE) * _dec(_SHIFT) + seq.cast(_KEY_TYPE) + _dec(_HALF)


def time_from_key(key: Column) -> Column:
    """The time stored in a first or end key."""
    seconds = ((key - F.pmod(key, _dec(_SHIFT))) / _dec(_SHIFT)).cast("long")
    return F.timestamp_add("SECOND", seconds - _EPOCH_OFFSET, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
