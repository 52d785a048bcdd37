"""Time handling for bars and trades, as zone-free Spark column expressions.

Bar times are local wall-clock text ``yyyy-MM-dd HH:mm:ss``; trade times are
local ``HH:mm:ss`` text with the date carried separately. Nothing here reads
the session time zone: parsing goes through zone-free casts to
``TIMESTAMP_NTZ`` and formatting through casts to string, so results do not
move when a cluster runs in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar time text: a date, optionally followed by 'T' or a space and a time of
# day, optionally with a fraction of a second.
BAR_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?)?\z"

# Trade time text: H:mm:ss or HH:mm:ss, hour 0-23, minute and second 00-59.
TICK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Start of the trading session, 09:15, in minutes after midnight.
SESSION_START_MINUTES = 9 * 60 + 15

# The exchange's offset from UTC, in hours (no daylight saving).
EXCHANGE_UTC_OFFSET_HOURS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_time(c: Column | str) -> Column:
    """Parse bar time text into ``TIMESTAMP_NTZ``.

    Accepts ``yyyy-MM-dd HH:mm:ss``, with ``T`` in place of the space, with a
    fraction of a second (dropped, not rounded) or a bare date (midnight).
    Anything else, including dates or times that do not exist, gives null.
    """
    c = _col(c)
    clock = F.when(F.length(c) >= 19, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00"))
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), clock)
    return F.when(c.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_bar_time(ts: Column | str) -> Column:
    """Write a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss`` without a zone shift."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def normalise_bar_time(c: Column | str) -> Column:
    """Bar time text rewritten as ``yyyy-MM-dd HH:mm:ss``; null when it does not parse."""
    return format_bar_time(bar_time(c))


def tick_time_valid(c: Column | str) -> Column:
    """True when trade time text is exactly ``H:mm:ss`` or ``HH:mm:ss``; never null."""
    return F.coalesce(_col(c).rlike(TICK_TIME_PATTERN), F.lit(False))


def _tick_parts(c: Column) -> tuple[Column, Column, Column]:
    hour = F.substring_index(c, ":", 1).cast("int")
    minute = F.substring(c, -5, 2).cast("int")
    second = F.substring(c, -2, 2).cast("int")
    return hour, minute, second


def clock_seconds(c: Column | str) -> Column:
    """Seconds after midnight of trade time text already known to be valid (no check)."""
    hour, minute, second = _tick_parts(_col(c))
    return hour * 3600 + minute * 60 + second


def minute_of_session(seconds: Column, session_start_minutes: int = SESSION_START_MINUTES) -> Column:
    """Session minute from seconds after midnight (seconds ignored)."""
    return (F.floor(seconds / 60) - F.lit(session_start_minutes)).cast("int")


def normalise_tick_time(c: Column | str) -> Column:
    """Valid trade time text as ``HH:mm:ss`` (two-digit hour); null when invalid."""
    c = _col(c)
    return F.when(tick_time_valid(c), F.lpad(c, 8, "0"))


def tick_seconds_of_day(c: Column | str) -> Column:
    """Seconds after midnight of a valid trade time; null when invalid."""
    c = _col(c)
    hour, minute, second = _tick_parts(c)
    return F.when(tick_time_valid(c), hour * 3600 + minute * 60 + second)


def session_minute(c: Column | str, session_start_minutes: int = SESSION_START_MINUTES) -> Column:
    """Whole minutes since the session start; negative before it, null when invalid.

    Seconds are ignored and no break is skipped: 09:00:00 gives -15, 09:15:59
    gives 0, 13:00:00 gives 225.
    """
    c = _col(c)
    hour, minute, _ = _tick_parts(c)
    return F.when(tick_time_valid(c), hour * 60 + minute - F.lit(session_start_minutes))


def trade_local_time(trade_date: Column | str, time: Column | str) -> Column:
    """Local wall-clock ``TIMESTAMP_NTZ`` of a trade: its date plus its valid time."""
    secs = tick_seconds_of_day(time)
    return F.timestamp_add("SECOND", secs, _col(trade_date).cast("timestamp_ntz"))


def whole_minute(ts: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` without its seconds, zone-free."""
    ts = _col(ts)
    return F.timestamp_add("SECOND", F.hour(ts) * 3600 + F.minute(ts) * 60, F.to_date(ts).cast("timestamp_ntz"))


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``, zone-free."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def exchange_instant(local_ts: Column | str, utc_offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """The UTC instant (``TIMESTAMP``) of an exchange-local wall-clock time."""
    return F.timestamp_seconds(epoch_seconds_ntz(local_ts) - utc_offset_hours * 3600)


def week_monday(d: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding date ``d``."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def previous_week(d: Column | str) -> tuple[Column, Column]:
    """Monday and Sunday of the week before ``d``'s week."""
    start = F.date_sub(week_monday(d), 7)
    return start, F.date_add(start, 6)


def day_range_predicate(ts: Column | str, start, end) -> Column:
    """``ts`` falls on a day from ``start`` to ``end``, both inclusive.

    Written as a half-open range on the timestamp so that it can be pushed to
    a scan and prune partitions.
    """
    ts = _col(ts)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)
