"""Trade (tick) operators: thinning, latest pages, flows, sizes and delays.

Repeated trades are exact copies that share a ``seq``. Operators that must
count each trade once either de-duplicate on the few columns they need
(``distinct`` is a hash aggregate keyed by ``seq``, so a hot ticker spreads
over every task) or rank by ``seq`` so that copies collapse by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.ordering import trade_key
from tapeline.functions.payloads import encode_records
from tapeline.functions.times import (
    clock_seconds,
    exchange_instant,
    minute_of_session,
    normalise_tick_time,
    session_minute,
    tick_time_valid,
    week_monday,
)
from tapeline.operators.joins import join_dimension

TICK_OUTPUT = [
    "ticker",
    "trade_date",
    "total_minutes",
    "seq",
    "time",
    "orderType",
    "investorType",
    "volume",
    "averagePrice",
    "orderCount",
    "prevPriceChange",
]


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Trades whose time is valid ``H:mm:ss`` text, with ``_secs`` (seconds of day) added.

    The time text is checked once here; later columns derive from ``_secs``
    or pad the text, with no second pattern match.
    """
    return ticks.where(tick_time_valid("time")).withColumn("_secs", clock_seconds("time"))


def _padded_time() -> Column:
    return F.lpad("time", 8, "0")


def tick_per_minute(ticks: DataFrame) -> DataFrame:
    """One trade per (ticker, trade_date, session minute): the latest, ties by largest ``seq``.

    The kept row is a sample, volume is not summed. Copies of a trade share
    its time and ``seq``, so whichever copy ranks first is the trade itself.
    A ``row_number() = 1`` filter lets Spark keep only each minute's best row
    per partition before the shuffle.
    """
    timed = valid_trades(ticks).withColumn("total_minutes", minute_of_session(F.col("_secs")))
    w = Window.partitionBy("ticker", "trade_date", "total_minutes").orderBy(F.col("_secs").desc(), F.col("seq").desc())
    kept = timed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.withColumn("time", _padded_time()).select(*TICK_OUTPUT)


def latest_ticks(ticks: DataFrame, n: int = 1) -> DataFrame:
    """Each ticker's ``n`` newest trades by date, time and ``seq``, rank 1 the newest.

    ``dense_rank`` gives copies of a trade one rank, so the window keeps at
    most ``n`` trades (and their copies) per ticker, and Spark applies that
    limit per partition before the shuffle; the few survivors are then
    de-duplicated.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc(), F.col("_secs").desc(), F.col("seq").desc())
    top = valid_trades(ticks).withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return (
        top.select(
            "ticker",
            F.col("rank").cast("int").alias("rank"),
            "seq",
            "trade_date",
            _padded_time().alias("time"),
            "orderType",
            "investorType",
            "volume",
            "averagePrice",
            "orderCount",
            "prevPriceChange",
        )
        .distinct()
    )


def investor_flow_daily(ticks: DataFrame) -> DataFrame:
    """Trades and traded volume per ticker, day, investor segment and order side."""
    keys = ["ticker", "trade_date", "investorType", "orderType"]
    trades = ticks.select("seq", *keys, "volume").distinct()
    return trades.groupBy(*keys).agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"))


def volume_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per ticker, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per ticker, so partial
    sketches are combined across tasks and a hot ticker costs no more than
    its rows. With ``accuracy`` 10,000 a returned value's rank is within
    N / 10,000 of the asked rank.
    """
    trades = ticks.where(F.col("volume").isNotNull()).select("seq", "ticker", "volume").distinct()
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    out = trades.groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return out.select(
        "ticker",
        "trades",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_tickers_daily(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of tickers that traded each day (HyperLogLog++), and the exact row count."""
    return ticks.groupBy("trade_date").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"), F.count(F.lit(1)).alias("trades")
    )


def late_trades(ticks: DataFrame, allowed_delay_seconds: int = 600) -> DataFrame:
    """Trades that reached the store more than the allowed delay after they happened.

    ``event_time`` is the local wall-clock time; its instant is taken at the
    exchange's UTC offset and compared with ``received_at``.
    """
    local = F.timestamp_add("SECOND", F.col("_secs"), F.col("trade_date").cast("timestamp_ntz"))
    timed = valid_trades(ticks).withColumn("event_time", local)
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros(exchange_instant("event_time"))) / F.lit(1_000_000)
    ).cast("long")
    late = timed.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > allowed_delay_seconds)
    return late.select("seq", "ticker", "event_time", "received_at", "delay_seconds").distinct()


def time_text_report(ticks: DataFrame) -> DataFrame:
    """Each distinct non-null trade time text with its normalised form and session minute."""
    raw = ticks.where(F.col("time").isNotNull()).select(F.col("time").alias("raw")).distinct()
    return raw.select(
        "raw", normalise_tick_time("raw").alias("normalised"), session_minute("raw").alias("total_minutes")
    )


def as_of_weeks(ticks: DataFrame) -> DataFrame:
    """Distinct trading dates, used as as-of dates for the weekly calendar."""
    return ticks.select(F.col("trade_date").alias("as_of")).where(F.col("as_of").isNotNull()).distinct()


def previous_week_table(dates: DataFrame) -> DataFrame:
    """For each as-of date: Monday and Sunday of the week before its week."""
    start = F.date_sub(week_monday("as_of"), 7)
    return dates.select("as_of", start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def current_monday_table(dates: DataFrame) -> DataFrame:
    """For each as-of date: its own week's Monday, as a one-day range."""
    monday = week_monday("as_of")
    return dates.select("as_of", monday.alias("week_start"), monday.alias("week_end"))


def encode_tick_messages(thinned: DataFrame) -> DataFrame:
    """One keyed JSON message per (ticker, trade_date) of thinned trades, newest first.

    A message holds at most one trade per session minute of one day, so its
    size is bounded by the session length.
    """
    element = F.struct(
        "total_minutes",
        "ticker",
        "time",
        "orderType",
        "investorType",
        "volume",
        "averagePrice",
        "orderCount",
        "prevPriceChange",
        "trade_date",
        "seq",
    )
    grouped = thinned.groupBy("ticker", "trade_date").agg(F.sort_array(F.collect_list(element), False).alias("_t"))
    fields = [
        "ticker",
        "time",
        "orderType",
        "investorType",
        "volume",
        "averagePrice",
        "orderCount",
        "prevPriceChange",
        "total_minutes",
        "trade_date",
        "seq",
    ]
    records = F.transform("_t", lambda t: F.struct(*[t[f].alias(f) for f in fields]))
    return grouped.select(F.col("ticker").alias("key"), "trade_date", encode_records(records).alias("value"))


def latest_page(ticks: DataFrame, page_size: int) -> DataFrame:
    """The newest ``page_size`` trades of every ticker (the live feed's poll), copies collapsed."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc(), F.col("_secs").desc(), F.col("seq").desc())
    top = valid_trades(ticks).withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= page_size)
    return top.drop("_rank", "_secs").distinct()


def _last_price(priced: Column) -> Column:
    """Aggregate: the price of the latest trade (by time, then ``seq``) with a valid time among the ``priced`` ones."""
    return F.max_by("averagePrice", F.when(tick_time_valid("time") & priced, trade_key(clock_seconds("time"), F.col("seq"))))


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Closing price, change from the last day with one, volume, value and average price per ticker and day.

    Copies of a trade count once. Trades without a valid time count towards
    everything but the price.
    """
    trades = ticks.select("seq", "ticker", "trade_date", "time", "volume", "averagePrice").distinct()
    value = F.col("averagePrice") * F.col("volume")
    days = trades.groupBy("ticker", "trade_date").agg(
        _last_price(F.col("averagePrice").isNotNull()).alias("last_price"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.sum(value).alias("traded_value"),
        F.sum(F.when(value.isNotNull(), F.col("volume"))).alias("_valued"),
    )
    earlier = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("previous_price", F.last("last_price", ignorenulls=True).over(earlier))
    change = F.try_divide(F.col("last_price") - F.col("previous_price"), F.col("previous_price")) * 100
    return days.select(
        "ticker", "trade_date", "last_price", "previous_price", change.alias("change_percent"), "trades", "volume",
        "traded_value", F.try_divide("traded_value", "_valued").alias("average_price"),
    )


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Per ticker and day ``change``, the last price against that of the latest earlier day with one, less 1."""
    traded = ticks.where(tick_time_valid("time") & (F.col("averagePrice") > 0))
    prices = traded.groupBy("ticker", "trade_date").agg(_last_price(F.lit(True)).alias("price"))
    before = F.lag("price").over(Window.partitionBy("ticker").orderBy("trade_date"))
    return prices.select("ticker", "trade_date", (F.col("price") / before - 1).alias("change")).where(F.col("change").isNotNull())


def index_levels(ticks: DataFrame, members: DataFrame) -> DataFrame:
    """Daily level of each index, from 100: its members of the day weigh the same, as they join and leave.

    Trades shrink to one return per ticker and day before they meet the index rows.
    """
    listed = members.select("index_code", "ticker", "added_on", "removed_on").distinct()
    inside = (F.col("added_on") <= F.col("trade_date")) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("trade_date")))
    held = join_dimension(daily_returns(ticks), listed, on="ticker", how="inner").where(inside)
    once = held.select("index_code", "ticker", "trade_date", "change").distinct()
    days = once.groupBy("index_code", "trade_date").agg(F.count("*").alias("members"), F.avg("change").alias("change"))
    so_far = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("index_code", "trade_date", "members", (F.product(1 + F.col("change")).over(so_far) * 100).alias("level"))


def return_correlation(ticks: DataFrame, members: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for each two ``members`` with two common days or more.

    Trades shrink to one price per member and day before members are paired,
    so the pairing grows with the index and its days, not with trading.
    Correlation is null where either member's returns are all equal.
    """
    returns = daily_returns(join_dimension(ticks, members.select("ticker").distinct(), on="ticker", how="left_semi"))
    one, other = (returns.select("trade_date", F.col("ticker").alias(f"ticker_{x}"), F.col("change").alias(x)) for x in "ab")
    pairs = one.join(other, "trade_date").where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    together = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.agg(F.count(F.lit(1)).alias("days"), F.when(varies, together).alias("correlation")).where("days >= 2")
