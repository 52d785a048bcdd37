"""Laws the jobs must keep: order and partitioning do not matter, thinning is idempotent,
merging snapshots equals recomputing, encoding round-trips."""

import os
from operator import itemgetter

from compare import normalised
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeline.operators import bars as B
from tapeline.operators import metrics as M
from tapeline.operators import ticks as K
from tapeline.plans import snapshots
from tapeline.schemas import BAR, BAR_FIELDS
from tapeline.session import fresh_dir
from tapeline.sources.tables import Tables


def test_metrics_ignore_row_order_and_partitioning(spark, odd):
    bars = Tables(spark, odd).bar_archive()
    base = normalised(M.ticker_metrics(bars).collect())
    shuffled = bars.repartition(7).orderBy(F.rand(11))
    assert normalised(M.ticker_metrics(shuffled).collect()) == base
    assert normalised(M.ticker_metrics(bars.coalesce(1)).collect()) == base


def test_totals_combine_over_splits(spark, odd):
    bars = Tables(spark, odd).bar_archive()
    parts = bars.randomSplit([0.3, 0.7], seed=5)
    combined = (
        M.ticker_totals(parts[0])
        .unionByName(M.ticker_totals(parts[1]))
        .groupBy("ticker", "companyType")
        .agg(F.sum("total_volume").alias("total_volume"), F.max("max_high").alias("max_high"),
             F.min("min_low").alias("min_low"))
    )
    assert normalised(combined.collect()) == normalised(M.ticker_totals(bars).collect())


def test_state_from_published_metrics_merges_exactly(spark, odd):
    bars = Tables(spark, odd).bar_archive()
    a, b = bars.randomSplit([0.6, 0.4], seed=1)
    state = M.state_from_metrics(M.ticker_metrics(a)).unionByName(M.state_from_metrics(M.ticker_metrics(b)))
    merged = M.finish_state(M.merge_states(state))
    assert normalised(merged.collect()) == normalised(M.ticker_metrics(bars).collect())


def test_tick_thinning_is_idempotent(spark, odd):
    ticks = Tables(spark, odd).ticks()
    once = K.tick_per_minute(ticks)
    again = K.tick_per_minute(once.withColumn("received_at", F.current_timestamp()))
    assert normalised(again.collect()) == normalised(once.collect())


def test_bar_messages_round_trip(spark, odd):
    bars = Tables(spark, odd).bar_archive()
    encoded = B.encode_bar_messages(bars)
    schema = "array<struct<time:string,open:bigint,high:bigint,low:bigint,close:bigint,volume:bigint," \
             "ticker:string,companyType:string>>"
    decoded = encoded.select(F.explode(F.from_json("value", schema)).alias("b")).select("b.*")
    from tapeline.functions.times import bar_time, format_bar_time

    expected = bars.where(F.col("ticker").isNotNull() & bar_time("time").isNotNull()).withColumn(
        "time", format_bar_time(bar_time("time"))
    )
    assert normalised(decoded.collect()) == normalised(expected.select(*BAR_FIELDS).collect())


prices = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
minutes = st.sampled_from(["2024-01-08 09:15:00", "2024-01-08 09:16:00", "2024-01-09", "bad", None])
bar_rows = st.lists(
    st.tuples(minutes, prices, prices, prices, prices, st.one_of(st.none(), st.integers(0, 10**9)),
              st.sampled_from(["A", "B", None]), st.sampled_from(["X", "Y ", None])),
    min_size=0,
    max_size=30,
)


def _brute_metrics(rows):
    import datetime as dt

    def parse(t):
        if t is None or t == "bad":
            return None
        return dt.datetime.fromisoformat(t if len(t) > 10 else t + " 00:00:00")

    groups = {}
    for r in rows:
        if r[6] is None or r[7] is None:
            continue
        groups.setdefault((r[6], r[7]), []).append((parse(r[0]), *r[1:6]))
    out = []
    for (tk, ct), g in groups.items():
        vols = [x[5] for x in g if x[5] is not None]
        highs = [x[2] for x in g if x[2] is not None]
        lows = [x[3] for x in g if x[3] is not None]
        times = [x[0] for x in g if x[0] is not None]
        first = min(times) if times else None
        end = max(times) if times else None

        def open_at(t):
            opens = [x[1] for x in g if x[0] == t and x[1] is not None]
            return min(opens) if (t is not None and opens) else None

        out.append((tk, ct, sum(vols) if vols else None, max(highs) if highs else None,
                    min(lows) if lows else None, first, open_at(first), end, open_at(end)))
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None)
@given(bar_rows)
def test_metric_state_matches_brute_force(spark, rows):
    from tapeline.functions.ordering import open_from_end_key, open_from_first_key

    df = spark.createDataFrame(rows, BAR)
    state = M.metric_state(M.with_bar_time(M.non_null_keys(df)))
    got = state.select(
        "ticker", "companyType", "total_volume", "max_high", "min_low",
        "first_time", open_from_first_key(F.col("first_key")), "end_time", open_from_end_key(F.col("end_key")),
    )
    by_group = itemgetter(0, 1)
    assert sorted((tuple(r) for r in got.collect()), key=by_group) == sorted(_brute_metrics(rows), key=by_group)


def test_archive_export_writes_exactly_n_files(spark, sf001):
    from tapeline.sinks.files import export_archive

    bars = Tables(spark, sf001).bar_archive()
    for n in (1, 3):
        target = fresh_dir(spark, "test-export")
        export_archive(bars, target, n)
        files = [f for f in os.listdir(target) if f.startswith("part-")]
        assert len(files) == n
        assert spark.read.schema(BAR).json(target).count() == bars.count()


def test_archive_by_date_has_one_folder_per_day(spark, sf001):
    from tapeline.sinks.files import write_by_trade_date

    bars = Tables(spark, sf001).bar_archive()
    target = fresh_dir(spark, "test-by-date")
    write_by_trade_date(bars, target)
    folders = {f for f in os.listdir(target) if f.startswith("trade_date=")}
    days = B.with_trade_date(bars).select("trade_date").distinct().count()
    assert len(folders) == days


def test_published_tick_messages_decode_to_the_thinned_trades(spark, sf001):
    from tapeline.plans import ticks as tick_jobs

    published = tick_jobs.encode_tick_messages(spark, sf001)
    schema = "array<struct<ticker:string,time:string,orderType:string,investorType:string,volume:bigint," \
             "averagePrice:double,orderCount:int,prevPriceChange:double,total_minutes:int,trade_date:date,seq:bigint>>"
    decoded = published.select("key", "trade_date", F.posexplode(F.from_json("value", schema)).alias("i", "t"))
    assert decoded.where((F.col("key") != F.col("t.ticker")) | (F.col("trade_date") != F.col("t.trade_date"))).count() == 0
    rows = decoded.select("t.*")
    thinned = K.tick_per_minute(Tables(spark, sf001).ticks())
    cols = ["ticker", "trade_date", "total_minutes", "seq", "time", "volume", "averagePrice", "orderCount"]
    assert normalised(rows.select(*cols).collect()) == normalised(thinned.select(*cols).collect())
    newest_first = decoded.groupBy("key", "trade_date").agg(
        F.sort_array(F.collect_list(F.struct("i", "t.total_minutes"))).alias("a"))
    for r in newest_first.collect():
        minutes = [x[1] for x in r.a]
        assert minutes == sorted(minutes, reverse=True)


trade_times = st.sampled_from(["09:15:00", "9:15:30", "09:15:30", "09:16:01", "10:00:59", "25:00:00", "", None,
                               "10:01:02.500", "14:45:59"])
trade_rows = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from(["A", "B"]), st.sampled_from([0, 1]), trade_times,
              st.one_of(st.none(), st.integers(0, 10**6))),
    min_size=0,
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(trade_rows)
def test_thinning_matches_brute_force(spark, rows):
    import datetime as dt
    import re

    from tapeline.schemas import TICK

    # Made-up trades; a repeated seq repeats the whole row, as copies do.
    by_seq = {}
    for seq, ticker, day, time, volume in rows:
        by_seq.setdefault(seq, (seq, ticker, dt.date(2024, 1, 8 + day), time, "BUY", "RETAIL", volume, 1.0, 1, 0.0,
                                dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)))
    data = [by_seq[seq] for seq, *_ in rows]
    got = K.tick_per_minute(spark.createDataFrame(data, TICK)).select("ticker", "trade_date", "total_minutes", "seq")
    best = {}
    for r in data:
        t = r[3]
        if t is None or not re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
            continue
        h, m, s = (int(x) for x in t.split(":"))
        key = (r[1], r[2], h * 60 + m - 555)
        rank = (h * 3600 + m * 60 + s, r[0])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[0])
    expected = sorted((*k, v[1]) for k, v in best.items())
    assert sorted(tuple(x) for x in got.collect()) == expected


@settings(max_examples=20, deadline=None)
@given(trade_rows, st.integers(1, 5))
def test_latest_pages_match_brute_force(spark, rows, n):
    import datetime as dt
    import re

    from tapeline.schemas import TICK

    # Made-up trades; a repeated seq repeats the whole row, as copies do.
    by_seq = {}
    for seq, ticker, day, time, volume in rows:
        by_seq.setdefault(seq, (seq, ticker, dt.date(2024, 1, 8 + day), time, "BUY", "RETAIL", volume, 1.0, 1, 0.0,
                                dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)))
    data = [by_seq[seq] for seq, *_ in rows]
    got = K.latest_ticks(spark.createDataFrame(data, TICK), n).select("ticker", "rank", "seq")
    per_ticker = {}
    for r in by_seq.values():
        t = r[3]
        if t is None or not re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
            continue
        h, m, s = (int(x) for x in t.split(":"))
        per_ticker.setdefault(r[1], []).append(((r[2], h * 3600 + m * 60 + s, r[0]), r[0]))
    expected = []
    for ticker, trades in per_ticker.items():
        for rank, (_, seq) in enumerate(sorted(trades, reverse=True)[:n], 1):
            expected.append((ticker, rank, seq))
    assert sorted(tuple(x) for x in got.collect()) == sorted(expected)
