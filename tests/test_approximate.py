"""Approximate aggregates stay inside their stated error against exact answers."""

from collections import defaultdict

import pyarrow.parquet as pq

from tapeline.plans import ticks


def _distinct_trades(path):
    rows = pq.read_table(path, columns=["seq", "ticker", "trade_date", "volume"]).to_pylist()
    return list({r["seq"]: r for r in rows}.values()), rows


def test_volume_quantiles_within_rank_band(spark, data_dir):
    trades, _ = _distinct_trades(f"{data_dir}/ticks.parquet")
    by_ticker = defaultdict(list)
    for t in trades:
        if t["volume"] is not None:
            by_ticker[t["ticker"]].append(t["volume"])
    got = {r.ticker: r for r in ticks.tick_volume_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_ticker)
    for tk, vols in by_ticker.items():
        vols.sort()
        n = len(vols)
        r = got[tk]
        assert r.trades == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vols) if x == v]
            band = max(1, 0.01 * n)
            assert ranks and any(abs(k - q * n) <= band for k in ranks), (tk, q, v)


def test_distinct_tickers_within_error(spark, data_dir):
    _, rows = _distinct_trades(f"{data_dir}/ticks.parquet")
    exact_t, exact_n = defaultdict(set), defaultdict(int)
    for r in rows:
        exact_t[r["trade_date"]].add(r["ticker"])
        exact_n[r["trade_date"]] += 1
    got = {r.trade_date: r for r in ticks.approx_distinct_tickers_daily(spark, data_dir).collect()}
    assert set(got) == set(exact_n)
    for d, r in got.items():
        exact = len(exact_t[d])
        assert abs(r.tickers - exact) <= max(1, 0.05 * exact)
        assert r.trades == exact_n[d]
