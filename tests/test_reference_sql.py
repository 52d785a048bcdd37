"""Every job with reference SQL returns exactly the rows that SQL returns (as multisets)."""

import pytest
from compare import assert_same

from tapeline.plans import bars, live, messages, metrics, pipelines, prices, streams, ticks
from tapeline.session import fresh_dir
from tapeline.sources.tables import Tables

JOBS = [
    (metrics, "ticker_metrics"),
    (metrics, "metrics_documents"),
    (metrics, "first_open"),
    (metrics, "last_open"),
    (metrics, "ticker_totals"),
    (metrics, "growth_percent"),
    (metrics, "price_range_percent"),
    (metrics, "metrics_preview"),
    (metrics, "top_growth_tickers"),
    (metrics, "weekly_metrics"),
    (metrics, "daily_ticker_metrics"),
    (metrics, "metrics_by_week"),
    (metrics, "deduplicated_metrics"),
    (metrics, "universe_metrics"),
    (bars, "archive_scan"),
    (bars, "ticker_filter"),
    (bars, "universe_filter"),
    (bars, "date_range_filter"),
    (bars, "bar_history"),
    (bars, "company_types"),
    (bars, "company_enrich"),
    (bars, "bar_preview"),
    (bars, "bar_replay_report"),
    (bars, "bar_conflicts"),
    (bars, "ticker_type_changes"),
    (bars, "bar_archive_validate"),
    (bars, "archive_export"),
    (bars, "archive_by_date"),
    (bars, "bar_session_coverage"),
    (ticks, "tick_scan"),
    (ticks, "tick_per_minute"),
    (ticks, "latest_ticks"),
    (ticks, "investor_flow_daily"),
    (ticks, "late_tick_report"),
    (ticks, "tick_time_normalise"),
    (ticks, "session_minute"),
    (ticks, "previous_week"),
    (ticks, "current_monday"),
    (ticks, "daily_market_summary"),
    (ticks, "universe_return_correlation"),
    (ticks, "index_level_daily"),
    (prices, "trade_price_deviation"),
    (prices, "five_minute_bars"),
    (live, "live_minute_bars"),
    (live, "bar_trade_reconciliation"),
    (live, "trading_bursts"),
    (messages, "bar_version_history"),
    (messages, "payload_schema_drift"),
    (streams, "bar_ingest_lost_offsets"),
    (messages, "bar_archive_rebuild"),
    (messages, "duplicate_messages"),
    (messages, "decode_bars"),
    (messages, "decode_ticks_flat"),
    (messages, "bar_message_rejects"),
    (messages, "unwrap_double_encoded"),
    (messages, "message_time"),
    (messages, "tick_minute_mismatch"),
    (messages, "bar_time_normalise"),
    (messages, "decode_ticks_nested"),
    (streams, "bar_ingest_stream"),
    (streams, "bar_ingest_parquet"),
    (streams, "tick_ingest_flat_stream"),
    (streams, "stream_bar_metrics"),
    (streams, "dual_stream_session"),
    (pipelines, "end_to_end_weekly"),
    (pipelines, "weekly_bar_feed"),
    (messages, "encode_bar_messages"),
    (ticks, "encode_tick_messages"),
    (streams, "live_tick_feed"),
    (streams, "stream_tick_per_minute"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), data_dir, sql)


def test_metric_snapshot_job_matches_documents(spark, sf001):
    snapshot = metrics.metrics_index_snapshot(Tables(spark, sf001).bar_archive(), fresh_dir(spark, "test-snapshot"))
    assert_same(spark.read.parquet(snapshot), sf001, metrics.METRICS_DOCUMENTS_SQL)


@pytest.mark.parametrize("n", [3, 25])
def test_latest_ticks_with_larger_pages(spark, data_dir, n):
    sql = ticks.LATEST_TICKS_SQL.replace("WHERE rn <= 1", f"WHERE rn <= {n}")
    assert sql != ticks.LATEST_TICKS_SQL
    assert_same(ticks.latest_ticks(spark, data_dir, n=n), data_dir, sql)


def test_tick_fanout_matches_nested_decoding_sql(spark, data_dir):
    assert_same(streams.tick_fanout_stream(spark, data_dir), data_dir, messages.DECODE_TICKS_NESTED_SQL)
