"""Whole flows: the weekly bar feed and the weekly end-to-end run.

The weekly feed publishes last week's bars of every universe member, tagged
with its company type, as one keyed JSON message per ticker. The end-to-end
run then streams that topic into a fresh archive, computes the metrics over
the archive and replaces the metrics index with them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import bars as B
from tapeline.plans.metrics import metrics_index_snapshot
from tapeline.plans.streams import run_bar_ingest
from tapeline.plans.sql import BAR_MESSAGE_ELEMENT, BAR_MESSAGE_ORDER, BAR_TS, metrics_sql
from tapeline.session import fresh_dir
from tapeline.sinks.topic import publish, read_published
from tapeline.sources.tables import Tables, read_bar_archive

BAR_TOPIC = "bars_1m"


def week_before(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week before ``as_of``'s week (the date is an argument, never the clock)."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    start = d - dt.timedelta(days=d.weekday() + 7)
    return start, start + dt.timedelta(days=6)


def weekly_feed_messages(
    bars: DataFrame, companies: DataFrame, members: DataFrame, as_of: str | dt.date, index_code: str
) -> DataFrame:
    """Keyed messages of last week's bars of the index members, one per ticker, oldest bar first.

    A member without a company profile keeps its bars with a null type.
    """
    start, end = week_before(as_of)
    universe = B.index_members(members, index_code, as_of)
    week = B.date_range(B.universe_filter(bars, universe), start, end)
    tagged = B.company_enrich(week, B.company_types(companies))
    return B.encode_bar_messages(tagged, group_by_day=False)


def publish_weekly_feed(
    spark: SparkSession,
    data_dir: str,
    topic_target: str,
    as_of: str = "2026-03-18",
    index_code: str = "LEAD",
    fmt: str = "parquet",
    **publish_options,
) -> None:
    """Publish the weekly feed to the bar topic (Kafka, or a folder standing in for it)."""
    t = Tables(spark, data_dir)
    messages = weekly_feed_messages(t.bar_archive(), t.companies(), t.index_members(), as_of, index_code)
    publish(messages, BAR_TOPIC, target=topic_target, fmt=fmt, **publish_options)


def weekly_bar_feed(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-18", index_code: str = "LEAD"
) -> DataFrame:
    """Publish last week's universe bars as one message per ticker; return the published messages."""
    topic_dir = os.path.join(fresh_dir(spark, "weekly-feed"), "topic")
    publish_weekly_feed(spark, data_dir, topic_dir, as_of, index_code)
    return read_published(spark, topic_dir)


def end_to_end_weekly(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-18", index_code: str = "LEAD"
) -> DataFrame:
    """Publish the weekly feed, stream it into a new archive, compute metrics, replace the index.

    Returns the index contents afterwards: one metrics document per
    (ticker, company type).
    """
    root = fresh_dir(spark, "end-to-end")
    topic_dir = os.path.join(root, "topic")
    publish_weekly_feed(spark, data_dir, topic_dir, as_of, index_code)
    archive = run_bar_ingest(spark, topic_dir, os.path.join(root, "ingest"), dedupe=False)
    return spark.read.parquet(metrics_index_snapshot(read_bar_archive(spark, archive, fmt="json"), os.path.join(root, "index")))


# Reference SQL (DuckDB dialect) over the stored tables: the bars the weekly feed
# publishes for as-of date 2026-03-18 and index LEAD, and the index documents the
# end-to-end run leaves behind.
WEEKLY_FEED_BARS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, b.ticker, t.companyType
FROM (SELECT *, {BAR_TS} AS ts FROM bar_archive) b
LEFT JOIN (SELECT ticker, companyType FROM (SELECT ticker, companyType,
             row_number() OVER (PARTITION BY ticker ORDER BY profile_id) AS rn FROM companies) WHERE rn = 1) t
  ON b.ticker = t.ticker
WHERE b.ticker IN (SELECT ticker FROM index_members WHERE index_code = 'LEAD' AND added_on <= DATE '2026-03-18'
                   AND (removed_on IS NULL OR removed_on > DATE '2026-03-18'))
  AND ts >= DATE '2026-03-09' AND ts < DATE '2026-03-16'
"""
END_TO_END_WEEKLY_SQL = metrics_sql(documents=True, source=f"({WEEKLY_FEED_BARS_SQL})")
WEEKLY_BAR_FEED_SQL = f"""
SELECT ticker AS key, CAST(to_json(list({BAR_MESSAGE_ELEMENT} ORDER BY {BAR_MESSAGE_ORDER})) AS VARCHAR) AS value
FROM ({WEEKLY_FEED_BARS_SQL}) GROUP BY ticker
"""
