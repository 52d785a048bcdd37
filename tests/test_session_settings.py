"""Results do not depend on the session time zone or ANSI mode.

Local bar and trade times are parsed and formatted without a zone, so a
session in a zone with daylight saving (whose spring gap falls inside the
stored trading weeks) and without ANSI mode gives the same rows.
"""

import pytest
from compare import assert_same

from tapeline.plans import bars, metrics, ticks

JOBS = [
    (metrics, "ticker_metrics"),
    (metrics, "daily_ticker_metrics"),
    (metrics, "metrics_documents"),
    (bars, "bar_history"),
    (bars, "archive_by_date"),
    (ticks, "tick_per_minute"),
    (ticks, "late_tick_report"),
    (ticks, "previous_week"),
]


@pytest.fixture
def other_session_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_in_another_zone_without_ansi(other_session_settings, sf001, module, name):
    spark = other_session_settings
    assert_same(getattr(module, name)(spark, sf001), sf001, getattr(module, name.upper() + "_SQL"))


def test_times_inside_a_daylight_saving_gap_are_kept(other_session_settings):
    from tapeline.functions import times

    spark = other_session_settings
    # A wall-clock time that does not exist in New York (clocks jump from 02:00 to 03:00).
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10T02:30:00.500",)], "t string")
    got = [r.n for r in df.select(times.normalise_bar_time("t").alias("n")).collect()]
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00"]
