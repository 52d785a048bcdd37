"""Declared schemas, used at every hop so that no job infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# One-minute price bar as published on the bar topic and stored in the archive.
BAR_FIELDS = ["time", "open", "high", "low", "close", "volume", "ticker", "companyType"]
BAR = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("open", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("close", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("companyType", T.StringType()),
    ]
)

# A trade as the tick table stores it.
TICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("investorType", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("averagePrice", T.DoubleType()),
        T.StructField("orderCount", T.IntegerType()),
        T.StructField("prevPriceChange", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# A trade inside a live tick message, as the JSON decoder reads it. The
# session minute and the date travel as text and are converted afterwards,
# because producers write the minute either as a number or as a string.
TICK_WIRE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("investorType", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("averagePrice", T.DoubleType()),
        T.StructField("orderCount", T.LongType()),
        T.StructField("prevPriceChange", T.DoubleType()),
        T.StructField("total_minutes", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

# The decoded trade record: the wire record with typed minute and date.
TICK_RECORD = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("investorType", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("averagePrice", T.DoubleType()),
        T.StructField("orderCount", T.LongType()),
        T.StructField("prevPriceChange", T.DoubleType()),
        T.StructField("total_minutes", T.IntegerType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
)

# A message-broker record, as a Kafka source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The coordinates that identify a broker record.
MESSAGE_ID = ["topic", "partition", "offset"]

COMPANY = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("companyType", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDEX_MEMBER = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("removed_on", T.DateType()),
    ]
)

# Per-ticker metrics, as computed.
METRICS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("companyType", T.StringType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("first_time", T.TimestampNTZType()),
        T.StructField("first_open_value", T.DoubleType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("end_open_value", T.DoubleType()),
        T.StructField("price_range_percent", T.DoubleType()),
        T.StructField("growth", T.DoubleType()),
    ]
)

# The search-index mapping of a metrics document: same fields, times as text
# 'yyyy-MM-dd HH:mm:ss'.
METRICS_DOCUMENT = T.StructType(
    [
        f if f.name not in ("first_time", "end_time") else T.StructField(f.name, T.StringType())
        for f in METRICS.fields
    ]
)

METRIC_KEYS = ["ticker", "companyType"]
