"""Reference SQL (DuckDB dialect) shared by the jobs' own SQL statements.

Each job module states, beside its code, SQL that computes the same result
over the stored tables registered as views under their names; the tests run
both and compare. These fragments keep the shared rules written once.
"""

from __future__ import annotations

# Bar time text parsed to a timestamp: 'yyyy-MM-dd HH:mm:ss', 'T' for the
# space, a dropped fraction or a bare date; anything else null.
BAR_TS = (
    "CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$') "
    "THEN try_strptime(substr(time, 1, 10) || ' ' || "
    "CASE WHEN length(time) >= 19 THEN substr(time, 12, 8) ELSE '00:00:00' END, '%Y-%m-%d %H:%M:%S') END"
)

# Trade time text valid as H:mm:ss or HH:mm:ss.
TICK_TIME_OK = "coalesce(regexp_matches(time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'), false)"
TICK_TIME_NORMALISED = f"CASE WHEN {TICK_TIME_OK} THEN lpad(time, 8, '0') END"
TICK_MINUTE = (
    f"CASE WHEN {TICK_TIME_OK} THEN CAST(split_part(time, ':', 1) AS INTEGER) * 60 "
    "+ CAST(split_part(time, ':', 2) AS INTEGER) - 555 END"
)
TICK_SECONDS = (
    f"CASE WHEN {TICK_TIME_OK} THEN CAST(split_part(time, ':', 1) AS INTEGER) * 3600 "
    "+ CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER) END"
)


def round2(expr: str) -> str:
    """Round a double to 2 places half away from zero on its shortest decimal text."""
    return f"round(CAST(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(38, 18)), 2)::DOUBLE"


def metrics_sql(
    where: str | None = None,
    extra_key: str | None = None,
    extra_name: str | None = None,
    distinct: bool = False,
    documents: bool = False,
    source: str = "bar_archive",
) -> str:
    """Per-ticker metrics over ``source`` with optional filter and extra grouping key."""
    conds = ["ticker IS NOT NULL", "companyType IS NOT NULL"]
    if where:
        conds.append(where)
    if extra_key:
        conds.append("ts IS NOT NULL")
    gk = extra_key or "NULL"
    first = "strftime(first_time, '%Y-%m-%d %H:%M:%S')" if documents else "first_time"
    end = "strftime(end_time, '%Y-%m-%d %H:%M:%S')" if documents else "end_time"
    extra_out = f", gk AS {extra_name}" if extra_key else ""
    return f"""
WITH src AS (
  SELECT {'DISTINCT' if distinct else ''} time, open, high, low, close, volume, ticker, companyType FROM {source}
), timed AS (
  SELECT *, {BAR_TS} AS ts FROM src
), b AS (
  SELECT *, {gk} AS gk FROM timed WHERE {' AND '.join(conds)}
), g AS (
  SELECT ticker, companyType, gk,
         CAST(sum(volume) AS BIGINT) AS total_volume,
         CAST(max(high) AS DOUBLE) AS max_high,
         CAST(min(low) AS DOUBLE) AS min_low,
         min(ts) AS first_time, max(ts) AS end_time
  FROM b GROUP BY ticker, companyType, gk
), fo AS (
  SELECT b.ticker, b.companyType, b.gk, CAST(min(b.open) AS DOUBLE) AS first_open_value
  FROM b JOIN g ON b.ticker = g.ticker AND b.companyType = g.companyType
                AND b.gk IS NOT DISTINCT FROM g.gk AND b.ts = g.first_time
  GROUP BY b.ticker, b.companyType, b.gk
), eo AS (
  SELECT b.ticker, b.companyType, b.gk, CAST(min(b.open) AS DOUBLE) AS end_open_value
  FROM b JOIN g ON b.ticker = g.ticker AND b.companyType = g.companyType
                AND b.gk IS NOT DISTINCT FROM g.gk AND b.ts = g.end_time
  GROUP BY b.ticker, b.companyType, b.gk
), m AS (
  SELECT g.*, fo.first_open_value, eo.end_open_value
  FROM g
  LEFT JOIN fo ON g.ticker = fo.ticker AND g.companyType = fo.companyType AND g.gk IS NOT DISTINCT FROM fo.gk
  LEFT JOIN eo ON g.ticker = eo.ticker AND g.companyType = eo.companyType AND g.gk IS NOT DISTINCT FROM eo.gk
)
SELECT ticker, companyType, total_volume, max_high, min_low,
       {first} AS first_time, first_open_value, {end} AS end_time, end_open_value,
       CASE WHEN first_open_value <> 0 THEN {round2('(max_high - min_low) / first_open_value * 100')} END
         AS price_range_percent,
       CASE WHEN first_open_value <> 0 THEN {round2('(end_open_value - first_open_value) / first_open_value * 100')} END
         AS growth{extra_out}
FROM m
"""


def _json_text(field: str) -> str:
    """A record field read as text: strings as they are, other values as their JSON text."""
    t = f"json_type(e, '$.{field}')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string(e, '$.{field}') "
        f"ELSE CAST(json_extract(e, '$.{field}') AS VARCHAR) END"
    )


def json_field(field: str, kind: str) -> str:
    """SQL reading one record field by the decoding rules (strict integers, numbers as text)."""
    t = f"json_type(e, '$.{field}')"
    if kind == "str":
        return _json_text(field)
    if kind == "long":
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(e, '$.{field}') AS BIGINT) END"
        )
    if kind == "double":
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(e, '$.{field}') AS DOUBLE) END"
        )
    if kind == "minutes":
        text = _json_text(field)
        return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "date":
        text = _json_text(field)
        shape = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
        return f"CASE WHEN regexp_full_match({text}, {shape}) THEN TRY_CAST({text} AS DATE) END"
    raise ValueError(kind)


BAR_JSON_FIELDS = [
    ("time", "str"), ("open", "long"), ("high", "long"), ("low", "long"),
    ("close", "long"), ("volume", "long"), ("ticker", "str"), ("companyType", "str"),
]
TICK_JSON_FIELDS = [
    ("ticker", "str"), ("time", "str"), ("orderType", "str"), ("investorType", "str"),
    ("volume", "long"), ("averagePrice", "double"), ("orderCount", "long"), ("prevPriceChange", "double"),
    ("total_minutes", "minutes"), ("trade_date", "date"), ("seq", "long"),
]


def decoded_payloads(table: str, text: str = "TRY(decode(value))") -> str:
    """CTEs ``payloads`` (each distinct record with its text and JSON type) and ``elements``.

    ``elements`` holds one row per array element (or the single object) of the
    records that decode, with its 1-based position, as JSON text ``e``.
    """
    return f"""
payloads AS (
  SELECT topic, "partition", "offset", key, value, t, CASE WHEN json_valid(t) THEN json_type(t) END AS jt
  FROM (SELECT DISTINCT topic, "partition", "offset", key, value, {text} AS t FROM {table})
), arrays AS (
  SELECT topic, "partition", "offset", CASE WHEN jt = 'ARRAY' THEN t ELSE '[' || t || ']' END AS a
  FROM payloads WHERE jt IN ('ARRAY', 'OBJECT')
), elements AS (
  SELECT topic, "partition", "offset", unnest(json_extract(a, '$[*]')) AS e,
         CAST(generate_subscripts(json_extract(a, '$[*]'), 1) AS INTEGER) AS position
  FROM arrays
)"""


def decoded_records_sql(table: str, fields: list[tuple[str, str]], text: str = "TRY(decode(value))") -> str:
    """One row per object element: coordinates, position and the typed fields."""
    cols = ", ".join(f"{json_field(f, k)} AS {f}" for f, k in fields)
    return f"""
WITH {decoded_payloads(table, text)}
SELECT topic, "partition", "offset", position, {cols}
FROM elements WHERE json_type(e) = 'OBJECT'
"""


# JSON objects of published bars and trades, fields in message order.
BAR_MESSAGE_ELEMENT = (
    "{'time': time, 'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, "
    "'ticker': ticker, 'companyType': companyType}"
)
BAR_MESSAGE_ORDER = (
    "time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST, "
    "companyType NULLS FIRST"
)
TICK_MESSAGE_ELEMENT = (
    "{'ticker': ticker, 'time': time, 'orderType': orderType, 'investorType': investorType, 'volume': volume, "
    "'averagePrice': averagePrice, 'orderCount': orderCount, 'prevPriceChange': prevPriceChange, "
    "'total_minutes': total_minutes, 'trade_date': trade_date, 'seq': seq}"
)
