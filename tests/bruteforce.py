"""Plain-Python decoders used as a second implementation of the message jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

BAR_KINDS = {
    "time": "str",
    "open": "long",
    "high": "long",
    "low": "long",
    "close": "long",
    "volume": "long",
    "ticker": "str",
    "companyType": "str",
}
TICK_KINDS = {
    "ticker": "str",
    "time": "str",
    "orderType": "str",
    "investorType": "str",
    "volume": "long",
    "averagePrice": "double",
    "orderCount": "long",
    "prevPriceChange": "double",
    "total_minutes": "minutes",
    "trade_date": "date",
    "seq": "long",
}


def _reject_constant(name):
    raise ValueError(name)


def parse_strict(text: str):
    """Strict JSON keeping number text: numbers become ('int'|'float', text)."""
    return json.loads(
        text,
        parse_int=lambda t: ("int", t),
        parse_float=lambda t: ("float", t),
        parse_constant=_reject_constant,
    )


def _to_json(value) -> str:
    """Compact JSON text of a parsed value, numbers written as they were read."""
    if isinstance(value, tuple):
        return value[1]
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _to_json(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_to_json(v) for v in value) + "]"
    return json.dumps(value)


def _field(value, kind):
    if value is None:
        return None
    if kind == "str":
        if isinstance(value, str):
            return value
        if isinstance(value, tuple):
            return value[1]
        if isinstance(value, bool):
            return "true" if value else "false"
        return _to_json(value)
    if kind == "long":
        if isinstance(value, tuple) and value[0] == "int":
            v = int(value[1])
            return v if -(2**63) <= v < 2**63 else None
        return None
    if kind == "double":
        if isinstance(value, tuple):
            return float(value[1])
        return None
    if kind == "minutes":
        text = value[1] if isinstance(value, tuple) and value[0] == "int" else value if isinstance(value, str) else None
        if text is None or not re.fullmatch(r"-?[0-9]+", text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if kind == "date":
        if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            try:
                return dt.date.fromisoformat(value)
            except ValueError:
                return None
        return None
    raise ValueError(kind)


def decode(value: bytes | None, kinds: dict) -> list | None:
    """Records of a payload as [(position, {field: value})], or None when it does not decode."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        doc = parse_strict(text)
    except (ValueError, json.JSONDecodeError):
        return None
    if isinstance(doc, dict):
        doc = [doc]
    if not isinstance(doc, list):
        return None
    return [(i, {k: _field(e.get(k), kind) for k, kind in kinds.items()}) for i, e in enumerate(doc, 1)
            if isinstance(e, dict)]


def distinct_messages(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def tick_time_ok(t):
    return t is not None and re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t) is not None
