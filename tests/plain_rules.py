"""A plain-Python statement of the message rules, used as an independent check.

It decodes, cleans and types one message at a time with the standard library, the
way the rules are written down, and shares no code with the Spark implementation.
"""

from __future__ import annotations

import calendar
import json
import re
from datetime import datetime, timezone

QUOTE_COLUMNS = [
    "symbol", "last_trade_date_time", "change_percent", "change_price",
    "last_close_price", "last_trade_price", "last_trade_size", "stock_index",
]
PRICES = ["change_percent", "change_price", "last_close_price", "last_trade_price"]
VERBOSE = dict(zip(QUOTE_COLUMNS, [
    "StockSymbol", "LastTradeDateTime", "ChangePercent", "Change",
    "PreviousClosePrice", "LastTradePrice", "LastTradeSize", "Index",
]))
FEED = dict(zip(QUOTE_COLUMNS, ["t", "lt_dts", "cp", "c", "pcls_fix", "l", "s", "e"]))


class Number(str):
    """A JSON number kept as its literal text."""


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def strict_load(text):
    return json.loads(text, parse_float=Number, parse_int=Number, parse_constant=_no_constants)


def _field(obj, key):
    value = obj.get(key)
    if isinstance(value, (str, Number)) and not isinstance(value, bool):
        return str(value)
    return None


def decode(value: bytes | None, dialect: str = "canonical") -> dict:
    empty = {c: None for c in QUOTE_COLUMNS}
    if value is None:
        return empty
    text = value.decode("utf-8", "replace")
    try:
        doc = strict_load(text)
        if dialect == "verbose":
            if isinstance(doc, Number) or not isinstance(doc, str):
                return empty
            doc = strict_load(doc)
    except ValueError:
        return empty
    if not isinstance(doc, dict):
        return empty
    names = VERBOSE if dialect == "verbose" else {c: c for c in QUOTE_COLUMNS}
    return {c: _field(doc, names[c]) for c in QUOTE_COLUMNS}


_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_INTEGER = re.compile(r"[+-]?[0-9]+")
_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z")


def _number_text(text):
    return text.replace(",", "").strip()


def parse_decimal(text):
    if text is None:
        return None
    cleaned = _number_text(text)
    return float(cleaned) if _DECIMAL.fullmatch(cleaned) else None


def parse_size(text):
    if text is None:
        return None
    cleaned = _number_text(text)
    if not _INTEGER.fullmatch(cleaned):
        return None
    number = int(cleaned)
    return number if -(2**31) <= number < 2**31 else None


def parse_time(text):
    if text is None:
        return None
    match = _TIME.fullmatch(text)
    if not match:
        return None
    try:
        moment = datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None
    return calendar.timegm(moment.utctimetuple())


def clean_text(text):
    if text is None:
        return None
    cleaned = text.replace('"', "")
    return cleaned or None


def type_fields(fields: dict) -> dict:
    typed = {
        "symbol": clean_text(fields["symbol"]),
        "stock_index": clean_text(fields["stock_index"]),
        "last_trade_date_time": parse_time(fields["last_trade_date_time"]),
        "last_trade_size": parse_size(fields["last_trade_size"]),
    }
    for c in PRICES:
        typed[c] = parse_decimal(fields[c])
    return {c: typed[c] for c in QUOTE_COLUMNS}


def reason(fields: dict, typed: dict):
    if all(fields[c] is None for c in QUOTE_COLUMNS):
        return "not_json"
    if any(fields[c] is None for c in QUOTE_COLUMNS):
        return "missing_field"
    if typed["last_trade_date_time"] is None:
        return "bad_time"
    if any(typed[c] is None for c in [*PRICES, "last_trade_size"]):
        return "bad_number"
    if typed["symbol"] is None or typed["stock_index"] is None:
        return "bad_text"
    return None


def unpack(body: str):
    """Quote dicts of a feed response body, or None when it yields no quote array."""
    rest = body.replace("\n", "")[3:]
    try:
        doc = strict_load(rest)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None
    return [{k: _field(e, k) for k in FEED.values()} for e in doc]
