"""Catching up, recovering and republishing messages, and views that compare sources, against brute force."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from quotestream.plans import loads, messages, streams
from quotestream.plans.common import canonical_log, seeded_store
from tests import helpers as H
from tests import plain_rules as R

LOGS = [("quote_messages", "canonical"), ("verbose_messages", "verbose")]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def captured_quotes(spark, folder):
    """Typed feed quotes by key, the first captured one of each."""
    first = {}
    for r in sorted(spark.read.parquet(f"{folder}/feed_responses.parquet").collect(), key=lambda r: r.response_id):
        for quote in R.unpack(r.body or "") or []:
            fields = {c: quote[R.FEED[c]] for c in R.QUOTE_COLUMNS}
            typed = R.type_fields(fields)
            if R.reason(fields, typed) is None:
                first.setdefault(H.key_of(typed), H.as_tuple(typed))
    return first


def test_publish_delay_by_day(spark, folder):
    delays = {}
    for log, dialect in LOGS:
        for _, typed, m in H.good_messages(spark, folder, log, dialect):
            day = int(m.timestamp.timestamp() // 86400)
            delays.setdefault((m.topic, day), []).append(m.timestamp.timestamp() * 1000 - typed["last_trade_date_time"] * 1000)
    got = messages.publish_delay_by_day(spark, folder).withColumn("day", F.unix_date("publish_date")).collect()
    assert {(r.topic, r.day): r.n for r in got} == {k: len(v) for k, v in delays.items()}
    for r in got:
        ordered, n = sorted(delays[r.topic, r.day]), r.n
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert ordered[low - 1] - 0.01 <= value <= ordered[high - 1] + 0.01


def read_other_way(value, dialect):
    """Fields of a message that was encoded once instead of twice, or the reverse."""
    try:
        if dialect == "verbose":
            return R.decode(json.dumps(value.decode("utf-8", "replace")).encode(), "verbose")
        inner = R.strict_load(value.decode("utf-8", "replace"))
        plain = isinstance(inner, str) and not isinstance(inner, R.Number)
        return R.decode(inner.encode("utf-8", "replace") if plain else None)
    except ValueError:
        return R.decode(None)


def test_daily_bars(spark, folder):
    days = {}
    for q in H.insert_if_absent(H.stored_rows(spark, folder), H.good_messages(spark, folder)):
        q = dict(zip(R.QUOTE_COLUMNS, q))
        if q["last_trade_price"] is not None and not math.isnan(q["last_trade_price"]):
            days.setdefault((q["symbol"], q["last_trade_date_time"] // 86400), []).append(q)
    expected = {}
    for key, quotes in days.items():
        quotes.sort(key=lambda q: q["last_trade_date_time"])
        prices = [q["last_trade_price"] for q in quotes]
        volume = sum(q["last_trade_size"] or 0 for q in quotes)
        expected[key] = (prices[0], max(prices), min(prices), prices[-1], volume, len(quotes))
    got = loads.ingest_to_daily_bars_job(spark, folder).withColumn("trade_date", F.unix_date("trade_date")).collect()
    assert {(r.symbol, r.trade_date): tuple(r)[2:] for r in got} == expected


def test_hourly_price_range(spark, folder):
    hours = {}
    for _, typed, _m in H.good_messages(spark, folder):
        hours.setdefault((typed["symbol"], typed["last_trade_date_time"] // 3600 * 3600), []).append(typed["last_trade_price"])
    got = streams.stream_hourly_price_range(spark, folder).withColumn("window_start", F.unix_seconds("window_start")).collect()
    assert {(r.symbol, r.window_start): tuple(r)[2:] for r in got} == {k: (min(v), max(v), len(v)) for k, v in hours.items()}
