"""Reports that streams make while they run: undelivered quotes, watchlist alerts, hourly ranges, previews."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from quotestream.plans import streams
from quotestream.plans.common import canonical_log
from quotestream.session import run_folder
from quotestream.sources.messages import stream_messages
from tests import helpers as H


def halves(spark, folder, run):
    """A log that arrives in two parts."""
    log = canonical_log(spark, folder)
    for part in (0, 1):
        yield lambda part=part: log.where(F.col("offset") % 2 == part).write.mode("append").parquet(f"{run}/log")


def test_watchlist_alerts_and_restart(spark, small_dir):
    watchlists = spark.read.parquet(f"{small_dir}/watchlists.parquet")
    entries = {(w.list_name, w.symbol.strip().upper(), w.exchange) for w in watchlists.collect()}
    expected = {}
    for _, typed, _m in H.good_messages(spark, small_dir):
        if abs(typed["change_percent"]) >= 3:
            for list_name, symbol, exchange in entries:
                if symbol == typed["symbol"] and exchange in (None, typed["stock_index"]):
                    day = typed["last_trade_date_time"] // 86400
                    first, most = expected.get((list_name, symbol, day), (typed["last_trade_date_time"], 0))
                    expected[list_name, symbol, day] = min(first, typed["last_trade_date_time"]), max(most, abs(typed["change_percent"]))
    run = run_folder(spark, "test-alerts")
    for arrive in halves(spark, small_dir, run):
        arrive()
        resumed = streams.watchlist_alerts(stream_messages(spark, f"{run}/log"), watchlists, run)
    for frame in (resumed, streams.watchlist_alerts_job(spark, small_dir)):
        rows = frame.select("list_name", "symbol", F.unix_date("trade_date").alias("d"), F.unix_seconds("first_moved_at").alias("t"), "max_move").collect()
        assert {(r.list_name, r.symbol, r.d): (r.t, r.max_move) for r in rows} == expected and len(rows) == len(expected) > 5


def test_hourly_ranges_go_on_after_a_restart(spark, small_dir):
    run = run_folder(spark, "test-hourly")
    for arrive in halves(spark, small_dir, run):
        arrive()
        resumed = streams.hourly_price_range(stream_messages(spark, f"{run}/log"), run)
    assert sorted(resumed.collect()) == sorted(streams.stream_hourly_price_range(spark, small_dir).collect())
