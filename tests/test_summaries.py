"""Saved daily summaries and samples, against exact figures."""

from __future__ import annotations

from bisect import bisect_right
from datetime import timedelta

from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.operators.summaries import read_summaries, save_summaries
from quotestream.plans import messages, stored
from quotestream.plans.common import typed_log
from quotestream.session import run_folder
from tests import helpers as H


def test_distinct_keys(spark, odd_dir):
    days = {}
    for _, typed, m in H.good_messages(spark, odd_dir):
        days.setdefault((m.topic, m.timestamp.date()), set()).add(H.key_of(typed))
    expected = {
        (topic, day, n): len(set().union(*(days.get((topic, day - timedelta(i)), set()) for i in range(n))))
        for topic, day in days for n in (1, 7, 30)}
    typed = typed_log(spark, odd_dir, keep=("topic", "timestamp", "offset"))
    folder = run_folder(spark, "test-summaries")
    save_summaries(ops.daily_key_summaries(typed.where("offset % 2 = 0")), folder, 1)
    for _ in range(2):  # A repeated load changes nothing.
        save_summaries(ops.daily_key_summaries(typed.where("offset % 2 = 1")), folder, 2)
    for frame in (messages.distinct_keys_by_day_range(spark, odd_dir), ops.distinct_keys_by_range(read_summaries(spark, folder))):
        found = {(r.topic, r.last_day, r.n_days): r.approx_keys for r in frame.collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())


def test_price_shifts(spark, odd_dir):
    times = spark.read.parquet(f"{odd_dir}/quote_messages.parquet").select("topic", "partition", "offset", "timestamp").distinct()
    audit = messages.conversion_audit(spark, odd_dir).where("parsed is not null").join(times, ["topic", "partition", "offset"])
    days = {}
    for row in audit.select("field", "parsed", F.to_date("timestamp").alias("d")).collect():
        days.setdefault(row.field, {}).setdefault(row.d, []).append(row.parsed)
    found = {(r.field, r.publish_date): r for r in messages.price_field_shifts(spark, odd_dir).collect()}
    assert len(found) == sum(map(len, days.values()))
    for field, by_date in days.items():
        dates = sorted(by_date)
        for i, date in enumerate(dates):
            row, now = found[field, date], sorted(by_date[date])
            then = sorted(x for d in dates[max(0, i - 7) : i] for x in by_date[d])
            assert row.n_values == len(now) and (row["shift"] is None) == (i == 0)
            if i:
                exact = max(abs(bisect_right(now, x) / len(now) - bisect_right(then, x) / len(then)) for x in now + then)
                assert abs(row["shift"] - exact) <= 0.03


def test_weighted_sample(spark, odd_dir):
    sizes = {H.key_of(r): r["last_trade_size"] for r in H.stored_rows(spark, odd_dir) if (r["last_trade_size"] or 0) > 0}
    found = stored.size_weighted_sample(spark, odd_dir).collect()
    assert len(found) == 1000 < len(sizes)
    assert all(r.weight >= r.last_trade_size == sizes[r.symbol, int(r.last_trade_date_time.timestamp())] for r in found)
    assert abs(sum(r.weight for r in found) / sum(sizes.values()) - 1) < 0.15
    quotes = stored.stored_quotes(spark, odd_dir).select("symbol", "last_trade_date_time", "last_trade_size")
    again, other = (ops.weighted_sample(quotes.repartition(5), "last_trade_size", 1000, seed) for seed in (1, 2))
    assert {r[:2] for r in again.collect()} == {r[:2] for r in found} != {r[:2] for r in other.collect()}
    everything = ops.weighted_sample(quotes, "last_trade_size", 10**6)
    assert everything.count() == len(sizes) and everything.where("weight <> last_trade_size").isEmpty()


def test_estimates_are_unbiased(spark):
    # Made-up sizes: the mean over many seeds comes near the true total of a small group.
    frame = spark.createDataFrame([(i, 1 + (i * 37) % 100) for i in range(200)], "id int, size int").coalesce(1)
    totals = [ops.weighted_sample(frame, "size", 40, seed, ["id"]).where("id < 50").agg(F.sum("weight")).first()[0] or 0 for seed in range(60)]
    exact = sum(1 + (i * 37) % 100 for i in range(50))
    assert abs(sum(totals) / len(totals) / exact - 1) < 0.12
