"""Choosing one quote per key: first and last arrival, the column rule, and report queries."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.plans import messages
from tests import plain_rules as R

# Made-up deliveries of one key (and two others), as a duplicates case.
DELIVERIES = [
    (0, "2017-08-04T16:00:00Z", "4.31", "927.96", "100"),
    (1, "2017-08-04T16:00:00Z", "-1.20", "922.45", "300"),
    (2, "2017-08-04T16:00:00Z", "2.00", "925.65", "200"),
    (3, "2017-08-07T16:00:00Z", "1.00", "924.65", "100"),
    (4, "2017-07-03T09:30:00Z", "0.50", "924.15", "100"),
]


def delivered(spark):
    rows = []
    for offset, when, change, price, size in DELIVERIES:
        quote = {
            "symbol": "ACME", "last_trade_date_time": when, "change_percent": "0.47", "change_price": change,
            "last_close_price": "923.65", "last_trade_price": price, "last_trade_size": size, "stock_index": "NASDAQ",
        }
        rows.append((json.dumps(quote).encode(), "quotes", 0, offset))
    frame = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    return ops.type_quotes(ops.decode_messages(frame, keep=("topic", "partition", "offset")))


def test_duplicate_policies(spark):
    typed = delivered(spark)
    first = {r.offset for r in ops.first_arrival(typed).collect()}
    last = {r.offset for r in ops.last_arrival(typed).collect()}
    assert first == {0, 3, 4}
    assert last == {2, 3, 4}
    mixed = ops.column_max(typed.select(*R.QUOTE_COLUMNS)).where(F.col("last_trade_date_time") == F.lit("2017-08-04 16:00:00").cast("timestamp")).first()
    assert (mixed.change_price, mixed.last_trade_price, mixed.last_trade_size) == (-1.20, 927.96, 300)
    assert ops.sample_symbols(ops.first_arrival(typed), 3).first().symbols == "ACME, ACME, ACME"


def brute_force_typed(spark, folder):
    """Good canonical messages as Python dicts, typed by the plain rules, in arrival order."""
    log = spark.read.parquet(f"{folder}/quote_messages.parquet").orderBy("topic", "partition", "offset").collect()
    out = []
    for m in log:
        fields = R.decode(m.value)
        typed = R.type_fields(fields)
        if R.reason(fields, typed) is None:
            out.append(((m.topic.encode(), m.partition, m.offset), typed, m))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_first_and_last_arrival_match_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    good = brute_force_typed(spark, folder)
    first, last = {}, {}
    for position, typed, _ in good:
        key = (typed["symbol"], typed["last_trade_date_time"])
        first.setdefault(key, position)
        last[key] = position
    got_first = messages.first_arrival_per_key(spark, folder).withColumn("t", F.unix_seconds("last_trade_date_time")).collect()
    got_last = messages.last_arrival_per_key(spark, folder).withColumn("t", F.unix_seconds("last_trade_date_time")).collect()
    assert {(r.symbol, r.t): (r.topic.encode(), r.partition, r.offset) for r in got_first} == first
    assert {(r.symbol, r.t): (r.topic.encode(), r.partition, r.offset) for r in got_last} == last


@pytest.mark.parametrize("which", ["small", "odd"])
def test_message_views_match_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    good = brute_force_typed(spark, folder)
    variants = defaultdict(list)
    per_symbol = defaultdict(int)
    for _, typed, _m in good:
        variants[(typed["symbol"], typed["last_trade_date_time"])].append(tuple(typed[c] for c in R.QUOTE_COLUMNS[2:]))
        per_symbol[typed["symbol"]] += 1
    expected = {k: (len(v), len(set(v))) for k, v in variants.items() if len(v) >= 2}
    got = messages.duplicate_key_conflicts(spark, folder).withColumn("t", F.unix_seconds("last_trade_date_time")).collect()
    assert {(r.symbol, r.t): (r.n_messages, r.n_variants) for r in got} == expected
    duplicates = len(good) - len(variants)
    assert messages.approx_key_duplication_rate(spark, folder).first().approx_duplicates == duplicates
    keys = messages.approx_distinct_keys(spark, folder).first().approx_keys
    assert abs(keys - len(variants)) <= 0.02 * len(variants)
    total = len(good)
    heavy = {r.symbol: r.approx_n for r in messages.approx_heavy_symbols(spark, folder).collect()}
    for symbol, n in per_symbol.items():
        if n >= 0.01 * total:
            assert heavy[symbol] == n
        if n < 0.005 * total:
            assert symbol not in heavy
    shares = {r.symbol: (r.n, r.share) for r in messages.symbol_message_share(spark, folder).collect()}
    assert {s: v[0] for s, v in shares.items()} == dict(per_symbol)
    late = {(r.topic, r.partition, r.offset): r.delay_seconds for r in messages.late_quotes(spark, folder).collect()}
    expected_late = {}
    for _, typed, m in good:
        delay = int(m.timestamp.timestamp() * 1_000_000) - typed["last_trade_date_time"] * 1_000_000
        if delay > 3_600_000_000:
            expected_late[(m.topic, m.partition, m.offset)] = delay // 1_000_000
    assert late == expected_late


@pytest.mark.parametrize("which", ["small", "odd"])
def test_watchlist_selection_matches_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    good = brute_force_typed(spark, folder)
    entries = spark.read.parquet(f"{folder}/watchlists.parquet").collect()
    core = {e.symbol.strip().upper() for e in entries if e.list_name == "core"}
    expected = sorted(m.offset for _, t, m in good if t["symbol"] in core)
    got = sorted(r.offset for r in messages.select_watchlist(spark, folder).collect())
    assert got == expected
    pairs = {(e.symbol.strip().upper(), e.exchange) for e in entries}
    expected_x = sorted(
        (m.topic, m.partition, m.offset) for _, t, m in good
        if any(s == t["symbol"] and (x is None or x == t["stock_index"]) for s, x in pairs)
    )
    got_x = sorted((r.topic, r.partition, r.offset) for r in messages.select_watchlist_by_exchange(spark, folder).collect())
    assert got_x == expected_x
