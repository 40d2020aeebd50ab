"""Queries compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quotestream.plans import messages, stored
from tests.conftest import duck, rows_of, spark_rows

CASES = [
    ("message_count", messages.message_count, messages.MESSAGE_COUNT_SQL),
    ("end_offsets", messages.end_offsets, messages.END_OFFSETS_SQL),
    ("partition_load", messages.partition_load, messages.PARTITION_LOAD_SQL),
    ("consumer_lag", messages.consumer_lag, messages.CONSUMER_LAG_SQL),
    ("unread_message_count", messages.unread_message_count, messages.UNREAD_MESSAGE_COUNT_SQL),
    ("batch_scan", messages.batch_scan, messages.BATCH_SCAN_SQL),
    ("incremental_scan", messages.incremental_scan, messages.INCREMENTAL_SCAN_SQL),
    ("exact_replays", messages.exact_replays, messages.EXACT_REPLAYS_SQL),
    ("table_scan", stored.table_scan, stored.TABLE_SCAN_SQL),
    ("quote_count", stored.quote_count, stored.QUOTE_COUNT_SQL),
    ("sample_symbols", stored.sample_symbols, stored.SAMPLE_SYMBOLS_SQL),
    ("newest_first_history", stored.newest_first_history, stored.NEWEST_FIRST_HISTORY_SQL),
    ("latest_n_per_symbol", stored.latest_n_per_symbol, stored.LATEST_N_PER_SYMBOL_SQL),
    ("latest_quote_per_symbol", stored.latest_quote_per_symbol, stored.LATEST_QUOTE_PER_SYMBOL_SQL),
    ("symbol_history_range", stored.symbol_history_range, stored.SYMBOL_HISTORY_RANGE_SQL),
    ("stamp_version", stored.stamp_version, stored.STAMP_VERSION_SQL),
    ("end_of_day_prices", stored.end_of_day_prices, stored.END_OF_DAY_PRICES_SQL),
    ("daily_top_movers", stored.daily_top_movers, stored.DAILY_TOP_MOVERS_SQL),
    ("stale_symbols", stored.stale_symbols, stored.STALE_SYMBOLS_SQL),
    ("symbol_beta_by_exchange", stored.symbol_beta_by_exchange, stored.SYMBOL_BETA_SQL),
    ("watchlist_latest_quotes", stored.watchlist_latest_quotes, stored.WATCHLIST_LATEST_QUOTES_SQL),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    expected = rows_of(duck(folder).execute(sql).fetchall())
    got = spark_rows(job(spark, folder))
    assert len(got) == len(expected)
    assert got == expected
