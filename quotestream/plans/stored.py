"""Read-only jobs over the stored quote table: scans, reports, history and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.operators.decoding import decode_messages, with_typed_fields
from quotestream.operators.encoding import quote_json
from quotestream.partitioning import spread_over_cores
from quotestream.plans.common import WATCHLISTS, stored_quotes
from quotestream.schema import QUOTE_COLUMNS
from quotestream.sources.tables import read_table


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quotes, eight columns unchanged."""
    return stored_quotes(spark, folder)


def quote_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored quotes."""
    return ops.quote_count(stored_quotes(spark, folder))


def sample_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols of the first three stored rows in symbol order, joined with ', '."""
    return ops.sample_symbols(stored_quotes(spark, folder), 3)


def newest_first_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored quote with its recency rank within its symbol."""
    return ops.newest_first_history(stored_quotes(spark, folder))


def latest_n_per_symbol(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each symbol's n newest stored quotes."""
    return ops.latest_n_per_symbol(stored_quotes(spark, folder), n)


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored quote of every symbol."""
    return ops.latest_quote_per_symbol(stored_quotes(spark, folder))


def symbol_history_range(
    spark: SparkSession,
    folder: str,
    symbol: str = "QZB",
    start: str = "2026-03-09T00:00:00Z",
    end: str = "2026-03-16T00:00:00Z",
) -> DataFrame:
    """One symbol's stored quotes in a half-open trade-time range, newest first."""
    return ops.symbol_history_range(stored_quotes(spark, folder), symbol, start, end)


def stamp_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored key with its version in epoch microseconds."""
    return ops.with_version(stored_quotes(spark, folder)).select("symbol", "last_trade_date_time", "version")


def watchlist_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored quote per watchlist entry, honouring the entry's exchange."""
    return ops.watchlist_latest_quotes(read_table(spark, folder, WATCHLISTS), stored_quotes(spark, folder))


def end_of_day_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's last known price on every trade day, carried over days without a quote."""
    return ops.end_of_day_prices(stored_quotes(spark, folder))


def daily_top_movers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n symbols that moved most on each trade day."""
    return ops.daily_top_movers(stored_quotes(spark, folder), n)


def stale_symbols(
    spark: SparkSession, folder: str, instant: str = "2026-04-24T00:00:00Z", max_age_seconds: int = 259_200
) -> DataFrame:
    """Symbols without a stored quote in the three days before an instant."""
    return ops.stale_symbols(stored_quotes(spark, folder), instant, max_age_seconds)


def encode_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored quote as canonical JSON message text."""
    return ops.encode_messages(stored_quotes(spark, folder), "canonical")


def encode_verbose(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored quote as twice-encoded verbose JSON message text."""
    return ops.encode_messages(stored_quotes(spark, folder), "verbose")


def round_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per dialect: rows encoded, and rows that decode and type back to the same quote."""
    quotes = spread_over_cores(stored_quotes(spark, folder), "symbol", "last_trade_date_time")
    source = [F.col(c).alias("_src_" + c) for c in QUOTE_COLUMNS]
    results = []
    for dialect in ("canonical", "verbose"):
        messages = quotes.select(*source, F.encode(quote_json(dialect), "UTF-8").alias("value"))
        decoded = decode_messages(messages, dialect, keep=["_src_" + c for c in QUOTE_COLUMNS])
        typed = with_typed_fields(decoded)
        equal = F.lit(True)
        for c in QUOTE_COLUMNS:
            equal = equal & F.col(c).eqNullSafe(F.col("_src_" + c))
        results.append(
            typed.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(equal, 1)).alias("n_equal")).select(
                F.lit(dialect).alias("dialect"), "n", "n_equal"
            )
        )
    return results[0].unionByName(results[1])


def size_weighted_sample(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """A repeatable sample of stored quotes, likelier the larger the trade, that estimates total traded size."""
    columns = ["symbol", "last_trade_date_time", "last_trade_size", "stock_index"]
    return ops.weighted_sample(stored_quotes(spark, folder).select(*columns), "last_trade_size", n)


def symbol_beta_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each stored symbol's daily change follows the mean change of its exchange."""
    return ops.symbol_betas(stored_quotes(spark, folder))


# Reference SQL (DuckDB, over the tables registered as views under their names).

TABLE_SCAN_SQL = """
SELECT symbol, last_trade_date_time, change_percent, change_price, last_close_price,
       last_trade_price, last_trade_size, stock_index FROM stock_quotes
"""

QUOTE_COUNT_SQL = """
SELECT count(*) AS n FROM stock_quotes
"""

SAMPLE_SYMBOLS_SQL = """
SELECT coalesce(string_agg(symbol, ', ' ORDER BY symbol), '') AS symbols
FROM (SELECT symbol FROM stock_quotes ORDER BY symbol LIMIT 3)
"""

NEWEST_FIRST_HISTORY_SQL = """
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_trade_date_time DESC)::INTEGER AS recency
FROM stock_quotes
"""

LATEST_N_PER_SYMBOL_SQL = f"""
SELECT * FROM ({NEWEST_FIRST_HISTORY_SQL}) WHERE recency <= 5
"""

LATEST_QUOTE_PER_SYMBOL_SQL = f"""
SELECT symbol, last_trade_date_time, change_percent, change_price, last_close_price,
       last_trade_price, last_trade_size, stock_index
FROM ({NEWEST_FIRST_HISTORY_SQL}) WHERE recency = 1
"""

SYMBOL_HISTORY_RANGE_SQL = """
SELECT *, row_number() OVER (ORDER BY last_trade_date_time DESC)::INTEGER AS recency
FROM stock_quotes
WHERE symbol = 'QZB'
  AND last_trade_date_time >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  AND last_trade_date_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""

STAMP_VERSION_SQL = """
SELECT symbol, last_trade_date_time, epoch_us(last_trade_date_time) AS version FROM stock_quotes
"""

WATCHLIST_LATEST_QUOTES_SQL = """
WITH entries AS (SELECT DISTINCT list_name, upper(trim(symbol)) AS symbol, exchange FROM watchlists),
matched AS (
    SELECT e.list_name, e.symbol, q.last_trade_date_time, q.last_trade_price, q.stock_index,
           row_number() OVER (PARTITION BY e.list_name, e.symbol ORDER BY q.last_trade_date_time DESC) AS rn
    FROM entries e JOIN stock_quotes q
      ON q.symbol = e.symbol AND (e.exchange IS NULL OR e.exchange = q.stock_index))
SELECT list_name, symbol, last_trade_date_time, last_trade_price, stock_index FROM matched WHERE rn = 1
"""

_DAY = "DATE '1970-01-01' + (epoch_us(last_trade_date_time) // 86400000000)::INTEGER"

END_OF_DAY_PRICES_SQL = f"""
WITH daily AS (
    SELECT symbol, {_DAY} AS trade_date, last_trade_price AS price, last_trade_date_time AS quoted_at
    FROM stock_quotes WHERE last_trade_price IS NOT NULL AND NOT isnan(last_trade_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, {_DAY} ORDER BY last_trade_date_time DESC) = 1),
days AS (SELECT DISTINCT trade_date FROM daily),
held AS (SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS following FROM daily)
SELECT h.symbol, d.trade_date, h.price, h.quoted_at, d.trade_date > h.trade_date AS carried
FROM held h JOIN days d ON d.trade_date >= h.trade_date AND (h.following IS NULL OR d.trade_date < h.following)
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH newest AS (
    SELECT {_DAY} AS trade_date, symbol, change_percent, last_trade_price
    FROM stock_quotes WHERE change_percent IS NOT NULL AND NOT isnan(change_percent)
    QUALIFY row_number() OVER (PARTITION BY symbol, {_DAY} ORDER BY last_trade_date_time DESC) = 1)
SELECT trade_date, (row_number() OVER (PARTITION BY trade_date ORDER BY abs(change_percent) DESC, symbol))::INTEGER AS rank,
       symbol, change_percent, last_trade_price
FROM newest QUALIFY rank <= 10
"""

STALE_SYMBOLS_SQL = """
SELECT symbol, latest_trade, age // 1000000 AS age_seconds FROM (
    SELECT symbol, max(last_trade_date_time) AS latest_trade,
           epoch_us(TIMESTAMPTZ '2026-04-24 00:00:00+00') - epoch_us(max(last_trade_date_time)) AS age
    FROM stock_quotes GROUP BY symbol)
WHERE age > 259200000000
"""

SYMBOL_BETA_SQL = """
WITH moves AS (
    SELECT stock_index, symbol, CAST(last_trade_date_time AT TIME ZONE 'UTC' AS DATE) AS d,
           arg_max(change_percent, last_trade_date_time) AS move
    FROM stock_quotes WHERE isfinite(change_percent) AND stock_index IS NOT NULL GROUP BY ALL),
both_moves AS (SELECT *, avg(move) OVER (PARTITION BY stock_index, d) AS exchange_move FROM moves)
SELECT symbol, stock_index, count(*) AS n_days,
       CASE WHEN min(exchange_move) < max(exchange_move)
            THEN covar_pop(move, exchange_move) / var_pop(exchange_move) END AS beta
FROM both_moves GROUP BY symbol, stock_index HAVING count(*) >= 20
"""
