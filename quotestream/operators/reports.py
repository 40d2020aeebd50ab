"""Reports over the stored quote table: counts, samples, snapshots and newest-first history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.ranking import rank_within
from quotestream.schema import QUOTE_COLUMNS


def quote_count(quotes: DataFrame) -> DataFrame:
    """One row ``n``: the number of stored quotes (keys are unique, so also the number of keys)."""
    return quotes.agg(F.count(F.lit(1)).alias("n"))


def sample_symbols(quotes: DataFrame, n: int = 3) -> DataFrame:
    """One row ``symbols``: the symbols of the first ``n`` rows in symbol order, joined with ', '.

    Symbols are not made distinct. The limit is a top-k (each task keeps its own first
    ``n`` rows), so only ``n`` rows per task move.
    """
    first = quotes.select("symbol").orderBy("symbol").limit(n)
    return first.agg(F.array_join(F.sort_array(F.collect_list("symbol")), ", ").alias("symbols"))


def ingest_report(quotes: DataFrame, n: int = 3) -> DataFrame:
    """Row count and ``n`` sample symbols of a stored table, in one row."""
    # The sample is a scalar subquery evaluated once beside the count.
    return quote_count(quotes).select("n", sample_symbols(quotes, n).scalar().alias("symbols"))


def newest_first_history(quotes: DataFrame) -> DataFrame:
    """Every stored quote with ``recency``: 1 for its symbol's newest trade time, then 2, 3, ….

    Uses :func:`rank_within`, so a symbol holding much of the table is numbered by many
    tasks rather than one.
    """
    ranked = rank_within(quotes.select(*QUOTE_COLUMNS), "symbol", [F.col("last_trade_date_time").desc()], "recency")
    return ranked.select(*QUOTE_COLUMNS, "recency")


def latest_n_per_symbol(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's ``n`` newest quotes with their ``recency``.

    The filter on ``row_number`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``n`` rows per symbol leave each map task.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("last_trade_date_time").desc())
    ranked = quotes.select(*QUOTE_COLUMNS).withColumn("recency", F.row_number().over(newest))
    return ranked.where(F.col("recency") <= n)


def latest_quote_per_symbol(quotes: DataFrame) -> DataFrame:
    """The newest stored quote of every symbol (an aggregation with map-side combine)."""
    newest = F.max(F.struct(*[F.col(c) for c in QUOTE_COLUMNS[1:]]))
    picked = quotes.groupBy("symbol").agg(newest.alias("_q"))
    return picked.select("symbol", *[F.col("_q").getField(c).alias(c) for c in QUOTE_COLUMNS[1:]])


def symbol_history_range(quotes: DataFrame, symbol: str, start, end) -> DataFrame:
    """One symbol's quotes with trade time in ``[start, end)``, newest first, with ``recency``.

    The symbol and time predicates reach the Parquet scan (and prune trade-date
    partitions of the stored table) before anything is ranked.
    """
    chosen = quotes.where(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("last_trade_date_time") >= F.lit(start).cast("timestamp"))
        & (F.col("last_trade_date_time") < F.lit(end).cast("timestamp"))
    )
    return newest_first_history(chosen)
