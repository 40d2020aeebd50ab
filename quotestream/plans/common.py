"""Inputs shared by the jobs: the named tables of a folder and their decoded forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators.decoding import decode_messages, type_quotes
from quotestream.session import run_folder, unique_name
from quotestream.sinks.store import QuoteStore
from quotestream.sources.messages import read_messages, spread_for_decoding
from quotestream.sources.tables import read_quotes, read_table, table_path

CANONICAL_LOG = "quote_messages"
VERBOSE_LOG = "verbose_messages"
FEED_RESPONSES = "feed_responses"
STORED_QUOTES = "stock_quotes"
WATCHLISTS = "watchlists"
CONSUMER_OFFSETS = "consumer_offsets"

POSITIONS = ("topic", "partition", "offset")


def canonical_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, CANONICAL_LOG))


def verbose_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, VERBOSE_LOG))


def both_logs(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_log(spark, folder).unionByName(verbose_log(spark, folder))


def stored_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_quotes(read_table(spark, folder, STORED_QUOTES))


def typed_log(
    spark: SparkSession, folder: str, dialect: str = "canonical", keep: Sequence[str] = POSITIONS
) -> DataFrame:
    """Good typed quotes of the canonical or verbose log, with the ``keep`` message columns."""
    log = canonical_log(spark, folder) if dialect == "canonical" else verbose_log(spark, folder)
    return type_quotes(decode_messages(spread_for_decoding(log), dialect, keep=keep))


def seeded_store(
    spark: SparkSession, folder: str, run: str, table: str = "stock_quotes", symbol_buckets: int = 1
) -> QuoteStore:
    """A new stored table in ``run`` holding the folder's stored quotes, as an earlier ingest left them."""
    namespace = unique_name("quotes")
    store = QuoteStore.open(
        spark, namespace, table, namespace_location=f"{run}/{namespace}.db", symbol_buckets=symbol_buckets
    )
    store.append(stored_quotes(spark, folder))
    return store


def new_run(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
