"""Streaming jobs over the message logs, each run until the input present at start is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.functions import utc_date
from quotestream.operators.decoding import decode_messages, type_quotes
from quotestream.partitioning import spread_over_cores
from quotestream.plans.common import CANONICAL_LOG, FEED_RESPONSES, VERBOSE_LOG, WATCHLISTS, new_run, seeded_store, typed_log
from quotestream.sinks.store import QuoteStore
from quotestream.sources.messages import stream_messages
from quotestream.sources.tables import read_table
from quotestream.streaming import (
    current_groups,
    ingest_available,
    preview_batches,
    report_undelivered,
    run_until_stopped,
    running_aggregate,
    running_changes,
)

# Seconds the bounded run may take before it is stopped and fails; other jobs run to their end.
RUN_TIMEOUT = 900.0
# Files in one micro-batch, so a backlog is worked off in batches of a known size.
FILES_PER_BATCH = 200


def _log_pattern(folder: str, table: str) -> str:
    """A path pattern that a stream can read whether the table is one file or a folder of part files."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _canonical_stream(spark: SparkSession, folder: str, topics=None, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    return stream_messages(spark, _log_pattern(folder, CANONICAL_LOG), topics, max_files_per_trigger=max_files)


def _both_streams(spark: SparkSession, folder: str) -> DataFrame:
    verbose = stream_messages(spark, _log_pattern(folder, VERBOSE_LOG), max_files_per_trigger=FILES_PER_BATCH)
    return _canonical_stream(spark, folder).unionByName(verbose)


def stream_scan(spark: SparkSession, folder: str, topics=("quotes_nasdaq", "quotes_nyse")) -> DataFrame:
    """Messages of the chosen topics read as a stream into a Parquet sink (exactly once per message)."""
    run = new_run(spark, "stream-scan")
    stream = _canonical_stream(spark, folder, list(topics)).select("topic", "partition", "offset", "timestamp", "value")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/messages")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_stopped(query)
    return spark.read.parquet(f"{run}/messages")


def _report(store: QuoteStore) -> None:
    row = ops.ingest_report(store.read(), 3).first()
    print(f"stored quotes: {row['n']}; symbols: {row['symbols']}")


def stream_ingest(spark: SparkSession, folder: str, policy: str, job: str) -> DataFrame:
    run = new_run(spark, job)
    store = seeded_store(spark, folder, run)
    ingest_available(
        _canonical_stream(spark, folder),
        store,
        f"{run}/checkpoint",
        policy=policy,
        quarantine=f"{run}/quarantine",
        preview_rows=5,
    )
    _report(store)
    return store.read()


def stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the canonical log into the stored table by insert-if-absent, quarantining bad messages."""
    return stream_ingest(spark, folder, "insert", "stream-ingest")


def stream_upsert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the canonical log into the stored table by last-arrival upsert."""
    return stream_ingest(spark, folder, "last", "stream-upsert")


def bounded_ingest_run(spark: SparkSession, folder: str, timeout: float = RUN_TIMEOUT) -> DataFrame:
    """Ingest everything available now, stop (failing after ``timeout`` seconds), and return the table."""
    run = new_run(spark, "bounded-run")
    store = seeded_store(spark, folder, run)
    ingest_available(
        _canonical_stream(spark, folder), store, f"{run}/checkpoint", quarantine=f"{run}/quarantine", timeout=timeout
    )
    return store.read()


def replay_ingest_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Batch insert-if-absent of the log, then a full streaming replay with a new checkpoint."""
    run = new_run(spark, "replay")
    store = seeded_store(spark, folder, run)
    store.insert_new(typed_log(spark, folder))
    ingest_available(_canonical_stream(spark, folder), store, f"{run}/checkpoint-replay")
    return store.read()


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad canonical messages diverted by a stream to a quarantine sink with their reason."""
    run = new_run(spark, "stream-quarantine")
    rejected = ops.reject_bad_quotes(_canonical_stream(spark, folder))
    query = (
        rejected.writeStream.format("parquet")
        .option("path", f"{run}/quarantine")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_stopped(query)
    return spark.read.parquet(f"{run}/quarantine")


def _running(spark: SparkSession, aggregated: DataFrame, job: str) -> DataFrame:
    run = new_run(spark, job)
    query = running_aggregate(aggregated, f"{run}/result", f"{run}/checkpoint", available_now=True)
    run_until_stopped(query)
    return spark.read.parquet(f"{run}/result")


def stream_message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running message count per topic over both logs as one stream."""
    return _running(spark, ops.message_count(_both_streams(spark, folder)), "stream-count")


def stream_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Running next read position per topic partition over both logs as one stream."""
    return _running(spark, ops.end_offsets(_both_streams(spark, folder)), "stream-offsets")


def stream_latest_trade_time(spark: SparkSession, folder: str) -> DataFrame:
    """Running newest trade time and good-message count per symbol; late messages still count."""
    typed = type_quotes(decode_messages(_canonical_stream(spark, folder), "canonical", keep=("topic", "partition", "offset")))
    aggregated = typed.groupBy("symbol").agg(
        F.max("last_trade_date_time").alias("latest_trade"), F.count(F.lit(1)).alias("n")
    )
    return _running(spark, aggregated, "stream-latest")


def hourly_price_range(messages: DataFrame, run: str) -> DataFrame:
    """Lowest and highest price per symbol and UTC hour of trade in all messages that ``run`` has seen.

    A later start on the same ``run`` goes on where the last one stopped.
    """
    typed = type_quotes(decode_messages(messages, "canonical", keep=("topic", "partition", "offset")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("last_trade_date_time") / 3600) * 3600)
    aggregated = typed.groupBy("symbol", hour.alias("window_start")).agg(
        F.min("last_trade_price").alias("low_price"),
        F.max("last_trade_price").alias("high_price"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    run_until_stopped(running_changes(aggregated, f"{run}/changes", f"{run}/checkpoint"))
    return current_groups(messages.sparkSession.read.parquet(f"{run}/changes"), ["symbol", "window_start"])


def stream_hourly_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Running lowest and highest price per symbol and UTC hour of trade; late messages still count."""
    return hourly_price_range(_canonical_stream(spark, folder), new_run(spark, "stream-hourly"))


def watchlist_alerts(messages: DataFrame, watchlists: DataFrame, run: str, percent: float = 3.0) -> DataFrame:
    """Alerts for watched symbols that moved by ``percent`` or more, raised with the micro-batch that brings the move.

    A later start on the same ``run`` goes on where the last one stopped. Late messages count on
    their own trade date, so a day's first move and greatest move can still change.
    """
    typed = type_quotes(decode_messages(messages, "canonical", keep=("topic", "partition", "offset")))
    moved = typed.where(F.abs("change_percent") >= percent)
    entries = ops.normalized_entries(watchlists).select("list_name", F.col("symbol").alias("_symbol"), "exchange")
    watched = (F.col("symbol") == F.col("_symbol")) & (F.col("exchange").isNull() | (F.col("exchange") == F.col("stock_index")))
    alerts = moved.join(entries, watched).groupBy("list_name", "symbol", utc_date(F.col("last_trade_date_time")).alias("trade_date"))
    alerts = alerts.agg(F.min("last_trade_date_time").alias("first_moved_at"), F.max(F.abs("change_percent")).alias("max_move"))
    run_until_stopped(running_changes(alerts, f"{run}/alerts", f"{run}/checkpoint"))
    return current_groups(messages.sparkSession.read.parquet(f"{run}/alerts"), ["list_name", "symbol", "trade_date"])


def watchlist_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per watchlist, symbol and trade date for moves of three percent or more in the canonical stream."""
    watchlists = read_table(spark, folder, WATCHLISTS)
    return watchlist_alerts(_canonical_stream(spark, folder), watchlists, new_run(spark, "watchlist-alerts"))


def stream_undelivered_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Captured feed quotes that no canonical message delivers within ten minutes of the trade."""
    responses = spread_over_cores(read_table(spark, folder, FEED_RESPONSES), "response_id")
    quotes = ops.map_feed_fields(ops.unpack_responses(responses))
    messages = typed_log(spark, folder, keep=("timestamp",))
    return report_undelivered(spark, quotes, messages, new_run(spark, "undelivered"))


def preview_stream(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Print the first records of each micro-batch of the canonical stream; return what was shown."""
    run = new_run(spark, "preview")
    query = preview_batches(_canonical_stream(spark, folder), f"{run}/preview", f"{run}/checkpoint", rows)
    run_until_stopped(query)
    return spark.read.parquet(f"{run}/preview")
