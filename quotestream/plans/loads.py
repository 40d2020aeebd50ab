"""Jobs that write the stored quote table or a topic, then return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.operators.decoding import decode_messages, split_good_and_bad, type_quotes, with_version
from quotestream.operators.encoding import encode_messages
from quotestream.plans.common import (
    CONSUMER_OFFSETS,
    POSITIONS,
    STORED_QUOTES,
    new_run,
    seeded_store,
    stored_quotes,
    typed_log,
    verbose_log,
)
from quotestream.schema import QUOTE_COLUMNS
from quotestream.session import unique_name
from quotestream.sinks.history import QuoteHistory
from quotestream.sinks.store import QuoteStore, ensure_table as create_quote_table
from quotestream.sinks.topics import publish, publish_checked
from quotestream.sources.messages import (
    group_positions,
    messages_before,
    messages_since,
    read_messages,
    spread_for_decoding,
)
from quotestream.sources.tables import read_table

LOADER_GROUP = "quote-loader"
PUBLISH_TOPIC = "quotes_published"


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Store the canonical log's new keys (first good arrival) into a copy of the stored table."""
    store = seeded_store(spark, folder, new_run(spark, "insert-if-absent"))
    store.insert_new(typed_log(spark, folder))
    return store.read()


def insert_with_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The same insert, reading only stored partitions that may hold a key of the log by their Bloom filters."""
    run = new_run(spark, "insert-with-key-filter")
    store = seeded_store(spark, folder, run)
    store.insert_new(typed_log(spark, folder), key_filter=store.build_key_filter(f"{run}/key_filter"))
    return store.read()


def upsert_last(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the canonical log into a copy of the stored table: last good arrival wins per key."""
    store = seeded_store(spark, folder, new_run(spark, "upsert-last"))
    store.upsert(typed_log(spark, folder), tie="last")
    return store.read()


def upsert_column_max(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the canonical log with the per-column byte-order rule over stored and new rows."""
    store = seeded_store(spark, folder, new_run(spark, "upsert-column-max"))
    store.upsert(typed_log(spark, folder), tie="column_max")
    return store.read()


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent of the canonical log, then the stored row count and three sample symbols."""
    store = seeded_store(spark, folder, new_run(spark, "ingest-report"))
    store.insert_new(typed_log(spark, folder))
    return ops.ingest_report(store.read(), 3)


def ingest_to_daily_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent of the canonical log, then a daily price table of the whole stored table."""
    run = new_run(spark, "daily-bars")
    store = seeded_store(spark, folder, run)
    store.insert_new(typed_log(spark, folder))
    bars = ops.daily_bars(store.read())
    bars.repartitionByRange("trade_date", "symbol").write.parquet(f"{run}/daily_bars")
    return spark.read.parquet(f"{run}/daily_bars")


def combined_dialect_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent of both logs' good quotes; arrival by topic, partition, offset across logs."""
    store = seeded_store(spark, folder, new_run(spark, "combined-ingest"))
    quotes = typed_log(spark, folder, "canonical").unionByName(typed_log(spark, folder, "verbose"))
    store.insert_new(quotes)
    return store.read()


def _verbose_load(spark: SparkSession, folder: str, tie: str, job: str) -> DataFrame:
    run = new_run(spark, job)
    log = verbose_log(spark, folder)
    # Positions and end offsets are fixed before loading, so messages published while the
    # load runs are left for the next one.
    ends = ops.end_offsets(log).collect()
    print("end offsets before loading: " + ", ".join(f"{r['topic']}/{r['partition']}={r['next_offset']}" for r in ends))
    # One row per topic partition: the recorded bounds of this load.
    bounds = spark.createDataFrame(ends, "topic string, partition int, next_offset bigint")
    counts = ops.message_count(log).collect()
    print("messages per topic: " + ", ".join(f"{r['topic']}={r['n']}" for r in counts))
    store = seeded_store(spark, folder, run)
    positions = group_positions(read_table(spark, folder, CONSUMER_OFFSETS), LOADER_GROUP)
    batch = messages_before(messages_since(spread_for_decoding(log), positions), bounds)
    flagged = split_good_and_bad(batch, "verbose", keep=POSITIONS).persist()
    try:
        bad = flagged.where(F.col("reason").isNotNull()).select(*POSITIONS, "reason", "raw")
        bad.write.parquet(f"{run}/rejected")
        rejected = spark.read.parquet(f"{run}/rejected").groupBy("reason").count().collect()
        print("bad messages left out: " + (", ".join(f"{r['reason']}={r['count']}" for r in rejected) or "none"))
        good = with_version(flagged.where(F.col("reason").isNull()).select(*POSITIONS, *QUOTE_COLUMNS))
        store.upsert(good, order=("version", *POSITIONS), tie=tie)
    finally:
        flagged.unpersist()
    return store.read()


def verbose_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load verbose messages since the loader's positions into the stored table, last arrival wins."""
    return _verbose_load(spark, folder, "last", "verbose-load")


def verbose_load_column_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verbose load with the per-column byte-order rule instead of last arrival."""
    return _verbose_load(spark, folder, "column_max", "verbose-load-column-max")


def ensure_table(spark: SparkSession, folder: str, namespace: str | None = None, table: str = "stocks") -> DataFrame:
    """Create a namespace and quote table, load the stored quotes, and ensure it again.

    The second call finds the table and keeps its rows; both calls report the same columns.
    """
    namespace = namespace or unique_name("ks")
    location = f"{new_run(spark, 'ensure-table')}/{namespace}.db"
    first = create_quote_table(spark, namespace, table, location)
    QuoteStore(spark, namespace, table).append(stored_quotes(spark, folder))
    second = create_quote_table(spark, namespace, table, location)
    if sorted(first.collect()) != sorted(second.collect()):
        raise RuntimeError("ensuring an existing quote table changed its columns")
    return second


def quote_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every stored quote that the canonical log brought, with the arrivals that opened and closed it."""
    history = QuoteHistory(spark, f"{new_run(spark, 'quote-history')}/history")
    history.seed(stored_quotes(spark, folder))
    history.load(typed_log(spark, folder), number=1)
    return history.read()


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored quote as a canonical message to a new topic, then read it back typed."""
    topics = f"{new_run(spark, 'publish')}/topics"
    values = encode_messages(stored_quotes(spark, folder), "canonical", keep=())
    publish(values, topics, PUBLISH_TOPIC, partitions=4)
    log = read_messages(spark, topics, [PUBLISH_TOPIC])
    return type_quotes(decode_messages(log, "canonical", keep=())).select(*QUOTE_COLUMNS)


def publish_check(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored quote and report how many messages were written; fails on none."""
    topics = f"{new_run(spark, 'publish-check')}/topics"
    values = encode_messages(read_table(spark, folder, STORED_QUOTES), "canonical", keep=())
    written = publish_checked(values, topics, PUBLISH_TOPIC, partitions=4)
    counted = ops.message_count(read_messages(spark, topics, [PUBLISH_TOPIC]))
    checked = counted.where(F.col("n") == F.lit(written))
    return checked.select(F.col("n").cast("bigint").alias("n"))
