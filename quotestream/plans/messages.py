"""Read-only jobs over the message logs: decoding, typing, quality views, offsets and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.operators.arrival import pick_arrival
from quotestream.operators.decoding import decode_messages
from quotestream.operators.summaries import read_summaries, save_summaries
from quotestream.plans.common import (
    CONSUMER_OFFSETS,
    POSITIONS,
    WATCHLISTS,
    both_logs,
    canonical_log,
    new_run,
    stored_quotes,
    typed_log,
    verbose_log,
)
from quotestream.sources.messages import group_positions, messages_since, spread_for_decoding
from quotestream.sources.tables import read_table

LOADER_GROUP = "quote-loader"


def decode_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every canonical message decoded into its position, publish time and eight text fields."""
    return decode_messages(spread_for_decoding(canonical_log(spark, folder)), "canonical")


def decode_verbose(spark: SparkSession, folder: str) -> DataFrame:
    """Every verbose (twice-encoded) message decoded into the eight canonical text fields."""
    return decode_messages(spread_for_decoding(verbose_log(spark, folder)), "verbose")


def type_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Good canonical messages cleaned and typed; bad ones are left out."""
    return typed_log(spark, folder)


def reject_bad_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical messages that cannot be typed, with the reason, written to a quarantine folder."""
    quarantine = f"{new_run(spark, 'quarantine')}/rejected"
    ops.reject_bad_quotes(spread_for_decoding(canonical_log(spark, folder))).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def bad_message_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and reason, over both logs."""
    rejected = ops.reject_bad_quotes(spread_for_decoding(canonical_log(spark, folder)), "canonical").unionByName(
        ops.reject_bad_quotes(spread_for_decoding(verbose_log(spark, folder)), "verbose")
    )
    return rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


def conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text and parsed double of the four price fields of every canonical message."""
    decoded = decode_messages(spread_for_decoding(canonical_log(spark, folder)), "canonical", keep=POSITIONS)
    return ops.conversion_audit(decoded)


def first_arrival_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The quote insert-if-absent would store for each key of the canonical log, with its position."""
    return ops.first_arrival(typed_log(spark, folder))


def last_arrival_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The quote a last-arrival upsert would store for each key of the canonical log, with its position."""
    return ops.last_arrival(typed_log(spark, folder))


def compact_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """A compacted copy of the canonical log: each key's first good message, bytes unchanged.

    The chosen message's value and publish time ride along in the aggregation that picks
    it, so the log is shuffled once and never joined back.
    """
    typed = typed_log(spark, folder, keep=(*POSITIONS, "timestamp", "value"))
    kept = pick_arrival(typed, POSITIONS, ("timestamp", "value"), latest=False)
    target = f"{new_run(spark, 'compacted')}/quote_messages"
    kept.select("topic", "partition", "offset", "value", "timestamp").write.partitionBy("topic").parquet(target)
    return spark.read.parquet(target).select("topic", "partition", "offset", "value", "timestamp")


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered more than once, with their message count and distinct value combinations."""
    return ops.duplicate_key_conflicts(typed_log(spark, folder))


def exact_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Message values published more than once, byte for byte."""
    return ops.exact_replays(canonical_log(spark, folder))


def late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages published more than an hour after their trade time."""
    return ops.late_quotes(typed_log(spark, folder, keep=(*POSITIONS, "timestamp")), 3600)


def publish_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile delay from trade to publication per topic and day, over both logs."""
    keep = ("topic", "timestamp")
    return ops.publish_delay_by_day(
        typed_log(spark, folder, "canonical", keep).unionByName(typed_log(spark, folder, "verbose", keep))
    )


def cross_dialect_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose first arrivals in both dialects exist, and whether their values agree."""
    canonical = ops.first_arrival(typed_log(spark, folder, "canonical"))
    verbose = ops.first_arrival(typed_log(spark, folder, "verbose"))
    return ops.source_overlap(canonical, verbose)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys among good canonical messages."""
    return ops.approx_distinct_keys(typed_log(spark, folder))


def approx_distinct_symbols_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct symbols per topic among good canonical messages."""
    return ops.approx_distinct_symbols_by_topic(typed_log(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols with at least 1% of good canonical messages."""
    return ops.heavy_symbols(typed_log(spark, folder), 0.01)


def approx_key_duplication_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Good canonical messages that repeat an earlier key."""
    return ops.key_duplication(typed_log(spark, folder))


def symbol_message_share(spark: SparkSession, folder: str) -> DataFrame:
    """Good canonical messages per symbol and their share of all good messages."""
    return ops.symbol_message_share(typed_log(spark, folder))


def distinct_keys_by_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct quote keys per topic over 1, 7 and 30 days, from saved daily summaries."""
    summaries = f"{new_run(spark, 'daily-keys')}/summaries"
    save_summaries(ops.daily_key_summaries(typed_log(spark, folder, keep=("topic", "timestamp"))), summaries, load=1)
    return ops.distinct_keys_by_range(read_summaries(spark, summaries))


def price_field_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's price fields depart from the seven days before, from saved daily summaries."""
    summaries = f"{new_run(spark, 'daily-prices')}/summaries"
    decoded = decode_messages(spread_for_decoding(canonical_log(spark, folder)), "canonical", keep=("timestamp",))
    save_summaries(ops.daily_price_summaries(ops.conversion_audit(decoded, keep=("timestamp",))), summaries, load=1)
    return ops.price_shifts(read_summaries(spark, summaries))


def message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic over both logs."""
    return ops.message_count(both_logs(spark, folder))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Next read position of every topic partition of both logs."""
    return ops.end_offsets(both_logs(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, payload bytes and share of topic per topic partition of both logs."""
    return ops.partition_load(both_logs(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Unread messages per consumer group and topic partition."""
    return ops.consumer_lag(both_logs(spark, folder), read_table(spark, folder, CONSUMER_OFFSETS))


def unread_message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Unread and total messages per topic for the loader's consumer group."""
    return ops.unread_message_count(both_logs(spark, folder), read_table(spark, folder, CONSUMER_OFFSETS), LOADER_GROUP)


def batch_scan(spark: SparkSession, folder: str, topic: str = "quotes_other") -> DataFrame:
    """Every message of one topic from its earliest offset."""
    log = canonical_log(spark, folder).where(F.col("topic") == F.lit(topic))
    return log.select("topic", "partition", "offset", "timestamp", "value")


def incremental_scan(spark: SparkSession, folder: str, group_id: str = LOADER_GROUP) -> DataFrame:
    """Canonical messages at or after the consumer group's saved positions."""
    positions = group_positions(read_table(spark, folder, CONSUMER_OFFSETS), group_id)
    since = messages_since(canonical_log(spark, folder), positions)
    return since.select("topic", "partition", "offset", "timestamp", "value")


def select_watchlist(spark: SparkSession, folder: str, list_name: str = "core") -> DataFrame:
    """Good canonical quotes whose symbol is on the watchlist."""
    return ops.select_watchlist(typed_log(spark, folder), read_table(spark, folder, WATCHLISTS), list_name)


def select_watchlist_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Good canonical quotes matching any watchlist entry on symbol and exchange."""
    return ops.select_watchlist_by_exchange(typed_log(spark, folder), read_table(spark, folder, WATCHLISTS))


def watchlist_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist entries matched by no stored quote and no good message."""
    return ops.watchlist_unmatched(
        read_table(spark, folder, WATCHLISTS), stored_quotes(spark, folder), typed_log(spark, folder)
    )


def stored_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in the canonical log against keys already stored."""
    return ops.stored_key_coverage(typed_log(spark, folder), stored_quotes(spark, folder))


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What a last-arrival upsert of the canonical log would do to the stored table."""
    return ops.merge_outcome_counts(typed_log(spark, folder), stored_quotes(spark, folder), canonical_log(spark, folder))


# Reference SQL (DuckDB, over the tables registered as views under their names) for the
# jobs above whose result SQL can state without decoding messages.

LOGS_SQL = """
    SELECT topic, "partition", "offset", "timestamp", value FROM quote_messages
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value FROM verbose_messages
"""

MESSAGE_COUNT_SQL = f"""
SELECT topic, count(*) AS n FROM ({LOGS_SQL}) GROUP BY topic
"""

END_OFFSETS_SQL = f"""
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM ({LOGS_SQL}) GROUP BY topic, "partition"
"""

PARTITION_LOAD_SQL = f"""
SELECT topic, "partition", count(*) AS n,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM ({LOGS_SQL}) GROUP BY topic, "partition"
"""

GROUP_POSITIONS_SQL = """
    SELECT group_id, topic, "partition", next_offset AS position FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
        FROM consumer_offsets) WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH logs AS ({LOGS_SQL}),
parts AS (SELECT DISTINCT topic, "partition" FROM logs),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
pos AS ({GROUP_POSITIONS_SQL})
SELECT g.group_id, p.topic, p."partition", pos.position,
       (SELECT count(*) FROM logs l WHERE l.topic = p.topic AND l."partition" = p."partition"
          AND (pos.position IS NULL OR l."offset" >= pos.position)) AS lag
FROM groups g CROSS JOIN parts p
LEFT JOIN pos ON pos.group_id = g.group_id AND pos.topic = p.topic AND pos."partition" = p."partition"
"""

UNREAD_MESSAGE_COUNT_SQL = f"""
WITH logs AS ({LOGS_SQL}),
pos AS (SELECT * FROM ({GROUP_POSITIONS_SQL}) WHERE group_id = 'quote-loader')
SELECT l.topic,
       count(*) FILTER (WHERE pos.position IS NULL OR l."offset" >= pos.position) AS unread,
       count(*) AS total
FROM logs l LEFT JOIN pos ON pos.topic = l.topic AND pos."partition" = l."partition"
GROUP BY l.topic
"""

BATCH_SCAN_SQL = """
SELECT topic, "partition", "offset", "timestamp", value FROM quote_messages WHERE topic = 'quotes_other'
"""

INCREMENTAL_SCAN_SQL = f"""
WITH pos AS (SELECT * FROM ({GROUP_POSITIONS_SQL}) WHERE group_id = 'quote-loader')
SELECT m.topic, m."partition", m."offset", m."timestamp", m.value
FROM quote_messages m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
WHERE pos.position IS NULL OR m."offset" >= pos.position
"""

EXACT_REPLAYS_SQL = """
WITH r AS (
    SELECT topic, "partition", "offset",
           count(*) OVER (PARTITION BY value) AS copies,
           row_number() OVER (PARTITION BY value ORDER BY topic, "partition", "offset") AS rn
    FROM quote_messages WHERE value IS NOT NULL)
SELECT topic AS first_topic, "partition" AS first_partition, "offset" AS first_offset, copies
FROM r WHERE rn = 1 AND copies >= 2
"""
