"""Positions in message logs: end offsets, counts, consumer lag and partition load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.neighbours import with_nearest
from quotestream.sources.messages import group_positions

OFFSETS_AT_ONCE = 1_000_000


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next read position (greatest offset + 1) of every topic partition holding messages."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def message_count(messages: DataFrame) -> DataFrame:
    """Messages per topic, counting null, undecodable and replayed values."""
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, payload bytes (null as 0) and share of the topic's messages.

    The window runs over the aggregated rows only (one per partition).
    """
    load = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
    )
    topic_total = F.sum("n").over(Window.partitionBy("topic"))
    return load.withColumn("share", F.col("n") / topic_total)


def consumer_lag(messages: DataFrame, consumer_offsets: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: the group's position and messages not yet read.

    Groups come from the commit table; partitions are those holding messages. Offsets
    may have gaps, so lag counts messages at or after the position (all of them when the
    group has no position). The positions of all groups cut a topic partition into
    intervals. Messages are counted once, per interval and with map-side partial
    aggregation; each group then sums the intervals from its position on.
    """
    groups = consumer_offsets.agg(F.sort_array(F.collect_set("group_id")).alias("g")).scalar()
    positions = (
        consumer_offsets.groupBy("group_id", "topic", "partition")
        .agg(F.max_by(F.col("next_offset"), F.struct("committed_at", "next_offset")).alias("position"))
        .select(
            F.col("group_id").alias("_g"),
            F.col("topic").alias("_t"),
            F.col("partition").alias("_p"),
            "position",
        )
    )
    cuts = positions.groupBy("_t", "_p").agg(F.collect_set("position").alias("cuts"))
    reached = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    intervals = (
        messages.select("topic", "partition", "offset")
        .join(cuts, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "left")
        .groupBy("topic", "partition", reached.alias("reached"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = intervals.select("topic", "partition", "reached", "n", F.explode(groups).alias("group_id"))
    joined = per_group.join(
        positions,
        (per_group["group_id"] == positions["_g"])
        & (per_group["topic"] == positions["_t"])
        & (per_group["partition"] == positions["_p"]),
        "left",
    )
    unread = F.col("position").isNull() | (F.col("reached") >= F.col("position"))
    return joined.groupBy("group_id", "topic", "partition").agg(
        F.max("position").alias("position"),
        F.sum(F.when(unread, F.col("n")).otherwise(F.lit(0))).alias("lag"),
    )


def unread_message_count(messages: DataFrame, consumer_offsets: DataFrame, group_id: str) -> DataFrame:
    """Per topic holding messages: messages the group has not read yet, and all messages."""
    positions = group_positions(consumer_offsets, group_id).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("next_offset").alias("_pos")
    )
    joined = messages.join(
        positions,
        (messages["topic"] == positions["_t"]) & (messages["partition"] == positions["_p"]),
        "left",
    )
    unread = F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))
    return joined.groupBy("topic").agg(
        F.count(F.when(unread, F.lit(1))).alias("unread"),
        F.count(F.lit(1)).alias("total"),
    )


def missing_offset_ranges(messages: DataFrame, stretch: int = OFFSETS_AT_ONCE) -> DataFrame:
    """Every unbroken range of offsets that a topic partition lacks between its lowest and highest message.

    Each message is compared with the one before it. A partition is searched in stretches of
    ``stretch`` offsets, so a busy one spreads over many tasks.
    """
    offset = F.col("offset")
    places = messages.select("topic", "partition", "offset")
    found = with_nearest(places, ["topic", "partition"], F.floor(offset / stretch), ["offset"], offset, "_last")
    first, last = F.col("_last.value") + 1, offset - 1
    return found.where(first <= last).select(
        "topic", "partition", first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("n_missing")
    )
