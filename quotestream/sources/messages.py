"""Message-log sources with the columns of a topic source.

A message log is ``key, value, topic, partition, offset, timestamp, timestampType``. It
can live in Kafka or, archived, as Parquet files (one table, or a topic folder written
by :func:`quotestream.sinks.topics.publish`). Batch, streaming and incremental reads
return the same columns, so every downstream operator works on all three.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.partitioning import spread_over_cores
from quotestream.schema import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def _kafka_reader(
    reader, bootstrap_servers: str, topics: Iterable[str], starting: str | None, max_offsets: int | None = None
):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    if starting is not None:
        reader = reader.option("startingOffsets", starting)
    if max_offsets is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def _select_topics(frame: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    frame = frame.select(*MESSAGE_COLUMNS)
    if topics is None:
        return frame
    return frame.where(F.col("topic").isin(list(topics)))


def read_messages(
    spark: SparkSession,
    source: str,
    topics: Iterable[str] | None = None,
    bootstrap_servers: str | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Batch read of a whole message log from its earliest message.

    ``source`` is a Parquet path (a table or topic folder); the topic filter reaches the
    Parquet scan as a pushed filter. With ``bootstrap_servers`` the topics are read from
    Kafka (this path needs the Kafka connector), from the earliest offsets or from those
    that :func:`starting_offsets` gives.
    """
    if bootstrap_servers is not None:
        frame = _kafka_reader(spark.read, bootstrap_servers, topics or [], starting)
        return frame.select(*MESSAGE_COLUMNS)
    return _select_topics(spark.read.schema(MESSAGE_SCHEMA).parquet(source), topics)


def stream_messages(
    spark: SparkSession,
    source: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str | None = None,
    file_pattern: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a message log as messages arrive.

    On files, each new Parquet file is read once; the query's checkpoint records which
    files were consumed, so a restart neither skips nor repeats messages. With
    ``bootstrap_servers`` the topics come from Kafka (needs the Kafka connector); a
    stream with a checkpoint resumes from it, otherwise ``starting_offsets`` applies, by
    default the earliest.
    ``source`` must be a folder; ``file_pattern`` restricts it to matching file names.
    ``max_files_per_trigger`` (files) and ``max_offsets_per_trigger`` (Kafka messages)
    bound each micro-batch, so a backlog is worked off in batches of a known size.
    """
    if bootstrap_servers is not None:
        frame = _kafka_reader(
            spark.readStream, bootstrap_servers, topics or [], starting_offsets or "earliest", max_offsets_per_trigger
        )
        return frame.select(*MESSAGE_COLUMNS)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    return _select_topics(reader.parquet(source), topics)


def group_positions(consumer_offsets: DataFrame, group_id: str) -> DataFrame:
    """Current read position of a consumer group per topic partition.

    The commit with the latest ``committed_at`` counts; equal times go to the larger
    ``next_offset``. Output: ``topic, partition, next_offset``.
    """
    commits = consumer_offsets.where(F.col("group_id") == F.lit(group_id))
    latest = F.max_by(F.col("next_offset"), F.struct("committed_at", "next_offset"))
    return commits.groupBy("topic", "partition").agg(latest.alias("next_offset"))


def starting_offsets(positions: DataFrame, partitions: Mapping[str, int]) -> str:
    """Kafka's ``startingOffsets`` for saved ``positions``, so a read skips what a group has read.

    Kafka wants every partition named: ``partitions`` gives each topic's number of them.
    One without a saved position starts at its earliest message (-2); positions of other
    topics are left out.
    """
    known = positions.where(F.col("topic").isin(list(partitions)) & F.col("next_offset").isNotNull())
    saved = {(row["topic"], row["partition"]): row["next_offset"] for row in known.collect()}
    return json.dumps({topic: {str(p): saved.get((topic, p), -2) for p in range(n)} for topic, n in partitions.items()})


def messages_since(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the saved position of their partition.

    Partitions without a saved position are read whole; positions of partitions that
    hold no messages change nothing.
    """
    saved = positions.select(
        F.col("topic").alias("_p_topic"),
        F.col("partition").alias("_p_partition"),
        F.col("next_offset").alias("_p_next"),
    )
    # One row per topic partition: sent to every task, as a shuffle on so few keys would fill few tasks.
    joined = messages.join(
        F.broadcast(saved),
        (messages["topic"] == saved["_p_topic"]) & (messages["partition"] == saved["_p_partition"]),
        "left",
    )
    kept = joined.where(F.col("_p_next").isNull() | (F.col("offset") >= F.col("_p_next")))
    return kept.select(*messages.columns)


def messages_before(messages: DataFrame, ends: DataFrame) -> DataFrame:
    """Messages below the recorded end offset (``topic, partition, next_offset``) of their partition.

    Fixing the end offsets before a load keeps messages published while it runs for the
    next load; partitions without a recorded end offset contribute nothing.
    """
    bounds = ends.select(
        F.col("topic").alias("_e_topic"), F.col("partition").alias("_e_partition"), F.col("next_offset").alias("_e_next")
    )
    joined = messages.join(
        F.broadcast(bounds), (messages["topic"] == bounds["_e_topic"]) & (messages["partition"] == bounds["_e_partition"])
    )
    return joined.where(F.col("offset") < F.col("_e_next")).select(*messages.columns)


def spread_for_decoding(messages: DataFrame) -> DataFrame:
    """Spread a batch log over every core before CPU-heavy decoding (see :func:`spread_over_cores`).

    Rows are hash-partitioned on their unique position, which is deterministic and so
    safe to recompute after a lost executor.
    """
    return spread_over_cores(messages, "topic", "partition", "offset")
