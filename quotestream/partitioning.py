"""Spreading the rows of a scan evenly over tasks.

This depends on nothing else in the package, so sources, operators and sinks can all use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTS_PER_SPLIT = 4


def spread_over_cores(frame: DataFrame, *columns: str) -> DataFrame:
    """``frame`` hash-partitioned on ``columns``, over every core at least.

    Spark splits a Parquet file by bytes, but one task reads a whole row group. A file with
    a million rows in one row group thus scans as many tasks of which one gets all rows, and
    CPU-bound work such as JSON parsing would stay in that task. The number of partitions
    grows with the scan's splits, so tasks stay small however large the table is. A streaming
    frame is returned unchanged. Give it a plain scan: counting the partitions of a frame
    with joins would run them.
    """
    if frame.isStreaming:
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(cores, PARTS_PER_SPLIT * frame.rdd.getNumPartitions()), *columns)
