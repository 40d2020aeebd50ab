"""Row numbers within groups that may be very large.

A window partitioned by a group sends the whole group to one task. For a symbol that
carries a third of all quotes that task would have to sort a third of the table.
:func:`rank_within` computes the same row numbers without that bottleneck:

1. Range-partition the rows on (group, order). Range boundaries are sampled from the
   data, so a huge group is split across many tasks.
2. Sort inside each partition and take each row's position in its partition.
3. Count the rows of each (partition, group) pair: at most one pair per group per
   partition boundary, so this table is small whatever the data's skew.
4. A window over that small table gives, per pair, how many rows of the group lie in
   earlier partitions; the row number is that count plus the row's local position.

The placed rows are checkpointed (written once to the session's shared checkpoint
folder) between steps 2 and 3. Both later steps read them, and they must see the same
partition and position for every row: recomputing the range partitioning twice could
sample different boundaries. The checkpoint also cuts the lineage, so a lost executor
re-reads the written rows instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import shared_folder


def rank_within(
    frame: DataFrame,
    group: str,
    order: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, … within each ``group`` in ``order``.

    ``order`` must make rows unique within a group (add a tiebreak column if it does
    not); then the numbering is deterministic and matches
    ``row_number() over (partition by group order by ...)``.
    """
    spark = frame.sparkSession
    shared_folder(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(group), *order]
    placed = (
        frame.repartitionByRange(parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pairs = placed.groupBy("_part", group).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pairs = pairs.select(F.col("_part").alias("_p_part"), F.col(group).alias("_p_group"), "_first", "_before")
    # The pair table has at most (groups + partitions) rows. Adaptive execution broadcasts
    # it when it turns out small; else the join shuffles on (partition, group), which no
    # single group can skew.
    # Null-safe on the group, so rows with a null group are numbered like any other group.
    matched = (placed["_part"] == pairs["_p_part"]) & placed[group].eqNullSafe(pairs["_p_group"])
    ranked = placed.join(pairs, matched)
    rank = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_part", "_seq", "_first", "_before", "_p_part", "_p_group")
