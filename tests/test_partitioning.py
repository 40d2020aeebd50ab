"""Rows are dealt evenly over tasks, whatever the layout of files and however few topic partitions there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotestream.partitioning import spread_over_cores
from quotestream.plans.common import canonical_log
from quotestream.sources.messages import messages_before, messages_since


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.parquet(f"{tmp_path}/ids")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        ids = spark.read.parquet(f"{tmp_path}/ids")
        assert ids.rdd.getNumPartitions() > 4 and ids.select(F.spark_partition_id()).distinct().count() == 1
        sizes = [row["count"] for row in spread_over_cores(ids, "id").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(sizes) == 20_000 and max(sizes) < 5_000


def test_position_bounds_do_not_gather_messages_by_topic_partition(spark, small_dir, capsys):
    bounds = spark.createDataFrame([("quotes_nyse", 0, 50)], "topic string, partition int, next_offset long")
    log = canonical_log(spark, small_dir)
    for read in (messages_before(log, bounds), messages_since(log, bounds)):
        read.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    assert messages_before(log, bounds).count() == log.where("topic = 'quotes_nyse' and partition = 0 and offset < 50").count() > 0
