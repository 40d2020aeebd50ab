"""Plan properties: built-in expressions only, pushed filters, partition pruning, bounded shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestream.operators.decoding import split_good_and_bad
from quotestream.plans import common, loads, messages, stored
from quotestream.session import run_folder
from quotestream.sinks.store import with_partition_columns

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(frame) -> str:
    frame.write.format("noop").mode("overwrite").save()
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        messages.type_quotes, messages.first_arrival_per_key, messages.reject_bad_quotes, messages.exact_replays,
        messages.consumer_lag, messages.merge_outcome_counts, stored.newest_first_history, stored.round_trip_check,
        stored.watchlist_latest_quotes, loads.publish_messages,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_decoding_reads_only_needed_columns_and_parses_once(spark, small_dir):
    plan = executed(messages.type_quotes(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "Generate explode(array(" in plan and plan.count("from_json(") == 1


def test_splitting_types_each_field_once(spark, small_dir):
    plan = executed(split_good_and_bad(common.canonical_log(spark, small_dir)))
    assert plan.count("from_json(") == 1 and plan.count("gettimestamp(") == 1


def test_splitting_keeps_the_text_of_bad_messages_only(spark, small_dir):
    flagged = split_good_and_bad(common.canonical_log(spark, small_dir))
    assert flagged.where("reason is null and raw is not null").isEmpty() and not flagged.where("raw is not null").isEmpty()


def test_topic_filter_reaches_the_scan(spark, small_dir):
    plan = executed(messages.batch_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,quotes_other)]" in plan


def test_history_range_filters_reach_the_scan(spark, small_dir):
    frame = common.stored_quotes(spark, small_dir).where(
        (F.col("symbol") == "QZB") & (F.col("last_trade_date_time") >= F.lit("2026-03-09").cast("timestamp"))
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(symbol,QZB)" in plan and "GreaterThanOrEqual(last_trade_date_time" in plan


def test_top_n_limits_each_task_before_the_shuffle(spark, small_dir):
    plan = executed(stored.latest_n_per_symbol(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_store_reads_only_the_batch_partitions(spark, small_dir):
    store = common.seeded_store(spark, small_dir, run_folder(spark, "test-prune"))
    batch = common.typed_log(spark, small_dir).where(F.col("last_trade_date_time") < F.lit("2026-03-04").cast("timestamp"))
    batch = with_partition_columns(batch, store.buckets)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = store._stored_for(batch, by_symbol=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [" in plan and "trade_date#" in plan and "symbol_bucket#" in plan
    assert "GreaterThanOrEqual(symbol," in plan and "LessThanOrEqual(symbol," in plan
    read = store._stored_for(batch, by_symbol=False)
    assert read.select("trade_date").distinct().count() == batch.select("trade_date").distinct().count()
    assert read.count() < store.read().count()
