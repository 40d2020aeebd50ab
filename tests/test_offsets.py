"""Where reads of a message log start for a consumer group."""

from __future__ import annotations

import json

from quotestream.plans.common import canonical_log
from quotestream.sources.messages import group_positions, messages_since, spread_for_decoding, starting_offsets


def test_reads_start_at_saved_positions_else_at_the_earliest_message(spark):
    positions = spark.createDataFrame(
        [("quotes", 0, 17), ("quotes", 2, None), ("gone", 0, 5)], "topic string, partition int, next_offset long"
    )
    found = json.loads(starting_offsets(positions, {"quotes": 3, "other": 1}))
    assert found == {"quotes": {"0": 17, "1": -2, "2": -2}, "other": {"0": -2}}


def test_building_an_incremental_read_runs_no_job(spark, small_dir):
    commits = spark.read.parquet(f"{small_dir}/consumer_offsets.parquet")
    log = canonical_log(spark, small_dir)
    spark.sparkContext.setJobGroup("building", "an incremental read")
    read = messages_since(spread_for_decoding(log), group_positions(commits, "quote-loader"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    assert not started and read.count() <= log.count()
