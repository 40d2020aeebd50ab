"""Streaming ingest: micro-batches, restart from a checkpoint, quarantine and running state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quotestream.plans import messages, streams
from quotestream.plans.common import seeded_store
from tests import helpers as H


def split_log(spark, folder, target):
    """The canonical log as two files: even offsets first, then odd offsets."""
    log = spark.read.parquet(f"{folder}/quote_messages.parquet")
    log.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(f"{target}/even")
    log.where(F.col("offset") % 2 == 1).coalesce(1).write.parquet(f"{target}/odd")
    # Two files in one folder; the even one is older, so it is read first.
    import glob
    import os
    import shutil
    import time

    os.makedirs(f"{target}/log")
    for i, part in enumerate(["even", "odd"]):
        source = glob.glob(f"{target}/{part}/*.parquet")[0]
        shutil.copy(source, f"{target}/log/{i}-{part}.parquet")
        os.utime(f"{target}/log/{i}-{part}.parquet", (time.time() + i * 10, time.time() + i * 10))
    return f"{target}/log"


def expected_two_batches(spark, folder, policy):
    good = H.good_messages(spark, folder)
    good.sort(key=lambda g: (g[2].offset % 2, g[0]))
    stored = H.stored_rows(spark, folder)
    if policy == "insert":
        return H.insert_if_absent(stored, good)
    return H.upsert_last(stored, good)


def test_replay_with_new_checkpoint_changes_nothing(spark, small_dir):
    once = H.table_tuples(messages_to_table(spark, small_dir))
    assert H.table_tuples(streams.replay_ingest_idempotent(spark, small_dir)) == once


def messages_to_table(spark, folder):
    from quotestream.plans import loads

    return loads.insert_if_absent(spark, folder)


def test_stream_jobs_equal_batch_jobs(spark, small_dir):
    assert H.table_tuples(streams.stream_ingest_job(spark, small_dir)) == H.table_tuples(messages_to_table(spark, small_dir))
    assert sorted(streams.stream_quarantine(spark, small_dir).collect()) == sorted(messages.reject_bad_quotes(spark, small_dir).collect())
    assert sorted(streams.stream_message_count(spark, small_dir).collect()) == sorted(messages.message_count(spark, small_dir).collect())
    assert sorted(streams.stream_end_offsets(spark, small_dir).collect()) == sorted(messages.end_offsets(spark, small_dir).collect())
    scanned = streams.stream_scan(spark, small_dir)
    batch = spark.read.parquet(f"{small_dir}/quote_messages.parquet").where("topic in ('quotes_nasdaq', 'quotes_nyse')")
    assert scanned.count() == batch.count()
    assert scanned.select("topic", "partition", "offset").distinct().count() == batch.count()


def test_running_latest_trade_time(spark, small_dir):
    good = H.good_messages(spark, small_dir)
    expected = {}
    for _, typed, _m in good:
        latest, n = expected.get(typed["symbol"], (None, 0))
        t = typed["last_trade_date_time"]
        expected[typed["symbol"]] = (t if latest is None or t > latest else latest, n + 1)
    got = streams.stream_latest_trade_time(spark, small_dir).withColumn("t", F.unix_seconds("latest_trade")).collect()
    assert {r.symbol: (r.t, r.n) for r in got} == expected
