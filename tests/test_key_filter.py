"""Bloom filters of stored keys: inserts equal brute force, and unknown keys need no stored partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestream.plans import loads
from quotestream.plans.common import seeded_store, stored_quotes, typed_log
from quotestream.session import run_folder
from quotestream.sinks.store import with_partition_columns
from tests import helpers as H


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_filtered_insert_matches_brute_force(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = H.insert_if_absent(H.stored_rows(spark, folder), H.good_messages(spark, folder))
    assert H.table_tuples(loads.insert_with_key_filter(spark, folder)) == expected


def test_the_filter_learns_from_each_insert(spark, small_dir):
    run = run_folder(spark, "test-key-filter")
    store = seeded_store(spark, small_dir, run)
    known = store.build_key_filter(f"{run}/filter")
    typed = typed_log(spark, small_dir)
    store.insert_new(typed, key_filter=known)
    first = H.table_tuples(store.read())
    store.insert_new(typed, key_filter=known)
    assert H.table_tuples(store.read()) == first
    keyed = with_partition_columns(store.read().where("last_trade_date_time is not null"))
    assert known.flag(keyed).where("not known").isEmpty()


def test_few_unknown_keys_look_known(spark, small_dir):
    run = run_folder(spark, "test-key-filter")
    store = seeded_store(spark, small_dir, run)
    known = store.build_key_filter(f"{run}/filter")
    # Made-up symbols on the stored days.
    others = with_partition_columns(stored_quotes(spark, small_dir).withColumn("symbol", F.concat(F.lit("made-up-"), "symbol")))
    assert known.flag(others).where("known").count() <= 0.03 * others.count()


def test_a_filtered_insert_computes_its_quotes_once(spark, small_dir):
    run = run_folder(spark, "test-key-filter")
    store = seeded_store(spark, small_dir, run)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    typed = typed_log(spark, small_dir)
    store.insert_new(typed.mapInArrow(counted, typed.schema), key_filter=store.build_key_filter(f"{run}/filter"))
    assert seen.value == typed.count()
