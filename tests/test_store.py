"""The stored quote table: write policies against brute force, idempotence, layout and DDL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quotestream.plans import loads, stored
from quotestream.plans.common import seeded_store, typed_log
from quotestream.session import run_folder, unique_name
from quotestream.sinks.store import QuoteStore, ensure_table, reconcile_table, with_partition_columns
from tests import helpers as H


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_insert_if_absent_matches_brute_force(spark, folder):
    expected = H.insert_if_absent(H.stored_rows(spark, folder), H.good_messages(spark, folder))
    assert H.table_tuples(loads.insert_if_absent(spark, folder)) == expected


def test_upsert_last_matches_brute_force(spark, small_dir):
    expected = H.upsert_last(H.stored_rows(spark, small_dir), H.good_messages(spark, small_dir))
    assert H.table_tuples(loads.upsert_last(spark, small_dir)) == expected


def test_upsert_column_max_matches_brute_force(spark, small_dir):
    expected = H.upsert_column_max(H.stored_rows(spark, small_dir), H.good_messages(spark, small_dir))
    assert H.table_tuples(loads.upsert_column_max(spark, small_dir)) == expected


def test_combined_dialects_match_brute_force(spark, small_dir):
    good = H.good_messages(spark, small_dir) + H.good_messages(spark, small_dir, "verbose_messages", "verbose")
    good.sort(key=lambda g: g[0])
    expected = H.insert_if_absent(H.stored_rows(spark, small_dir), good)
    assert H.table_tuples(loads.combined_dialect_ingest(spark, small_dir)) == expected


def _files(root):
    found = {}
    for base, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(base, name)
                with open(path, "rb") as handle:
                    found[path] = handle.read()
    return found


def _table_dir(spark, store):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {store.name}").where("col_name = 'Location'").first().data_type
    return location.replace("file:", "")


def test_insert_twice_changes_nothing_and_keeps_files(spark, small_dir):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-insert"))
    typed = typed_log(spark, small_dir)
    store.insert_new(typed)
    first = H.table_tuples(store.read())
    before = _files(_table_dir(spark, store))
    store.insert_new(typed)
    assert H.table_tuples(store.read()) == first
    after = _files(_table_dir(spark, store))
    assert all(after.get(path) == data for path, data in before.items())
    keys = store.read().groupBy("symbol", "last_trade_date_time").count()
    assert keys.where("count > 1").count() == 0


def test_upsert_twice_is_stable_and_keeps_other_days(spark, small_dir):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-upsert"))
    batch = typed_log(spark, small_dir).where(F.col("last_trade_date_time") < F.lit("2026-03-20").cast("timestamp"))
    before = _files(_table_dir(spark, store))
    store.upsert(batch, tie="last")
    once = H.table_tuples(store.read())
    store.upsert(batch, tie="last")
    assert H.table_tuples(store.read()) == once
    after = _files(_table_dir(spark, store))
    untouched = [p for p in before if p.split("trade_date=")[1][:10] > "2026-03-20"]
    assert untouched and all(after.get(p) == before[p] for p in untouched)


@pytest.mark.parametrize("tie", ["last", "column_max"])
def test_same_upsert_again_writes_nothing(spark, small_dir, tie):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-again"))
    typed = typed_log(spark, small_dir)
    store.upsert(typed, tie=tie)
    before = _files(_table_dir(spark, store))
    store.upsert(typed, tie=tie)
    assert _files(_table_dir(spark, store)) == before


def test_upsert_does_not_gather_the_rows_of_a_day(spark, small_dir):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-carried"))
    stored = with_partition_columns(store.read(), store.buckets)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        kept = store._carried_over(stored.where("symbol < 'M'"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    joins = [line for line in plan.splitlines() if "Join" in line and "[trade_date#" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_rows_survive_a_failed_overwrite(spark, small_dir, monkeypatch):
    run = run_folder(spark, "test-failure")
    store = seeded_store(spark, small_dir, run)
    typed = typed_log(spark, small_dir)
    expected = H.upsert_last(H.stored_rows(spark, small_dir), H.good_messages(spark, small_dir))
    staging = f"{run}/staging"
    monkeypatch.setattr("quotestream.sinks.store.run_folder", lambda *_: staging)
    write = store._write

    def fail_after_removal(quotes, overwrite):
        for day in quotes.select("trade_date").distinct().collect():
            spark.sql(f"ALTER TABLE {store.name} DROP IF EXISTS PARTITION (trade_date = '{day[0]}')")
        raise OSError("disk full")

    monkeypatch.setattr(store, "_write", fail_after_removal)
    with pytest.raises(OSError, match="disk full"):
        store.upsert(typed)
    write(spark.read.parquet(staging), overwrite=True)
    assert H.table_tuples(store.read()) == expected


def test_history_reads_only_its_partitions(spark, small_dir):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-history"), symbol_buckets=4)
    span = ("QZB", "2026-03-09T00:00:00Z", "2026-03-16T00:00:00Z")
    found = sorted(map(tuple, store.history(*span).collect()))
    assert found and found == sorted(map(tuple, stored.symbol_history_range(spark, small_dir, *span).collect()))
    files = {name.split("trade_date=")[1][:10] for name in store.read_range(*span).inputFiles()}
    assert files <= {f"2026-03-{day:02}" for day in range(9, 17)}
    assert len({name.split("symbol_bucket=")[1][0] for name in store.read_range(*span).inputFiles()}) == 1


def test_ensure_table_names_and_idempotence(spark, small_dir):
    namespace = unique_name("ks")
    location = f"{run_folder(spark, 'test-ensure')}/{namespace}.db"
    first = sorted(ensure_table(spark, namespace, "stocks", location).collect())
    assert [r.column_name for r in first] == sorted(
        ["symbol", "last_trade_date_time", "change_percent", "change_price", "last_close_price",
         "last_trade_price", "last_trade_size", "stock_index"]
    )
    QuoteStore(spark, namespace, "stocks").append(spark.read.parquet(f"{small_dir}/stock_quotes.parquet"))
    assert sorted(ensure_table(spark, namespace, "stocks").collect()) == first
    assert spark.table(f"{namespace}.stocks").count() == spark.read.parquet(f"{small_dir}/stock_quotes.parquet").count()
    for bad in ["1abc", "bad-name", "select", "Table", ""]:
        with pytest.raises(ValueError, match="invalid"):
            ensure_table(spark, bad, "stocks")
        with pytest.raises(ValueError, match="invalid"):
            ensure_table(spark, namespace, bad)


def test_reconcile_raises_by_default_and_rebuilds_on_request(spark, small_dir):
    namespace = unique_name("ks")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{run_folder(spark, 'test-reconcile')}/{namespace}.db'")
    quotes = spark.read.parquet(f"{small_dir}/stock_quotes.parquet")
    quotes.drop("stock_index").withColumn("note", F.lit("x")).write.saveAsTable(f"{namespace}.stocks")
    with pytest.raises(ValueError, match="stock_index"):
        reconcile_table(spark, namespace, "stocks")
    assert spark.table(f"{namespace}.stocks").count() == quotes.count()
    assert reconcile_table(spark, namespace, "stocks", "report") == ["stock_index"]
    assert reconcile_table(spark, namespace, "stocks", "recreate") == ["stock_index"]
    assert spark.table(f"{namespace}.stocks").count() == 0
    assert reconcile_table(spark, namespace, "stocks") == []
    quotes.write.saveAsTable(f"{namespace}.wide", format="parquet")
    spark.sql(f"ALTER TABLE {namespace}.wide ADD COLUMNS (extra STRING)")
    assert reconcile_table(spark, namespace, "wide") == []


def test_bucketed_table_gives_the_same_results_and_rewrites_only_affected_buckets(spark, small_dir):
    store = seeded_store(spark, small_dir, run_folder(spark, "test-buckets"), symbol_buckets=4)
    assert store.buckets == 4
    typed = typed_log(spark, small_dir)
    store.insert_new(typed)
    expected = H.insert_if_absent(H.stored_rows(spark, small_dir), H.good_messages(spark, small_dir))
    assert H.table_tuples(store.read()) == expected
    assert store.read().count() == spark.table(store.name).select("symbol_bucket").count()
    assert {r[0] for r in spark.table(store.name).select("symbol_bucket").distinct().collect()} <= {0, 1, 2, 3}
    one_symbol = typed.where(F.col("symbol") == "QZB")
    before = _files(_table_dir(spark, store))
    store.upsert(one_symbol, tie="last")
    after = _files(_table_dir(spark, store))
    bucket = spark.table(store.name).where("symbol = 'QZB'").select("symbol_bucket").first()[0]
    others = [p for p in before if f"symbol_bucket={bucket}" not in p]
    assert others and all(after.get(p) == before[p] for p in others)
    good = H.good_messages(spark, small_dir)
    expected_after = H.upsert_last(
        [dict(zip(H.R.QUOTE_COLUMNS, t)) for t in expected], [g for g in good if g[1]["symbol"] == "QZB"]
    )
    assert H.table_tuples(store.read()) == expected_after


def _loader_positions(spark, folder):
    latest = {}
    for r in spark.read.parquet(f"{folder}/consumer_offsets.parquet").collect():
        if r.group_id != "quote-loader":
            continue
        key = (r.topic, r.partition)
        rank = (r.committed_at, r.next_offset)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r.next_offset)
    return {k: v[1] for k, v in latest.items()}


@pytest.mark.parametrize("tie", ["last", "column_max"])
def test_verbose_load_matches_brute_force(spark, folder, tie):
    positions = _loader_positions(spark, folder)
    good = [
        g for g in H.good_messages(spark, folder, "verbose_messages", "verbose")
        if g[2].offset >= positions.get((g[2].topic, g[2].partition), -1)
    ]
    stored = H.stored_rows(spark, folder)
    if tie == "last":
        expected = H.upsert_last(stored, good)
        got = loads.verbose_load_job(spark, folder)
    else:
        expected = H.upsert_column_max(stored, good)
        got = loads.verbose_load_column_max_job(spark, folder)
    assert H.table_tuples(got) == expected
