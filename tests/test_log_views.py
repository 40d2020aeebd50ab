"""Log views compared with brute-force results from the plain-Python rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotestream.plans import messages
from tests import helpers as H
from tests import plain_rules as R


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_merge_outcome_counts(spark, folder):
    good = H.good_messages(spark, folder)
    stored = {H.key_of(s): H.as_tuple(s) for s in H.stored_rows(spark, folder)}
    last = {}
    for _, typed, _m in good:
        last[H.key_of(typed)] = H.as_tuple(typed)
    total = spark.read.parquet(f"{folder}/quote_messages.parquet").count()
    expected = {
        "inserted": sum(1 for k in last if k not in stored),
        "replaced": sum(1 for k, v in last.items() if k in stored and stored[k][2:] != v[2:]),
        "unchanged": sum(1 for k, v in last.items() if k in stored and stored[k][2:] == v[2:]),
        "untouched": sum(1 for k in stored if k not in last),
        "good_messages": len(good),
        "bad_messages": total - len(good),
    }
    assert messages.merge_outcome_counts(spark, folder).first().asDict() == expected


def test_stored_key_coverage(spark, folder):
    log_keys = {H.key_of(t) for _, t, _m in H.good_messages(spark, folder)}
    stored = {H.key_of(s) for s in H.stored_rows(spark, folder)}
    row = messages.stored_key_coverage(spark, folder).first()
    assert (row.log_keys, row.already_stored, row.new_keys, row.stored_only) == (
        len(log_keys), len(log_keys & stored), len(log_keys - stored), len(stored - log_keys)
    )


def test_cross_dialect_overlap(spark, small_dir):
    def firsts(log, dialect):
        out = {}
        for _, typed, _m in H.good_messages(spark, small_dir, log, dialect):
            out.setdefault(H.key_of(typed), H.as_tuple(typed))
        return out

    canonical = firsts("quote_messages", "canonical")
    verbose = firsts("verbose_messages", "verbose")
    expected = {k: canonical[k][2:] == verbose[k][2:] for k in canonical.keys() & verbose.keys()}
    got = messages.cross_dialect_overlap(spark, small_dir).withColumn("t", F.unix_seconds("last_trade_date_time")).collect()
    assert {(r.symbol, r.t): r.same_values for r in got} == expected


def test_compact_message_log(spark, folder):
    first = {}
    for position, typed, m in H.good_messages(spark, folder):
        first.setdefault(H.key_of(typed), (m.topic, m.partition, m.offset, bytes(m.value)))
    got = messages.compact_message_log(spark, folder).collect()
    assert sorted((r.topic, r.partition, r.offset, bytes(r.value)) for r in got) == sorted(first.values())


def test_watchlist_unmatched(spark, folder):
    known = {s["symbol"] for s in H.stored_rows(spark, folder)} | {t["symbol"] for _, t, _m in H.good_messages(spark, folder)}
    entries = {(e.list_name, e.symbol.strip().upper()) for e in spark.read.parquet(f"{folder}/watchlists.parquet").collect()}
    expected = sorted(e for e in entries if e[1] not in known)
    assert sorted(tuple(r) for r in messages.watchlist_unmatched(spark, folder).collect()) == expected


def test_bad_message_reasons_and_audit(spark, folder):
    counts = Counter()
    audit = {}
    for log, dialect in [("quote_messages", "canonical"), ("verbose_messages", "verbose")]:
        for m in spark.read.parquet(f"{folder}/{log}.parquet").collect():
            fields = R.decode(m.value, dialect)
            reason = R.reason(fields, R.type_fields(fields))
            if reason:
                counts[(m.topic, reason)] += 1
            if dialect == "canonical":
                for c in R.PRICES:
                    audit[(m.topic, m.partition, m.offset, c)] = (fields[c], R.parse_decimal(fields[c]))
    got = {(r.topic, r.reason): r.n for r in messages.bad_message_reasons(spark, folder).collect()}
    assert got == dict(counts)
    rows = messages.conversion_audit(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset, r.field): (r.raw, r.parsed) for r in rows} == audit
