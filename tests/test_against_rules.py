"""Decoding, typing and unpacking compared message by message with the plain-Python rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestream.operators.decoding import decode_messages, split_good_and_bad, unpack_responses
from tests import plain_rules as R


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("log, dialect", [("quote_messages", "canonical"), ("verbose_messages", "verbose")])
def test_messages_match_rules(spark, folder, log, dialect):
    frame = spark.read.parquet(f"{folder}/{log}.parquet")
    keep = ("topic", "partition", "offset", "value")
    decoded = {(r.topic, r.partition, r.offset): r for r in decode_messages(frame, dialect, keep=keep).collect()}
    flagged = split_good_and_bad(frame, dialect, keep=("topic", "partition", "offset"))
    flagged = flagged.withColumn("ts", F.unix_seconds("last_trade_date_time"))
    checked = 0
    for row in flagged.collect():
        position = (row.topic, row.partition, row.offset)
        source = decoded[position]
        fields = R.decode(source.value, dialect)
        assert {c: source[c] for c in R.QUOTE_COLUMNS} == fields, position
        typed = R.type_fields(fields)
        assert row.reason == R.reason(fields, typed), position
        if row.reason is None:
            mine = {c: row[c] for c in R.QUOTE_COLUMNS}
            mine["last_trade_date_time"] = row.ts
            assert mine == typed, position
        checked += 1
    assert checked == frame.count()


def test_responses_match_rules(spark, folder):
    responses = spark.read.parquet(f"{folder}/feed_responses.parquet")
    unpacked = {}
    for row in unpack_responses(responses).collect():
        unpacked.setdefault(row.response_id, []).append(row)
    for response in responses.collect():
        expected = R.unpack(response.body)
        rows = sorted(unpacked[response.response_id], key=lambda r: (r.quote_index is None, r.quote_index))
        if not expected:
            assert len(rows) == 1 and rows[0].quote_index is None
        else:
            assert [r.quote_index for r in rows] == list(range(len(expected)))
            assert [{k: r[k] for k in R.FEED.values()} for r in rows] == expected
