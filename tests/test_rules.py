"""Value rules on hand-written messages: each case changes one thing in a base quote."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quotestream.operators.decoding import decode_messages, reject_bad_quotes, type_quotes, with_version

# A made-up base quote in the canonical dialect.
BASE = {
    "symbol": "ACME",
    "last_trade_date_time": "2017-08-04T16:00:00Z",
    "change_percent": "0.47",
    "change_price": "+4.31",
    "last_close_price": "923.65",
    "last_trade_price": "927.96",
    "last_trade_size": "100",
    "stock_index": "NASDAQ",
}
BASE_VERSION = 1501862400000000


def messages(spark, payloads):
    rows = [
        (p if p is None or isinstance(p, bytes) else p.encode("utf-8"), "quotes", 0, i)
        for i, p in enumerate(payloads)
    ]
    frame = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    return frame.withColumn("timestamp", F.current_timestamp())


def with_change(**change):
    quote = dict(BASE)
    for k, v in change.items():
        if v is ...:
            quote.pop(k)
        else:
            quote[k] = v
    return json.dumps(quote)


def typed_one(spark, payload):
    rows = type_quotes(decode_messages(messages(spark, [payload]))).collect()
    return rows[0] if rows else None


def test_base_quote_is_typed(spark):
    row = typed_one(spark, json.dumps(BASE))
    assert (row.symbol, row.change_percent, row.change_price, row.last_close_price) == ("ACME", 0.47, 4.31, 923.65)
    assert (row.last_trade_price, row.last_trade_size, row.stock_index) == (927.96, 100, "NASDAQ")
    version = with_version(type_quotes(decode_messages(messages(spark, [json.dumps(BASE)])))).first().version
    assert version == BASE_VERSION


def test_version_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = with_version(type_quotes(decode_messages(messages(spark, [json.dumps(BASE)]))))
        assert frame.first().version == BASE_VERSION
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "change, column, expected",
    [
        ({"last_trade_price": "1,027.96"}, "last_trade_price", 1027.96),
        ({"last_trade_size": "1,200"}, "last_trade_size", 1200),
        ({"last_trade_size": " 12 "}, "last_trade_size", 12),
        ({"symbol": 'AC"ME'}, "symbol", "ACME"),
        ({"change_price": "-0.36"}, "change_price", -0.36),
        ({"stock_index": "BÖRSE-NORD"}, "stock_index", "BÖRSE-NORD"),
    ],
)
def test_cleaning_rules(spark, change, column, expected):
    assert typed_one(spark, with_change(**change))[column] == expected


def test_unquoted_number_and_extra_field(spark):
    payload = with_change(last_trade_price=927.96, last_trade_size=17, id="x1", note="long text")
    row = typed_one(spark, payload)
    assert (row.last_trade_price, row.last_trade_size) == (927.96, 17)


@pytest.mark.parametrize(
    "payload, reason",
    [
        (with_change(change_price=""), "bad_number"),
        (with_change(change_price=None), "missing_field"),
        (with_change(last_trade_size="12.0"), "bad_number"),
        (with_change(last_trade_size="2147483648"), "bad_number"),
        (with_change(last_trade_price="1.027.96"), "bad_number"),
        (with_change(last_trade_price="N/A"), "bad_number"),
        (with_change(last_trade_date_time="2017-02-30T00:00:00Z"), "bad_time"),
        (with_change(last_trade_date_time="2017-08-04T16:00:00+01"), "bad_time"),
        (with_change(last_trade_date_time="2017-08-04"), "bad_time"),
        (with_change(last_trade_date_time="2017-08-04 16:00:00Z"), "bad_time"),
        (with_change(stock_index=...), "missing_field"),
        (with_change(symbol='""'), "bad_text"),
        ('{"symbol":', "not_json"),
        (None, "not_json"),
        ("", "not_json"),
        ("{'symbol': 'ACME'}", "not_json"),
        ("[" + json.dumps(BASE) + "]", "not_json"),
        (json.dumps(json.dumps(BASE)), "not_json"),
        (json.dumps(BASE) + " trailing", "not_json"),
        (with_change(symbol={"nested": 1}), "missing_field"),
        (with_change(stock_index=True), "missing_field"),
    ],
)
def test_bad_messages_and_reasons(spark, payload, reason):
    frame = messages(spark, [payload])
    assert type_quotes(decode_messages(frame)).count() == 0
    rejected = reject_bad_quotes(frame).collect()
    assert [r.reason for r in rejected] == [reason]


def test_invalid_utf8_in_extra_field_is_still_good(spark):
    payload = with_change(note="x").encode("utf-8").replace(b'"x"', b'"\xff\xfe"')
    row = type_quotes(decode_messages(messages(spark, [payload]))).first()
    assert row.symbol == "ACME"
    raw = reject_bad_quotes(messages(spark, [payload + b"{"])).first().raw
    assert "�" in raw


def test_number_text_is_kept_when_decoding(spark):
    payload = '{"symbol": "A", "change_percent": 1.32, "last_trade_size": 17, "change_price": "+0.09"}'
    row = decode_messages(messages(spark, [payload])).first()
    assert (row.change_percent, row.last_trade_size, row.change_price) == ("1.32", "17", "+0.09")
    assert row.stock_index is None


def test_strict_typing_fails_and_names_the_message(spark):
    frame = messages(spark, [json.dumps(BASE), "not json"])
    with pytest.raises(Exception, match="offset=1"):
        type_quotes(decode_messages(frame, keep=("topic", "partition", "offset")), on_error="fail").collect()
    good = messages(spark, [json.dumps(BASE)])
    assert type_quotes(decode_messages(good, keep=("topic", "partition", "offset")), on_error="fail").count() == 1


def test_strict_typing_is_not_pruned_by_a_count(spark):
    frame = messages(spark, ["not json"])
    with pytest.raises(Exception, match="bad quote message"):
        type_quotes(decode_messages(frame, keep=("topic", "partition", "offset")), on_error="fail").count()


def test_verbose_dialect(spark):
    verbose = {
        "StockSymbol": "ACME", "LastTradeDateTime": "2017-08-04T16:00:00Z", "ChangePercent": "0.47",
        "Change": "+4.31", "PreviousClosePrice": "923.65", "LastTradePrice": "927.96",
        "LastTradeSize": "100", "Index": "NASDAQ", "ID": "1", "Currency": "USD",
    }
    twice = json.dumps(json.dumps(verbose))
    once = json.dumps(verbose)
    frame = messages(spark, [twice, once])
    rows = type_quotes(decode_messages(frame, "verbose")).collect()
    assert [(r.offset, r.symbol, r.last_trade_size) for r in rows] == [(0, "ACME", 100)]
