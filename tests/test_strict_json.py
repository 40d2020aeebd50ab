"""Documents must be whole, and numbers keep their text. All messages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotestream.functions import json_array_fields, json_object_fields
from quotestream.operators.decoding import decode_messages

GOOD = '{"symbol":"QZB","last_trade_price":927.50,"last_trade_size":1e2,"note":"a \\" 5, [1.50}"}'


def fields(spark, text):
    frame = spark.createDataFrame([(text,)], "text string")
    found = json_object_fields(F.col("text"), ["symbol", "last_trade_price", "last_trade_size"])
    return tuple(frame.select(*found.values()).first())


def test_numbers_keep_their_text(spark):
    assert fields(spark, GOOD) == ("QZB", "927.50", "1e2")


@pytest.mark.parametrize("tail", ["}", "} garbage", '{"a":1}', ', "x": 1', ', "w": {"symbol":"EVIL"}', ', {"symbol":"EVIL"}', "]", "]}"])
def test_text_after_the_document_spoils_it(spark, tail):
    assert fields(spark, GOOD + tail) == (None, None, None)


@pytest.mark.parametrize("tail", ["}", "]", ', "x":[1]', ",[]"])
def test_arrays_are_whole_too(spark, tail):
    frame = spark.createDataFrame([('[{"l":1.50}]',), ('[{"l":1.50}]' + tail,)], "text string")
    good, bad = (row[0] for row in frame.select(json_array_fields(F.col("text"), ["l"])).collect())
    assert [element.l for element in good] == ["1.50"] and bad is None


def test_other_charsets(spark):
    log = spark.createDataFrame([('{"symbol":"BÖRSE"}'.encode("utf-16-be"),)], "value binary")
    assert decode_messages(log, keep=(), charset="UTF-16BE").first().symbol == "BÖRSE"
    with pytest.raises(Exception, match="no-such-charset"):
        decode_messages(log, keep=(), charset="no-such-charset").collect()


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    from quotestream.plans import loads, streams

    for table in ("quote_messages", "stock_quotes"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    batch = loads.insert_if_absent(spark, str(tmp_path))
    assert streams.stream_ingest_job(spark, str(tmp_path)).count() == batch.count() == loads.insert_if_absent(spark, small_dir).count()
