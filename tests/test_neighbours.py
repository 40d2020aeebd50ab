"""Searches for the nearest row of a group, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quotestream import operators as ops
from quotestream.plans.common import both_logs, canonical_log


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("stretch", [10, 1_000_000])
def test_missing_offsets(spark, folder, stretch):
    archive = both_logs(spark, folder).where("offset % 7 <> 3 and offset % 31 > 5")
    held, expected = {}, set()
    for row in archive.select("topic", "partition", "offset").collect():
        held.setdefault((row.topic, row.partition), set()).add(row.offset)
    for place, offsets in held.items():
        offsets = sorted(offsets)
        expected |= {(*place, a + 1, b - 1, b - a - 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b - a > 1}
    found = [tuple(row) for row in ops.missing_offset_ranges(archive, stretch).collect()]
    assert set(found) == expected and len(found) == len(expected) > 20


@pytest.mark.parametrize("partitions", [None, 5])
def test_truncated_messages(spark, folder, partitions):
    # Some messages of the log are cut on purpose.
    size = F.when(F.col("offset") % 9 == 0, F.floor(F.octet_length("value") / 2)).when(F.col("offset") % 31 == 1, F.lit(14)).otherwise(F.octet_length("value"))
    log = canonical_log(spark, folder).withColumn("value", F.substring(F.col("value"), F.lit(1), size.cast("int")))
    odd = [(b"\xff\xff", 1), (b"{\xff", 2), (b"{", 3), (b'"', 4)]
    more = spark.createDataFrame([(bytearray(v), "odd", 0, i) for v, i in odd], "value binary, topic string, partition int, offset bigint")
    log = log.unionByName(more, allowMissingColumns=True).persist()
    whole = {bytes(r.value) for r in ops.type_quotes(ops.decode_messages(log, keep=("topic", "partition", "offset", "value"))).select("value").collect()}
    bad = {tuple(r) for r in ops.reject_bad_quotes(log).where("reason = 'not_json'").select("topic", "partition", "offset").collect()}
    cut = {place: bytes(r.value) for r in log.collect() if r.value and (place := (r.topic, r.partition, r.offset)) in bad}
    found = ops.complete_truncated(log, partitions).collect()
    assert len(found) == len(cut) > 20
    for row in found:
        fitting = [value for value in whole if value.startswith(cut[row.topic, row.partition, row.offset])]
        assert row.n_candidates == len(fitting)
        assert (bytes(row.whole_value) if row.whole_value else None) == (fitting[0] if len(fitting) == 1 else None)
    log.unpersist()
