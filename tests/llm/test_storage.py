"""Intermediate tables of the training-data jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from quotestream.llm import storage


def test_saving_bounds_the_batches_in_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = storage.saved(texts.mapInArrow(sizes, "size long"), "sizes").agg(F.max("size"), F.sum("size")).first()
    assert found[0] < 8 << 20 and found[1] >= 20 << 20
