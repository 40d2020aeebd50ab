"""Encoding laws: decoding and typing an encoded quote gives the quote back."""

from __future__ import annotations

import pytest

from quotestream.operators.decoding import decode_messages
from quotestream.plans import stored




def test_stored_quotes_round_trip(spark, small_dir):
    rows = {r.dialect: (r.n, r.n_equal) for r in stored.round_trip_check(spark, small_dir).collect()}
    n = spark.read.parquet(f"{small_dir}/stock_quotes.parquet").count()
    assert rows == {"canonical": (n, n), "verbose": (n, n)}
