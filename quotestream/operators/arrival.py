"""Choosing one quote per key from many candidates.

Insert-if-absent keeps a key's first good arrival; the last-arrival upsert keeps its
last; the column-max rule picks each value column on its own. All three are hash-
partitioned aggregations on the key with partial (map-side) aggregation, so a key
delivered many times is reduced inside each map task before the shuffle and never
sends all its copies to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.schema import KEY, POSITION, PRICE_COLUMNS, QUOTE_COLUMNS, VALUE_COLUMNS


def pick_arrival(quotes: DataFrame, order: Sequence[str], carry: Sequence[str], latest: bool) -> DataFrame:
    """Per key, the ``carry`` and ``order`` columns of its first (or ``latest``) arrival by ``order``."""
    # A struct compares field by field, so with the order columns first the minimum is
    # the earliest arrival and the maximum the latest; the other fields ride along.
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    chosen = (F.max if latest else F.min)(packed).alias("_w")
    picked = quotes.groupBy(*[F.col(c) for c in KEY]).agg(chosen)
    return picked.select(*KEY, *[F.col("_w").getField(c).alias(c) for c in (*carry, *order)])


def first_arrival(quotes: DataFrame, order: Sequence[str] = POSITION) -> DataFrame:
    """One row per key: the values of its first arrival by ``order`` (which must be unique)."""
    out = pick_arrival(quotes, order, VALUE_COLUMNS, latest=False)
    return out.select(*QUOTE_COLUMNS, *order)


def last_arrival(quotes: DataFrame, order: Sequence[str] = POSITION) -> DataFrame:
    """One row per key: the values of its last arrival by ``order`` (which must be unique)."""
    out = pick_arrival(quotes, order, VALUE_COLUMNS, latest=True)
    return out.select(*QUOTE_COLUMNS, *order)


def _double_rule(c: str) -> Column:
    # The minimum when any candidate is negative, otherwise the maximum.
    return F.when(F.min(c) < 0, F.min(c)).otherwise(F.max(c))


def _size_rule(c: str) -> Column:
    # The negative value closest to zero when any candidate is negative, otherwise the maximum.
    return F.when(F.min(c) < 0, F.max(F.when(F.col(c) < 0, F.col(c)))).otherwise(F.max(c))


def column_max(candidates: DataFrame) -> DataFrame:
    """One row per key, each value column chosen independently over the key's candidates.

    This reproduces a store that keeps, for every column, the greatest value by byte
    order when all versions tie: for doubles the minimum if any candidate is negative,
    else the maximum; for the size the negative value closest to zero if any, else the
    maximum; for the exchange name the greatest by UTF-8 bytes. Only min/max
    aggregates are used, so partial aggregation applies.
    """
    rules = [_double_rule(c).alias(c) for c in PRICE_COLUMNS]
    rules.append(_size_rule("last_trade_size").alias("last_trade_size"))
    rules.append(F.max("stock_index").alias("stock_index"))
    return candidates.groupBy(*KEY).agg(*rules).select(*QUOTE_COLUMNS)


def with_arrival_rank(frame: DataFrame, rank: int, order: Sequence[str]) -> DataFrame:
    """Add arrival columns ``_src`` (``rank``) and ``order`` so frames of different origin can be unioned."""
    cols = [F.lit(rank).alias("_src")] + [F.col(c) for c in order]
    return frame.select(*[F.col(c) for c in QUOTE_COLUMNS], *cols)
