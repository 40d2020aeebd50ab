"""Repeatable samples that also estimate totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.schema import KEY


def weighted_sample(frame: DataFrame, size: str, n: int, seed: int = 1, keys: Sequence[str] = KEY) -> DataFrame:
    """``n`` rows without repetition, likelier the greater ``size`` is, with the size that each stands for as ``weight``.

    Priority sampling: a row's priority is its size divided by a draw from 0 to 1, and the highest ones
    stay. Every row then stands for its own size, or for the highest priority that was
    left out if that is greater, which makes the sums of any group unbiased. Draws come from a hash
    of ``seed`` and ``keys``, so neither the rows' order nor their layout matters, and samples of
    parts can be merged by priority. Rows without a size above 0 take no part.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    priority = F.col(size) / draw
    # Each task keeps its n + 1 highest, so no more than that leaves it.
    best = frame.where(F.col(size) > 0).withColumn("_priority", priority).orderBy(F.desc("_priority"), *keys).limit(n + 1)
    # The bar is one number, the priority of row n + 1 if there is one.
    bar = best.agg(F.when(F.count(F.lit(1)) > n, F.min("_priority")).otherwise(F.lit(0.0))).scalar()
    kept = best.withColumn("_bar", bar).where(F.col("_priority") > F.col("_bar"))
    return kept.select(*frame.columns, F.greatest(F.col(size).cast("double"), "_bar").alias("weight"))
