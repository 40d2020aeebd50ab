"""Daily summaries that answer questions about any range of days without the messages.

A summary holds a sketch for each day and group. Sketches merge, so a load summarises only its own
messages, and reading merges what all loads have saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.functions import utc_date
from quotestream.schema import KEY

KEY_SKETCH_BITS = 14
"""2**14 registers: a standard error of 0.8%."""

PRICE_SKETCH_SIZE = 1000
"""Ranks are off by about 0.3%."""

_GRID = 200


def save_summaries(summaries: DataFrame, folder: str, load: int) -> None:
    """Add the summaries of one load; a repeated load replaces its own."""
    summaries.write.mode("overwrite").parquet(f"{folder}/load={load}")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("load")


def daily_key_summaries(quotes: DataFrame) -> DataFrame:
    """``topic, day, keys``: a sketch of the distinct quote keys of each topic and publishing day."""
    day = utc_date(F.col("timestamp")).alias("day")
    return quotes.groupBy("topic", day).agg(F.hll_sketch_agg(F.xxhash64(*KEY), KEY_SKETCH_BITS).alias("keys"))


def distinct_keys_by_range(summaries: DataFrame, n_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct keys per topic over the last 1, 7 and 30 days, up to each day with quotes.

    Every day's sketch goes to the ranges that contain it. There are few of them, and one row per
    topic and day, however many messages there were.
    """
    daily = summaries.groupBy("topic", "day").agg(F.hll_union_agg("keys").alias("keys"))
    ranges = F.explode(F.array(*[F.lit(n) for n in n_days])).alias("n_days")
    spread = daily.select("topic", "day", "keys", ranges)
    spread = spread.select("topic", "n_days", "keys", F.explode(F.expr("sequence(day, date_add(day, n_days - 1))")).alias("last_day"))
    ending = daily.select("topic", F.col("day").alias("last_day"))
    merged = spread.join(ending, ["topic", "last_day"], "left_semi").groupBy("topic", "last_day", "n_days").agg(F.hll_union_agg("keys").alias("keys"))
    return merged.select("topic", "last_day", "n_days", F.hll_sketch_estimate("keys").alias("approx_keys"))


def daily_price_summaries(audit: DataFrame) -> DataFrame:
    """``field, publish_date, n_values, prices`` from ``audit (field, parsed, timestamp)``: how each field's values are spread."""
    values = audit.where("parsed is not null").groupBy("field", utc_date(F.col("timestamp")).alias("publish_date"))
    return values.agg(F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("parsed", F.lit(PRICE_SKETCH_SIZE)).alias("prices"))


def price_shifts(summaries: DataFrame, dates_before: int = 7) -> DataFrame:
    """How far each date's values of a field depart from those of the nearest earlier dates, from 0 to 1.

    ``shift`` is the greatest difference between the two shares of values up to any number
    (Kolmogorov-Smirnov), estimated within 0.02.
    """
    daily = summaries.groupBy("field", "publish_date").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("prices").alias("prices"))
    earlier = Window.partitionBy("field").orderBy("publish_date").rowsBetween(-dates_before, -1)
    paired = daily.withColumn("_list", F.collect_list("prices").over(earlier))
    merged = F.when(F.size("_list") > 0, F.aggregate(F.slice("_list", 2, dates_before), F.get("_list", F.lit(0)), F.kll_sketch_merge_double))
    paired = paired.select("field", "publish_date", "n_values", "prices", merged.alias("_before"))
    # Evenly spread quantiles stand for a distribution: the share up to x is that of quantiles up to x.
    ranks = F.array(*[F.lit((i + 0.5) / _GRID) for i in range(_GRID)])
    paired = paired.select(
        "field", "publish_date", "n_values",
        F.kll_sketch_get_quantile_double("prices", ranks).alias("_now"), F.kll_sketch_get_quantile_double("_before", ranks).alias("_then"))

    def up_to(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x))

    apart = F.transform(F.array_distinct(F.concat("_now", "_then")), lambda x: F.abs(up_to("_now", x) - up_to("_then", x)))
    return paired.select("field", "publish_date", "n_values", (F.array_max(apart) / _GRID).alias("shift"))
