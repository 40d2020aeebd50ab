"""Rendering typed values back to wire text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def version_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01T00:00:00Z: the version a quote carries in the store."""
    return F.unix_micros(ts)


def _utc_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(_utc_day(ts))


def symbol_bucket(symbol: Column, buckets: int) -> Column:
    """A stable hash bucket of a symbol in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def trade_time_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC (sub-second parts are dropped)."""
    seconds = F.unix_seconds(ts)
    second_of_day = seconds - _utc_day(ts).cast("bigint") * _SECONDS_PER_DAY
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_from_unix_date(_utc_day(ts)).cast("string"),
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )


def decimal_text(value: Column) -> Column:
    """Shortest text of a double that reads back to the same double, without an exponent.

    Spark writes doubles below 1e-3 or from 1e7 up in scientific notation
    (``1.5716641275305159E-165``); those digits are shifted into plain decimal form
    with string operations, which is exact for every magnitude.
    """
    text = value.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", ""))
    # Digits before the decimal point once the exponent is applied.
    point = F.regexp_extract(text, pattern, 4).cast("int") + 1
    length = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= length, F.concat(digits, F.repeat(F.lit("0"), point - length), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, length)))
    )
    return F.when(F.instr(text, "E") > 0, F.concat(sign, plain)).otherwise(text)
