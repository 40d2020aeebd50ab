"""Cleaning and typing rules for the text fields of a quote.

Each rule maps a text column to a typed column, giving null when the text is unusable.
A null anywhere in a quote's typed fields marks the whole message as bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotestream.schema import TRADE_TIME_PATTERN

# A decimal number with an optional sign and no exponent: "4.31", "+4.31", "-0.36", "12".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An integer with an optional sign: "100", "+100", "-5".
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A trade time as the wire writes it: whole seconds and a literal Z.
TRADE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# The white-space characters trimmed from number text: ASCII space and controls
# \t \n \v \f \r, the separators \x1c-\x1f, and the Unicode spaces \x85, \xa0,
# \u1680, \u2000-\u200a, \u2028, \u2029, \u202f, \u205f and \u3000.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def clean_text(text: Column) -> Column:
    """Remove every double quote; an empty result is unusable."""
    cleaned = F.translate(text, '"', "")
    return F.when(cleaned != "", cleaned)


def trim_space(text: Column) -> Column:
    """Remove surrounding white space (the set in :data:`WHITE_SPACE`)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def _number_text(text: Column) -> Column:
    return trim_space(F.translate(text, ",", ""))


def parse_decimal(text: Column) -> Column:
    """Remove commas and surrounding space, then read a signed decimal as the nearest double."""
    cleaned = _number_text(text)
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def parse_size(text: Column) -> Column:
    """Remove commas and surrounding space, then read a signed integer within 32 bits."""
    cleaned = _number_text(text)
    return F.when(cleaned.rlike(INTEGER_PATTERN), cleaned.try_cast("int"))


def parse_trade_time(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; any other form or an impossible date is unusable."""
    return F.when(text.rlike(TRADE_TIME_TEXT), F.try_to_timestamp(text, F.lit(TRADE_TIME_PATTERN)))
