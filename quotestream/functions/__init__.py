"""Column rules: JSON field extraction, value parsing and message encoding.

Every function here returns a Spark Column built from built-in expressions, so the
rules run inside whole-stage code generation on batch and streaming DataFrames alike.
"""

from quotestream.functions.json_fields import json_array_fields, json_object_fields, json_string_content
from quotestream.functions.rules import (
    clean_text,
    parse_decimal,
    parse_size,
    parse_trade_time,
    trim_space,
    utf8_text,
)
from quotestream.functions.encoding import decimal_text, symbol_bucket, trade_time_text, utc_date, version_micros

__all__ = [
    "json_array_fields",
    "json_object_fields",
    "json_string_content",
    "clean_text",
    "parse_decimal",
    "parse_size",
    "parse_trade_time",
    "trim_space",
    "utf8_text",
    "decimal_text",
    "symbol_bucket",
    "trade_time_text",
    "utc_date",
    "version_micros",
]
