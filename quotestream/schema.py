"""Names and types shared by every job: the quote record, the message log and the dialects."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored quote record, in table order. The first two columns form the key.
QUOTE_COLUMNS = (
    "symbol",
    "last_trade_date_time",
    "change_percent",
    "change_price",
    "last_close_price",
    "last_trade_price",
    "last_trade_size",
    "stock_index",
)
KEY = ("symbol", "last_trade_date_time")
VALUE_COLUMNS = QUOTE_COLUMNS[2:]
PRICE_COLUMNS = ("change_percent", "change_price", "last_close_price", "last_trade_price")
TEXT_COLUMNS = ("symbol", "stock_index")

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("last_trade_date_time", T.TimestampType()),
        T.StructField("change_percent", T.DoubleType()),
        T.StructField("change_price", T.DoubleType()),
        T.StructField("last_close_price", T.DoubleType()),
        T.StructField("last_trade_price", T.DoubleType()),
        T.StructField("last_trade_size", T.IntegerType()),
        T.StructField("stock_index", T.StringType()),
    ]
)

# Field names of the verbose message dialect, one per quote column, in QUOTE_COLUMNS order.
VERBOSE_KEYS = (
    "StockSymbol",
    "LastTradeDateTime",
    "ChangePercent",
    "Change",
    "PreviousClosePrice",
    "LastTradePrice",
    "LastTradeSize",
    "Index",
)
# Field names of the quote feed, one per quote column, in QUOTE_COLUMNS order.
FEED_KEYS = ("t", "lt_dts", "cp", "c", "pcls_fix", "l", "s", "e")

CANONICAL_TO_VERBOSE = dict(zip(QUOTE_COLUMNS, VERBOSE_KEYS))
CANONICAL_TO_FEED = dict(zip(QUOTE_COLUMNS, FEED_KEYS))

# A message's position in its log. Arrival order is ascending over these columns,
# with the topic compared by its UTF-8 bytes (Spark's default string order).
POSITION = ("topic", "partition", "offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Wire format of a trade time: whole seconds, UTC, with a literal Z.
TRADE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# The partition columns of the stored table: the UTC calendar day of the trade time, and
# a hash bucket of the symbol (so an upsert rewrites a day's affected buckets, not the day).
TRADE_DATE = "trade_date"
SYMBOL_BUCKET = "symbol_bucket"
PARTITION_COLUMNS = (TRADE_DATE, SYMBOL_BUCKET)
# Table property holding a table's number of symbol buckets, fixed when it is created.
BUCKETS_PROPERTY = "quotestream.symbol_buckets"

DIALECTS = ("canonical", "verbose")
