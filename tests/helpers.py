"""Brute-force expectations built in plain Python from the rules module."""

from __future__ import annotations

from tests import plain_rules as R

VALUES = R.QUOTE_COLUMNS[2:]


def good_messages(spark, folder, log="quote_messages", dialect="canonical"):
    """(arrival, typed dict, message row) of every good message, in arrival order."""
    rows = spark.read.parquet(f"{folder}/{log}.parquet").collect()
    rows.sort(key=lambda m: (m.topic.encode(), m.partition, m.offset))
    out = []
    for m in rows:
        fields = R.decode(m.value, dialect)
        typed = R.type_fields(fields)
        if R.reason(fields, typed) is None:
            out.append(((m.topic.encode(), m.partition, m.offset), typed, m))
    return out


def stored_rows(spark, folder):
    out = []
    for r in spark.read.parquet(f"{folder}/stock_quotes.parquet").collect():
        d = r.asDict()
        d["last_trade_date_time"] = None if d["last_trade_date_time"] is None else int(d["last_trade_date_time"].timestamp())
        out.append(d)
    return out


def as_tuple(d):
    return tuple(d[c] for c in R.QUOTE_COLUMNS)


def table_tuples(frame):
    from pyspark.sql import functions as F

    rows = frame.withColumn("last_trade_date_time", F.unix_seconds("last_trade_date_time")).collect()
    return sorted((tuple(r[c] for c in R.QUOTE_COLUMNS) for r in rows), key=repr)


def key_of(d):
    return (d["symbol"], d["last_trade_date_time"])


def insert_if_absent(stored, good):
    keys = {key_of(s) for s in stored}
    result = [as_tuple(s) for s in stored]
    for _, typed, _m in good:
        if key_of(typed) not in keys:
            keys.add(key_of(typed))
            result.append(as_tuple(typed))
    return sorted(result, key=repr)


def upsert_last(stored, good):
    rows = {key_of(s): as_tuple(s) for s in stored}
    for _, typed, _m in good:
        rows[key_of(typed)] = as_tuple(typed)
    return sorted(rows.values(), key=repr)


def upsert_column_max(stored, good):
    candidates = {}
    for s in stored:
        candidates.setdefault(key_of(s), []).append(s)
    for _, typed, _m in good:
        candidates.setdefault(key_of(typed), []).append(typed)
    result = []
    for key, rows in candidates.items():
        out = {"symbol": key[0], "last_trade_date_time": key[1]}
        # Null values are skipped, as SQL min and max skip them.
        for c in R.PRICES:
            values = [r[c] for r in rows if r[c] is not None]
            out[c] = None if not values else (min(values) if any(v < 0 for v in values) else max(values))
        sizes = [r["last_trade_size"] for r in rows if r["last_trade_size"] is not None]
        negative = [v for v in sizes if v < 0]
        out["last_trade_size"] = max(negative) if negative else (max(sizes) if sizes else None)
        indexes = [r["stock_index"] for r in rows if r["stock_index"] is not None]
        out["stock_index"] = max(indexes, key=lambda s: s.encode("utf-8")) if indexes else None
        result.append(as_tuple(out))
    return sorted(result, key=repr)
