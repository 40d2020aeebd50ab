"""From raw messages and feed responses to typed quotes.

* :func:`decode_messages` turns message bytes into the eight canonical text fields, for
  either dialect: ``canonical`` (one JSON object) or ``verbose`` (a JSON string holding
  a JSON object with the verbose field names).
* :func:`type_quotes` applies the cleaning and typing rules and keeps good rows.
* :func:`reject_bad_quotes` returns the rows that cannot be typed, with the reason.
* :func:`unpack_responses` and :func:`map_feed_fields` handle captured feed responses.

All are single projections of built-in expressions: no shuffle, no Python, and they
work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions import (
    clean_text,
    json_array_fields,
    json_string_content,
    parse_decimal,
    parse_size,
    parse_trade_time,
    trim_space,
    utf8_text,
    version_micros,
)
from quotestream.functions.json_fields import guarded_elements, json_array, json_object, scalar_field
from quotestream.schema import (
    CANONICAL_TO_FEED,
    CANONICAL_TO_VERBOSE,
    FEED_KEYS,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    TEXT_COLUMNS,
)

MESSAGE_PASSTHROUGH = ("topic", "partition", "offset", "timestamp")

# Reasons a message cannot be stored, in the order they are checked.
REJECT_REASONS = ("not_json", "missing_field", "bad_time", "bad_number", "bad_text")


def _dialect_keys(dialect: str) -> dict[str, str]:
    if dialect == "canonical":
        return {c: c for c in QUOTE_COLUMNS}
    if dialect == "verbose":
        return dict(CANONICAL_TO_VERBOSE)
    raise ValueError(f"unknown message dialect {dialect!r}; expected 'canonical' or 'verbose'")


def message_text(value: Column, encoded_twice: bool = False, charset: str = "UTF-8") -> Column:
    """The JSON object text inside a message value (null when ``encoded_twice`` and the outer string is missing)."""
    text = utf8_text(value) if charset.upper() == "UTF-8" else F.decode(value, charset)
    return json_string_content(text) if encoded_twice else text


def decode_messages(
    messages: DataFrame,
    dialect: str = "canonical",
    keep: Sequence[str] = MESSAGE_PASSTHROUGH,
    charset: str = "UTF-8",
    encoded_twice: bool | None = None,
) -> DataFrame:
    """Decode message values into the eight canonical fields as text.

    Values are read as UTF-8 with invalid sequences replaced, or in another ``charset``
    that Spark knows; an unknown one fails with an error that names it. A value that is not one
    strict JSON document of the dialect's shape gives eight nulls; otherwise each field
    is its string content or number text, and null when missing, JSON null or not a
    scalar. No cleaning happens here. The message key is dropped; ``keep`` names the
    message columns carried along. ``encoded_twice`` overrides how the dialect wraps its object.

    The document is parsed once per message, in a generator step
    (``explode(array(parsed))``) that later filters cannot be pushed below, so
    filtering on the decoded fields never parses a message twice.
    """
    names = _dialect_keys(dialect)
    carried = [F.col(c) for c in keep]
    twice = dialect == "verbose" if encoded_twice is None else encoded_twice
    texts = messages.select(*carried, message_text(F.col("value"), twice, charset).alias("_text"))
    parsed = texts.select(
        *carried, "_text", F.explode(F.array(json_object(F.col("_text"), names.values()))).alias("_json")
    )
    return parsed.select(
        *carried, *[scalar_field(F.col("_json"), F.col("_text"), names[c]).alias(c) for c in QUOTE_COLUMNS]
    )


def typed_fields(text: dict[str, Column]) -> dict[str, Column]:
    """The typing rule of each quote column applied to its text column."""
    typed = {c: clean_text(text[c]) for c in TEXT_COLUMNS}
    typed["last_trade_date_time"] = parse_trade_time(text["last_trade_date_time"])
    for c in PRICE_COLUMNS:
        typed[c] = parse_decimal(text[c])
    typed["last_trade_size"] = parse_size(text["last_trade_size"])
    return typed


def decoding_reason(text: dict[str, Column]) -> Column:
    """First reason in :data:`REJECT_REASONS` that the text fields alone give, or null."""
    nothing = F.coalesce(*[text[c] for c in QUOTE_COLUMNS]).isNull()
    return F.when(nothing, F.lit("not_json")).when(_any_null(text[c] for c in QUOTE_COLUMNS), F.lit("missing_field"))


def typing_reason(typed: dict[str, Column]) -> Column:
    """First reason in :data:`REJECT_REASONS` why a quote with all text fields has an untyped one, or null for a good quote."""
    numbers = (*PRICE_COLUMNS, "last_trade_size")
    return (
        F.when(typed["last_trade_date_time"].isNull(), F.lit("bad_time"))
        .when(_any_null(typed[c] for c in numbers), F.lit("bad_number"))
        .when(_any_null(typed[c] for c in TEXT_COLUMNS), F.lit("bad_text"))
    )


def _any_null(columns: Iterable[Column]) -> Column:
    columns = list(columns)
    condition = columns[0].isNull()
    for c in columns[1:]:
        condition = condition | c.isNull()
    return condition


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` with every column computed once, in a step later filters cannot be pushed below.

    Spark pushes a filter below the projection that computes its columns by inlining
    their expressions, and a filter condition gets no common-subexpression elimination,
    so filtering on typed fields would type every message twice. A generator
    (``inline`` of a one-element array) is a step filters stay above.
    """
    return frame.select(F.inline(F.array(F.struct(*[F.col(c) for c in frame.columns]))))


def with_typed_fields(decoded: DataFrame, reason: str | None = None) -> DataFrame:
    """Replace the eight text fields by their typed values; optionally add the reject reason."""
    # The rules use each text several times, and would extract it from the parsed document each time.
    decoded = settled(decoded)
    text = {c: F.col(c) for c in QUOTE_COLUMNS}
    typed = typed_fields(text)
    others = [F.col(c) for c in decoded.columns if c not in QUOTE_COLUMNS]
    extra = [decoding_reason(text).alias(reason)] if reason else []
    done = settled(decoded.select(*others, *[typed[c].alias(c) for c in QUOTE_COLUMNS], *extra))
    # From the settled values: in the same step, every field would be typed once more for its reason.
    return done.withColumn(reason, F.coalesce(F.col(reason), typing_reason(text))) if reason else done


def _failure_message(position: Sequence[str]) -> Column:
    parts = []
    for c in position:
        parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    return F.concat(F.lit("bad quote message:"), *parts)


def type_quotes(
    decoded: DataFrame,
    on_error: str = "drop",
    position: Sequence[str] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Clean and type decoded quotes.

    ``on_error='drop'`` keeps the rows whose eight typed fields are all non-null (bad
    rows can be had from :func:`reject_bad_quotes`). ``on_error='fail'`` makes the job
    fail at the first bad row with an error naming its position; because the check is
    a filter inside the same plan, a failing job commits no output.
    """
    typed = with_typed_fields(decoded)
    good = ~_any_null(F.col(c) for c in QUOTE_COLUMNS)
    if on_error == "drop":
        return typed.where(good)
    if on_error == "fail":
        return typed.where(F.when(good, F.lit(True)).otherwise(F.raise_error(_failure_message(position))))
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def reject_bad_quotes(
    messages: DataFrame,
    dialect: str = "canonical",
    keep: Sequence[str] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Messages that cannot be typed: ``keep`` columns, ``reason`` and ``raw`` value text.

    Together with :func:`type_quotes` over the same messages, every message appears
    exactly once.
    """
    decoded = decode_messages(messages, dialect, keep=(*keep, "value"))
    flagged = with_typed_fields(decoded, reason="reason")
    return flagged.where(F.col("reason").isNotNull()).select(
        *[F.col(c) for c in keep], "reason", utf8_text(F.col("value")).alias("raw")
    )


def split_good_and_bad(
    messages: DataFrame,
    dialect: str = "canonical",
    keep: Sequence[str] = MESSAGE_PASSTHROUGH,
) -> DataFrame:
    """Every message typed, with ``reason`` and the ``raw`` value text of bad ones (both null for good rows).

    One decode pass serves both the store (``reason is null``) and the quarantine. The result is meant to be
    cached, where the text of good messages would take most of the space.
    """
    decoded = decode_messages(messages, dialect, keep=(*keep, "value"))
    flagged = with_typed_fields(decoded, reason="reason")
    return flagged.withColumn("raw", F.when(F.col("reason").isNotNull(), utf8_text(F.col("value")))).drop("value")


def retry_other_encoding(
    messages: DataFrame, dialect: str, keep: Sequence[str] = ("topic", "partition", "offset")
) -> DataFrame:
    """Bad messages read again as if encoded once instead of twice, or the reverse.

    Field names and typing rules stay those of ``dialect``. Adds ``recovered`` (the quote is good
    now), ``reason`` (why it was bad at first) and ``raw``.
    """
    first = with_typed_fields(decode_messages(messages, dialect, keep=(*keep, "value")), reason="reason")
    bad = first.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")
    again = decode_messages(bad, dialect, keep=(*keep, "value", "reason"), encoded_twice=dialect != "verbose")
    again = with_typed_fields(again, reason="_again")
    return again.select(
        *keep, *QUOTE_COLUMNS, "reason", utf8_text(F.col("value")).alias("raw"), F.col("_again").isNull().alias("recovered")
    )


def with_version(quotes: DataFrame) -> DataFrame:
    """Add ``version``: the trade time in epoch microseconds, independent of the session zone."""
    return quotes.withColumn("version", version_micros(F.col("last_trade_date_time")))


def conversion_audit(decoded: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Four rows per message: each price field's raw text beside the double the rules give."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("raw"), parse_decimal(F.col(c)).alias("parsed"))
            for c in PRICE_COLUMNS
        ]
    )
    return decoded.select(*[F.col(c) for c in keep], F.inline(entries))


def feed_body_text(body: Column) -> Column:
    """The JSON part of a feed response body: every LF removed, then the first three characters dropped."""
    return F.substr(F.regexp_replace(body, "\n", ""), F.lit(4))


def feed_quotes(body: Column) -> Column:
    """The quotes of a feed response body as ``array<struct<t, lt_dts, …>>``, or null if malformed."""
    return json_array_fields(feed_body_text(body), FEED_KEYS)


def _parsed_responses(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Parse each body once, in a generator step that later expressions cannot re-expand.
    texts = responses.select(*keep, feed_body_text(F.col("body")).alias("_text"))
    return texts.select(*keep, "_text", F.explode(F.array(json_array(F.col("_text"), FEED_KEYS))).alias("_arr"))


def response_errors(responses: DataFrame) -> DataFrame:
    """Responses that yield no quote, with ``reason`` 'empty' (an empty array) or 'not_json'."""
    parsed = _parsed_responses(responses, ("response_id", "status"))
    sized = parsed.select("response_id", "status", F.size("_arr").alias("_n"))
    failed = sized.where(F.col("_n").isNull() | (F.col("_n") <= 0))
    reason = F.when(F.col("_n") == 0, F.lit("empty")).otherwise(F.lit("not_json"))
    return failed.select("response_id", "status", reason.alias("reason"))


def feed_answers_by_symbol(responses: DataFrame) -> DataFrame:
    """Per requested symbol: the responses asked for it, and those that hold a quote of it.

    A request lists ``EXCHANGE:SYMBOL`` or ``SYMBOL`` entries between commas. Each response is
    compared with its own request, so nothing is shuffled but the counts.
    """
    parsed = _parsed_responses(responses, ("request",))
    quotes = guarded_elements(F.col("_arr"), F.col("_text"), FEED_KEYS)
    entries = F.transform(F.split("request", ","), lambda e: trim_space(F.substr(e, F.instr(e, ":") + 1)))
    asked = parsed.select(F.array_distinct(entries).alias("_asked"), F.transform(quotes, lambda q: q.getField("t")).alias("_answers"))
    asked = asked.select(F.explode("_asked").alias("symbol"), "_answers").where("symbol <> ''")
    answered = F.when(F.array_contains("_answers", F.col("symbol")), 1)
    return asked.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_requests"), F.count(answered).alias("n_answered"))


def unpack_responses(responses: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per quote of each captured feed response.

    Every LF is removed from the body and its first three characters dropped; the rest
    must be a strict JSON array of objects. A response that is not, or whose array is
    empty, gives one row with null ``quote_index`` and fields. With ``first_only`` each
    response gives at most its first quote.
    """
    parsed = _parsed_responses(responses, ("response_id",))
    quotes = guarded_elements(F.col("_arr"), F.col("_text"), FEED_KEYS)
    base = parsed.select("response_id", quotes.alias("_quotes"))
    if first_only:
        first = F.get(F.col("_quotes"), 0)
        return base.select(
            "response_id",
            F.when(first.isNotNull(), F.lit(0)).cast("int").alias("quote_index"),
            *[first.getField(k).alias(k) for k in FEED_KEYS],
        )
    exploded = base.select("response_id", F.posexplode_outer("_quotes").alias("quote_index", "_q"))
    return exploded.select(
        "response_id",
        F.col("quote_index").cast("int").alias("quote_index"),
        *[F.col("_q").getField(k).alias(k) for k in FEED_KEYS],
    )


def to_canonical(frame: DataFrame, names: dict[str, str] = CANONICAL_TO_FEED, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the eight source fields to canonical names; other fields are dropped."""
    return frame.select(*[F.col(c) for c in keep], *[F.col(names[c]).alias(c) for c in QUOTE_COLUMNS])


def map_feed_fields(unpacked: DataFrame) -> DataFrame:
    """Typed canonical quotes from unpacked feed rows; quotes with any unusable field are left out."""
    quotes = unpacked.where(F.col("quote_index").isNotNull())
    renamed = to_canonical(quotes, keep=("response_id", "quote_index"))
    return type_quotes(renamed, position=("response_id", "quote_index"))
