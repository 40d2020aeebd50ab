"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A text is a row of units, each a word with the white space before it. One match of the whole
text against a repeated capture of a unit keeps where every repetition ended. The number of
ends is the number of units, and both cuts are read from the same list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.llm.storage import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED, RATE, SUFFIX_FIRST = 42, 50, 80
"""Seed of the draws, percent of texts to rearrange, and percent of those that begin with the suffix."""

_UNIT = r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
_UNITS = regex.compile(f"{_UNIT}*+")
_MOST_ENDS = 1_000_000
_STRETCH = regex.compile(f"{_UNIT}{{1,{_MOST_ENDS}}}+")


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends, in characters.

    The regex library keeps some two million ends of one match, so a text of more than a
    million characters is matched in stretches of at most a million units.
    """
    if len(text) <= _MOST_ENDS:
        return _UNITS.fullmatch(text).ends(1)
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        ends += _STRETCH.match(text, ends[-1] if ends else 0).ends(1)
    return ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[tuple[int, int, int]] = []
        draws = (batch.column(name).to_pylist() for name in ("first_draw", "second_draw"))
        for text, *drawn in zip(batch.column("text"), *draws, strict=True):
            ends = unit_ends(text.as_py())
            places = sorted((draw or 0) % (len(ends) + 1) for draw in drawn)
            found.append((len(ends), *(ends[place - 1] if place else 0 for place in places)))
        numbers = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *numbers], ["document", "text", "shape", "n", "first_cut", "second_cut"])


def rearrange(documents: DataFrame, carry: Sequence[str] = ("doc_id",), seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``document, n, form, prefix_chars, middle_chars, output`` of every document.

    Draws come from a hash of ``seed`` and ``doc_id``, so repeated rows and later runs agree.
    ``form`` is ``psm``, ``spm`` (suffix first) or ``plain``. Plain are empty texts, texts that
    hold one of the markers, those without a ``doc_id``, and those not drawn. A null text
    counts as empty. The ``carry`` columns travel in the struct ``document``, where their
    names can't clash with others. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = digest.isNull() | (text == "") | marked | (third % 100 >= rate)
    shape = F.when(plain, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    source = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in carry]).alias("document"), text.alias("text"), shape.alias("shape"),
        first.alias("first_draw"), second.alias("second_draw"))
    numbers = [T.StructField(name, T.LongType()) for name in ("n", "first_cut", "second_cut")]
    cut = source.mapInArrow(_cut, T.StructType([*source.schema.fields[:3], *numbers]))

    whole, size = F.col("text"), F.col("second_cut") - F.col("first_cut")
    start, middle = whole.substr(F.lit(1), F.col("first_cut")), whole.substr(F.col("first_cut") + 1, size)
    rest = whole.substr(F.col("second_cut") + 1, F.length(whole))
    output = (
        F.when(F.col("shape") == "psm", F.concat(F.lit(PREFIX), start, F.lit(SUFFIX), rest, F.lit(MIDDLE), middle))
        .when(F.col("shape") == "spm", F.concat(F.lit(SUFFIX), rest, F.lit(PREFIX), start, F.lit(MIDDLE), middle))
        .otherwise(whole))
    moved = F.col("shape") != "plain"
    return cut.select(
        "document", "n", F.col("shape").alias("form"), F.when(moved, F.col("first_cut")).alias("prefix_chars"),
        F.when(moved, size).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.

    A marker begins and ends with signs that it holds only there, so the parts around the
    three markers can't form another one.
    """
    parts = F.split(output, "<[PSM]>", -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text rebuilt from it."""
    made = rearrange(read_table(spark, folder, "documents"))
    return made.select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
