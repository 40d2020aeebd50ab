"""Hashes of the words and word shingles of many texts at once, with numpy.

Texts arrive as Arrow string columns. Their UTF-8 bytes lie back to back, so one pass over
the bytes finds and hashes all words of a chunk without a Python object for any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_U64 = np.uint64
_PLACE = _U64(0x9E3779B97F4A7C15)
_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the hash value of each (0 for separators)."""

    in_word: np.ndarray
    value: np.ndarray


class Words(NamedTuple):
    """Word hashes of consecutive texts; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def _alphabet(separators: list[int]) -> Alphabet:
    """Bytes outside ``separators`` form words; A-Z hash as a-z."""
    value = np.random.default_rng(20).integers(1, 2**63, 256).astype(_U64)
    value[65:91] = value[97:123]
    in_word = np.ones(256, bool)
    in_word[separators] = False
    value[~in_word] = 0
    return Alphabet(in_word, value)


SPACED = _alphabet(_WHITE_SPACE)
"""Words are runs of anything but ASCII white space."""

ALPHANUMERIC = _alphabet([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
"""Words are runs of ASCII letters, digits and non-ASCII characters."""
ALPHANUMERIC.in_word[65:91] = True
ALPHANUMERIC.value[65:91] = ALPHANUMERIC.value[97:123]

def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of ``values``, from one of ``starts`` up to the next; zeros don't count.

    Each value is spread together with its place in the run before they are summed. A sum of
    powers would give regular runs, such as the Thue-Morse sequence and its inverse, one hash.
    """
    values = values[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(values), dtype=_U64) - np.repeat(starts.astype(_U64), np.diff(starts, append=len(values)))
    spread = mix(values + (place + _U64(1)) * _PLACE)
    spread[values == 0] = 0
    return mix(np.add.reduceat(spread, starts))


def text_chunks(column: pa.Array, max_bytes: int = 1 << 17) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, text offsets)`` of runs of whole texts of about ``max_bytes``.

    A longer text is a chunk of its own; a null counts as an empty text. What is computed for
    each byte of a chunk of this size still fits in a core's cache.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Hash every word of the texts that lie at ``offsets`` of ``data``."""
    if not len(data):
        return Words(np.zeros(0, _U64), np.zeros(len(offsets), np.int64))
    inside = alphabet.in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, _U64), bounds)
    return Words(hash_runs(alphabet.value[data], starts), bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; entry ``i`` starts at word ``i``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total, done = np.full(n, size, _U64), 0
    # Joined from runs of 1, 2, 4, ... words, so that long ones take few steps.
    runs, length, factor = hashes, 1, 0xD6E8FEB86659FD93
    while True:
        if size & length:
            total = total * _U64(factor) + runs[done : done + n]
            done += length
        if done == size:
            break
        runs = runs[:-length] * _U64(factor) + runs[length:]
        length, factor = 2 * length, factor * factor % 2**64
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, if it has any."""
    runs = shingles(words.hashes, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield shingles(words.hashes[a:b], b - a) if b > a else runs[:0]


def scan_texts(
    documents: DataFrame, annotate: Callable[[pa.Array], list[pa.Array]], fields: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """One row per document: the ``carry`` columns in a struct ``document``, and ``fields`` from its text.

    ``annotate`` gets a batch of whole texts and returns one array per field. Columns travel
    inside the struct, so their names never clash with those of the results.
    """
    names = [part.split()[0] for part in fields.split(", ")]
    source = documents.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"), F.col("text").cast("string"))
    document = source.schema["document"].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                results = annotate(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("document"), *results], ["document", *names])

    schema = T.StructType([T.StructField("document", document), *T.StructType.fromDDL(fields).fields])
    return source.mapInArrow(scan, schema)
