"""Passages of benchmark items inside documents, found by winnowing.

Of every six consecutive five-word shingles only the smallest hash is a fingerprint. Two texts
that share ten consecutive words share such a window, and therefore a fingerprint, so looking
up a third of all shingles misses nothing. Each shared fingerprint is extended to the windows of
ten words that hold it, which are looked up whole. Items shorter than ten words are one window each.

The benchmark is indexed in blocks of a bounded number of words. One block is collected and broadcast
at a time and joined to the fingerprints of all documents where they are read, so documents are
never shuffled; a benchmark of several blocks takes one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.storage import read_table, saved
from quotestream.llm.words import ALPHANUMERIC, hash_words, scan_texts, shingles, text_chunks

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_WORDS = 4_000_000
"""Words and ids of benchmark texts in one broadcast block: up to 80 MB of windows and fingerprints."""

_FIELDS = "n_words long, runs array<array<long>>, items array<long>"


class Windows(NamedTuple):
    """Distinct windows of one length: their sorted hashes, and beside each an item that holds it."""

    hashes: np.ndarray
    items: np.ndarray


class Index(NamedTuple):
    """One block of distinct benchmark texts: the ids of each, all fingerprints, and windows by their length."""

    ids: list[list[int]]
    prints: np.ndarray
    windows: dict[int, Windows]


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Positions of the shingle hashes that are smallest in some window of consecutive ones (all, if tied)."""
    width = WINDOW_WORDS - SHINGLE_WORDS + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    n = len(hashes) - width + 1
    lowest = hashes[:n].copy()
    for i in range(1, width):
        np.minimum(lowest, hashes[i : i + n], out=lowest)
    highest = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        np.maximum(highest[i : i + n], lowest, out=highest[i : i + n])
    return np.flatnonzero(highest == hashes)


def build_index(ids: list[list[int]], items: Sequence[np.ndarray]) -> Index:
    """Index items given as arrays of word hashes, each with the ids it goes by."""
    bounds = np.concatenate([[0], np.cumsum([len(item) for item in items])]).astype(np.int64)
    words = np.concatenate([np.zeros(0, np.uint64), *items])
    runs = shingles(words, SHINGLE_WORDS)
    lengths = np.minimum(np.diff(bounds), WINDOW_WORDS)
    windows = {}
    for size in np.unique(lengths[lengths > 0]).tolist():
        which = np.flatnonzero(lengths == size)
        counts = np.diff(bounds)[which] - size + 1
        holders = np.repeat(which, counts)
        starts = np.arange(counts.sum()) + np.repeat(bounds[which] - np.cumsum(counts) + counts, counts)
        hashes = shingles(words, size)[starts]
        order = np.lexsort((holders, hashes))
        hashes, holders = hashes[order], holders[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (holders[1:] != holders[:-1])])
        windows[size] = Windows(hashes[new], holders[new].astype(np.int32))
    return Index(ids, np.unique(runs[fingerprints(runs)]), windows)


def _among(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the sorted ones."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def shared_windows(index: Index, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, starts, hashes)`` of the windows that the texts at ``bounds`` share with items, by window length."""
    for size, windows in index.windows.items():
        hashes = shingles(words, size)
        if size == WINDOW_WORDS:
            runs = shingles(words, SHINGLE_WORDS)
            chosen = fingerprints(runs)
            chosen = chosen[_among(index.prints, runs[chosen])]
            around = np.unique(chosen[:, None] - np.arange(WINDOW_WORDS - SHINGLE_WORDS + 1))
            starts = around[(around >= 0) & (around < len(hashes))]
        else:
            starts = np.arange(len(hashes))
        starts = starts[starts + size <= bounds[np.searchsorted(bounds, starts, "right")]]
        starts = starts[_among(windows.hashes, hashes[starts])]
        yield size, starts, hashes[starts]


def holders(windows: Windows, hashes: np.ndarray) -> np.ndarray:
    """The distinct items that hold any of the windows."""
    hashes = np.unique(hashes)
    first, last = (np.searchsorted(windows.hashes, hashes, side) for side in ("left", "right"))
    sizes = last - first
    return np.unique(windows.items[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[bool, Index]]:
    """The blocks of the benchmark one after another, and whether each is the last. Equal items are indexed once."""
    def hashes(texts: pa.Array) -> list[pa.Array]:
        found = []
        for _, _, data, offsets in text_chunks(texts):
            words = hash_words(data, offsets, ALPHANUMERIC)
            found += [words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        return [pa.array(found, pa.binary())]

    items = scan_texts(benchmark, hashes, "words binary", ["item_id"]).where("length(words) > 0")
    items = saved(items.groupBy("words").agg(F.collect_set("document.item_id").alias("ids")), "benchmark-words")
    total = items.agg(F.sum(F.length("words") / 8 + F.size("ids"))).first()[0] or 0
    count = 1 if total <= BLOCK_WORDS else int(2 * total // BLOCK_WORDS) + 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(count)) == block).collect()
        yield block == count - 1, build_index([r.ids for r in rows], [np.frombuffer(r.words, np.uint64) for r in rows])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``document`` (a struct of the ``carry`` columns), ``n_words``, ``runs`` and ``items`` of every document.

    ``runs`` are the ``[start, end)`` word ranges that lie inside any occurrence of ten
    consecutive words of a benchmark item, or of a whole shorter item; ``hit_words``
    counts them. ``items`` are the distinct ids of those items; an item without an id counts
    for ``runs`` only, and repeated items count once. Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    in lower case. A null text has no words; an item without words matches nothing.
    Every row of ``documents`` is judged by itself, repeated rows too.
    """
    none = F.array().cast("array<array<long>>").alias("runs"), F.array().cast("array<long>").alias("items")
    found = documents.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"), "text", *none)
    for last, index in _blocks(benchmark):
        block = documents.sparkSession.sparkContext.broadcast(index)
        carried = ["document", "runs", "items"] if last else ["document", "runs", "items", "text"]
        found = scan_texts(found, partial(_find, block), _FIELDS, carried).select(
            "document.document", *([] if last else ["document.text"]), "n_words",
            F.concat("document.runs", "runs").alias("runs"), F.array_union("document.items", "items").alias("items"))
        if not last:
            found = saved(found, "overlap")
            block.destroy()
    return found


def _find(block: Broadcast, texts: pa.Array) -> list[pa.Array]:
    index, counts, runs, items = block.value, [], [], []
    for _, _, data, offsets in text_chunks(texts):
        words = hash_words(data, offsets, ALPHANUMERIC)
        shared = [(size, starts, hashes, np.searchsorted(starts, words.bounds)) for size, starts, hashes in shared_windows(index, words.hashes, words.bounds)]
        for i, size in enumerate(np.diff(words.bounds).tolist()):
            own = [(size, starts[at[i] : at[i + 1]] - words.bounds[i], hashes[at[i] : at[i + 1]]) for size, starts, hashes, at in shared if at[i] < at[i + 1]]
            counts.append(size)
            runs.append(_merged(own) if own else [])
            items.append(sorted({name for size, _, hashes in own for item in holders(index.windows[size], hashes).tolist() for name in index.ids[item]}))
    return [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.int64()))]


def _merged(windows: list[tuple[int, np.ndarray, np.ndarray]]) -> list[list[int]]:
    """Disjoint ``[start, end)`` ranges that cover the windows of one text."""
    starts = np.concatenate([starts for _, starts, _ in windows])
    ends = np.concatenate([starts + size for size, starts, _ in windows])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return np.stack([starts[new], ends[np.append(new[1:] - 1, len(ends) - 1)]], axis=1).tolist()


def hit_words(runs: Column) -> Column:
    """Number of distinct words in ``[start, end)`` ranges that may overlap."""
    def add(state: Column, run: Column) -> Column:
        new = F.greatest(run[1] - F.greatest(run[0], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], run[1]).alias("end"), (state["hit"] + new).alias("hit"))

    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(runs), F.struct(zero.alias("end"), zero.alias("hit")), add)["hit"]


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat the benchmark, and which of its items they come from."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "document.doc_id", "n_words", hit_words(F.col("runs")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))
