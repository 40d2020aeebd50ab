"""The language of a text by character language models, with calibrated rejection.

Each language has an interpolated Kneser-Ney model over the characters of its words, stored in
sorted arrays of n-gram hashes. A text gets the language whose model needs the fewest nats per
character. Texts that even the best model predicts much worse than the texts it was calibrated
on are rejected.

Models are learned from at most about ``SAMPLE_DOCUMENTS`` labelled documents per language,
chosen by a hash of their ids; every text is then judged whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.pieces import PieceStore, split_pieces
from quotestream.llm.storage import read_table, saved
from quotestream.llm.words import mix, scan_texts

SAMPLE_DOCUMENTS = 1000
ORDER = 5
UNKNOWN = "und"
_ALPHABET = 500.0
_CERTAINTY_CHARACTERS = 100
_FOLDS, _USUAL, _POOLED_TEXTS = 5, 0.99, 100


class Grams(NamedTuple):
    """One order of a model: discounted shares by n-gram hash, and the weight that a context leaves to the order below."""

    keys: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


class Model(NamedTuple):
    """A language, its n-gram orders from 1 up, and the nats per character above which a text is rejected."""

    language: str
    orders: list[Grams]
    limit: float


def word_grams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """``(word, depth, hashes)`` of every character of ``words``, each followed by a blank.

    ``depth`` counts the characters before it in its word, the blank in front included, and
    ``hashes[n]`` is the hash of the ``n`` characters that end there.
    """
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    blanks = np.flatnonzero(codes == 0x20)
    lengths = np.diff(blanks)
    depth = np.arange(1, len(codes)) - np.repeat(blanks[:-1], lengths)
    hashes = [np.zeros(len(codes), np.uint64)]
    for n in range(1, ORDER + 1):
        shifted = np.concatenate([np.zeros(n - 1, np.uint64), codes[: len(codes) - n + 1]])
        hashes.append(mix(hashes[-1] * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(n)))
    return np.repeat(np.arange(len(words)), lengths), depth, hashes


def train(words: Sequence[str], counts: np.ndarray) -> list[Grams]:
    """Interpolated Kneser-Ney estimates from distinct ``words`` and how often each occurs.

    The highest order counts occurrences. Lower ones count the different characters in front
    of an n-gram, except at the start of a word, where nothing can differ.
    """
    word, depth, hashes = word_grams(words)
    orders: list[Grams] = []
    for n in range(ORDER, 0, -1):
        usable = np.flatnonzero(depth >= n - 1)
        keys, first, inverse = np.unique(hashes[n][1:][usable], return_index=True, return_inverse=True)
        amounts = np.bincount(inverse, counts[word[usable]])
        if n < ORDER:
            longer = np.flatnonzero(depth >= n)
            _, sample = np.unique(hashes[n + 1][1:][longer], return_index=True)
            varied = np.bincount(np.searchsorted(keys, hashes[n][1:][longer[sample]]), minlength=len(keys))
            amounts = np.where(varied > 0, varied, amounts)
        once, twice = (amounts == 1).sum(), (amounts == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        contexts, member = np.unique(hashes[n - 1][:-1][usable[first]], return_inverse=True)
        total = np.bincount(member, amounts)
        rest = discount * np.bincount(member) / total
        orders.insert(0, Grams(keys, (np.maximum(amounts - discount, 0) / total[member]).astype(np.float32), contexts, rest.astype(np.float32)))
    return orders


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def surprise(models: Sequence[Model], words: Sequence[str]) -> np.ndarray:
    """Nats that each model needs for each word and the blank after it, and in the last column the number of characters."""
    word, depth, hashes = word_grams(words)
    result = np.zeros((len(words), len(models) + 1), np.float32)
    result[:, -1] = np.bincount(word, minlength=len(words))
    for i, model in enumerate(models):
        chance = np.full(len(word), 1 / _ALPHABET)
        for n, grams in enumerate(model.orders, 1):
            usable = depth >= n - 1
            share = _values(grams.keys, grams.shares, hashes[n][1:][usable], 0.0)
            rest = _values(grams.contexts, grams.rest, hashes[n - 1][:-1][usable], 1.0)
            chance[usable] = share + rest * chance[usable]
        result[:, i] = np.bincount(word, -np.log(chance), minlength=len(words))
    return result


class Models(NamedTuple):
    """The models of one training run, and a name that tells runs apart."""

    name: str
    models: list[Model]


_stores: dict[str, PieceStore] = {}


def text_surprise(shared: Models, texts: pa.Array) -> np.ndarray:
    """Summed ``surprise`` of the words (runs of letters, in lower case) of each text."""
    def judge(pieces: list[str]) -> list[np.ndarray]:
        words = [piece.split()[-1].lower() if piece[-1].isalpha() else "" for piece in pieces]
        known = [i for i, word in enumerate(words) if word and " " not in word]
        found = np.zeros((len(pieces), len(shared.models) + 1), np.float32)
        if known:
            found[known] = surprise(shared.models, [words[i] for i in known])
        return list(found)

    if shared.name not in _stores:
        _stores.clear()
        _stores[shared.name] = PieceStore(judge, np.float32)
    sums = [np.zeros((0, len(shared.models) + 1))]
    for pieces in split_pieces(texts):
        total = np.zeros((len(pieces.bounds) - 1, len(shared.models) + 1))
        if len(pieces.starts):
            values, first, _ = _stores[shared.name].look_up(pieces)
            filled = np.flatnonzero(np.diff(pieces.bounds))
            for column in range(total.shape[1]):
                total[filled, column] = np.add.reduceat(values[first + column].astype(np.float64), pieces.bounds[filled])
        sums.append(total)
    return np.concatenate(sums)


def cross_validate(codes: np.ndarray, words: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Nats per character of each text, given as counts of ``words[codes]`` by place, under a model of the other folds' texts."""
    texts, which = np.unique(places, return_inverse=True)
    folds, nats = (np.arange(len(texts)) % _FOLDS)[which], []
    for fold in range(min(_FOLDS, len(texts)) if len(texts) > 1 else 0):
        out = folds == fold
        others = np.bincount(codes[~out], counts[~out], len(words))
        model = Model("", train(words[others > 0].tolist(), others[others > 0]), math.inf)
        own, at = np.unique(codes[out], return_inverse=True)
        needed = surprise([model], words[own].tolist())[at] * counts[out, None]
        total, size = (np.bincount(which[out], column, len(texts)) for column in needed.T)
        nats.append(total[size > 0] / size[size > 0])
    return np.concatenate([np.zeros(0), *nats])


def rejection_limits(nats: dict[str, np.ndarray]) -> dict[str, float]:
    """The most nats per character that each language accepts, from those of its cross-validated texts.

    A language with a single text takes the median of all; without any such text the limit is what equally likely characters need.
    """
    judged = [values for values in nats.values() if len(values)]
    if not judged:
        return dict.fromkeys(nats, math.log(_ALPHABET))
    middle = float(np.median(np.concatenate(judged)))
    pooled = float(np.quantile(np.concatenate([values - np.median(values) for values in judged]), _USUAL))
    limits = {}
    for language, values in nats.items():
        center = float(np.median(values)) if len(values) else middle
        own = float(np.quantile(values, _USUAL)) - center if len(values) else 0.0
        limits[language] = center + 2 * (len(values) * own + _POOLED_TEXTS * pooled) / (len(values) + _POOLED_TEXTS)
    return limits


def learn_models(labelled: DataFrame) -> Models:
    """Models for every ``lang`` of ``labelled (doc_id, text, lang)``; rows without language or text are skipped.

    Each model learns from its language's whole sample. Its limit comes from cross-validation: every
    text is judged by a model of the other folds, and the limit lies twice as far above the median as
    all but a hundredth of the texts do. That distance is averaged with the one over all languages, which
    counts as much as ``_POOLED_TEXTS`` texts, so rare languages reject too.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), "lang").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().withColumnRenamed("lang", "its_lang")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000.0 * SAMPLE_DOCUMENTS) / F.col("count")
    sample = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("its_lang")).where(drawn)
    sample = saved(sample.select("lang", "text", F.xxhash64("text").alias("place")), "language-sample")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, place, word) for lang, text, place in zip(*(column.to_pylist() for column in batch.columns), strict=True) for word in _words(text)]
            found = pd.DataFrame(rows, columns=["lang", "place", "word"]).value_counts().reset_index(name="n")
            yield pa.RecordBatch.from_pandas(found.astype({"n": "int64"}), schema=_WORDS, preserve_index=False)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        codes, words = pd.factorize(rows["word"])
        counts = rows["n"].to_numpy(np.float64)
        orders = train(words.tolist(), np.bincount(codes, counts))
        nats = cross_validate(codes, words.to_numpy(), counts, rows["place"].to_numpy())
        found = [(0, nats.tobytes(), b"", b"", b""), *((n, *(part.tobytes() for part in grams)) for n, grams in enumerate(orders, 1))]
        return pd.DataFrame([(rows["lang"].iloc[0], *row) for row in found])

    words = sample.mapInArrow(count_words, "lang string, place long, word string, n long")
    rows = words.groupBy("lang").applyInPandas(fit, "lang string, n int, keys binary, shares binary, contexts binary, rest binary").orderBy("lang", "n").collect()
    limits = rejection_limits({row.lang: np.frombuffer(row.keys, np.float64) for row in rows if row.n == 0})
    kinds = (np.uint64, np.float32, np.uint64, np.float32)
    orders: dict[str, list[Grams]] = {}
    for row in (row for row in rows if row.n):
        orders.setdefault(row.lang, []).append(Grams(*(np.frombuffer(part, kind) for part, kind in zip(row[2:], kinds, strict=True))))
    return Models(f"{id(orders)}-{sample.inputFiles()[:1]}", [Model(lang, grams, limits[lang]) for lang, grams in orders.items()])


_WORDS = pa.schema([("lang", pa.string()), ("place", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def _words(text: str) -> Iterator[str]:
    for pieces in split_pieces(pa.array([text])):
        for a, b in zip(pieces.starts.tolist(), pieces.ends.tolist(), strict=True):
            if pieces.text[b - 1].isalpha():
                yield pieces.text[a:b].split()[-1].lower()


def judge_languages(documents: DataFrame, models: Models, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``document`` (a struct of the ``carry`` columns), ``lang_pred``, ``score``, ``nats`` and ``accepted`` for every text.

    ``score`` is the share of the best language in the models' joint likelihood, taken over at
    most 100 characters, and ``nats`` its cross-entropy per character. A null text, or one
    without letters, is ``und`` with score 0 and is not accepted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def judge(texts: pa.Array) -> list[pa.Array]:
        known = shared.value.models
        sums = text_surprise(shared.value, texts)
        size = sums[:, -1:]
        nats = sums[:, :-1] / np.maximum(size, 1)
        best = nats.argmin(axis=1) if known else np.zeros(len(sums), int)
        least = nats.min(axis=1, initial=math.inf)
        share = 1 / np.exp(-(nats - least[:, None]) * np.minimum(size, _CERTAINTY_CHARACTERS)).sum(axis=1).clip(1)
        empty = (size[:, 0] == 0) | (not known)
        languages = [UNKNOWN if none else known[i].language for i, none in zip(best.tolist(), empty.tolist(), strict=True)]
        limits = np.array([model.limit for model in known] or [0.0])[best]
        return [pa.array(languages), pa.array(np.where(empty, 0.0, share)), pa.array(np.where(empty, 0.0, least)), pa.array(~empty & (least <= limits))]

    return scan_texts(documents, judge, "lang_pred string, score double, nats double, accepted boolean", carry)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by models learned from the documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    judged = judge_languages(documents, learn_models(documents.where(~held_out(F.col("doc_id")))))
    return judged.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score", "accepted", "nats")
