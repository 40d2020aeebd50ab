"""Benchmark passages in documents against brute force, in one block and in several. All texts are made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotestream.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(len(item), 10)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        found = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows] if item else []
        hit.update(i + j for i in found for j in range(size))
        names |= {name} if found and name is not None else set()
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block_words", [60, 1_000_000])
def test_every_occurrence_is_found(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    # Few different words, so that windows repeat, overlap and touch each other.
    texts = [" ".join(rng.choices(["a", "b"], weights=[5, 1], k=rng.randrange(0, 60))) for _ in range(60)]
    texts += [None, "", "--", "a " * 300, "É-É é x9 X9", texts[7].upper()]
    items = [(i, " ".join(rng.choices(["a", "b"], weights=[5, 1], k=rng.choice([7, 9, 10, 11, 25])))) for i in range(14)]
    items += [(20, None), (21, "?"), (22, items[3][1]), (22, items[3][1]), (None, "b b b b"), (23, "é x9")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = decontamination.benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("document.doc_id", "n_words", decontamination.hit_words(F.col("runs")), F.array_sort("items")).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == {i: expected(text, items) for i, text in enumerate(texts)}


def test_a_repeated_word_takes_little_time():
    same = np.full(1_000_000, 7, np.uint64)
    index = decontamination.build_index([[1]], [same[:1000]])
    begun = time.monotonic()
    ((size, starts, _),) = decontamination.shared_windows(index, same, np.array([0, len(same)]))
    assert (size, len(starts)) == (10, len(same) - 9) and time.monotonic() - begun < 30


def test_an_empty_benchmark_hits_nothing(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    (row,) = decontamination.benchmark_overlap(documents, spark.createDataFrame([], "item_id long, text string")).collect()
    assert (row.n_words, row.runs, row["items"]) == (2, [], [])
