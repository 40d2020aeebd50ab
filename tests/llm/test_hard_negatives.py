"""Hard negatives against a search through all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotestream.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank int"


def clustered(rows: int, seed: int = 1, spread: float = 8.0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6)) * 100
    vectors = np.floor(centres[rng.integers(0, 12, rows)] + rng.normal(size=(rows, 6)) * spread)
    return [(i, int(label), vector.tolist(), -1) for i, (label, vector) in enumerate(zip(rng.integers(0, 4, rows), vectors, strict=True))]


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    found = []
    for anchor, label, vector, _ in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, other)), i, other_label) for i, other_label, other, _ in rows if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(-s, i) for s, i, other_label in scored if other_label != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fitting[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [64, 2048])
def test_mined_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = clustered(900)
    rows += [(900 + i, i % 2, rows[0][2], -1) for i in range(90)]
    odd = [(2000, None, [1.0] * 6, 0), (2010, 1, None, 0), (2020, 1, [float("nan")] * 6, 0), (2030, 1, [None] * 6, 0), (None, 1, [1.0] * 6, 0), (2040, 1, [float("inf")] * 6, 0)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = hard_negatives.mine(frame.where("vec_id % 10 = 0"), frame)
    expected = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def test_branches_are_eliminated():
    rows = np.array([row[2] for row in clustered(4000, spread=2.0)])
    length = float((rows**2).sum(axis=1).max())
    tree = hard_negatives.Tree(rows[:1000], length, 16)
    leaves, ranges = tree.place(rows)
    queries, scores = rows[:50], rows[:50] @ rows.T
    high = np.quantile(scores, [0.97], axis=1).T
    low = high - 200
    reached = tree.reach(queries, low, high, ranges)
    for i in range(50):
        assert reached[i, leaves[(scores[i] >= low[i]) & (scores[i] <= high[i])]].all()
    assert reached.mean() < 0.5


def test_small_and_short_vectors(spark):
    short = spark.createDataFrame([(0, 1, [2.0, 2.0], 0), (1, 1, [5.0], 0), (2, 2, [4.0, 0.0], 0), (3, 2, [], 0)], SCHEMA)
    assert [tuple(row) for row in hard_negatives.mine(short.where("vec_id = 0"), short).collect()] == [(0, 1, 1, 2, 10, 8)]
    for empty in (short.where("vec_id < 0"), short.select("vec_id", "label", F.array().cast("array<double>").alias("embedding"))):
        assert hard_negatives.mine(empty, empty).where("positive_score <> 0").isEmpty()
