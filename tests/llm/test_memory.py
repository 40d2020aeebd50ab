"""Steps that take many rows at once need little more memory than the rows themselves."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np

from quotestream.llm import near_dedup, token_files


def peak_bytes(step, *arguments) -> int:
    tracemalloc.start()
    try:
        step(*arguments)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_similarity_of_many_pairs():
    random = np.random.default_rng(3)
    a = random.integers(0, 50, (5000, near_dedup.REGISTERS)).astype(np.uint16)
    b = np.where(random.random(a.shape) < 0.7, a, a + 1).astype(np.uint16)
    sizes = random.integers(50, 500, (2, 5000))
    found = near_dedup.estimated_similarity(a, b, *sizes)
    single = [near_dedup.estimated_similarity(a[i : i + 1], b[i : i + 1], *sizes[:, i : i + 1])[0] for i in range(0, 5000, 250)]
    assert found[::250].tolist() == single
    assert len(near_dedup.estimated_similarity(a[:0], b[:0], *sizes[:, :0])) == 0
    assert peak_bytes(near_dedup.estimated_similarity, a, b, *sizes) < 2 * (a.nbytes + b.nbytes)


def test_ranking_of_many_tokens():
    ids = np.random.default_rng(4).zipf(1.3, 500_000).clip(0, 50_000).astype(np.uint32)
    ranking, ranks = token_files.rank(ids)
    counts = Counter(ids.tolist())
    assert ranking.tolist() == sorted(counts, key=lambda token: (-counts[token], token))
    assert (ranking[ranks] == ids).all()
    assert peak_bytes(token_files.rank, ids) < 5 * ids.nbytes
