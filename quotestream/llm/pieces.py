"""Splitting texts into pieces that a byte-level BPE tokenizer encodes independently.

A byte-level BPE never merges across the borders of its split pattern. So a text's tokens are
those of its pieces in turn, and a worker asks the tokenizer only once about each distinct
piece. A piece here is a run of white space with the run of letters, digits or other signs
after it. Such a piece also has the tokens that it has in its text when it is cut short.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotestream.llm.words import hash_runs, text_chunks

MOST_PIECES = 3_000_000
"""Distinct pieces that a worker remembers before it starts afresh."""

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_ENDINGS = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}
"""English endings that form a piece with the apostrophe before them, and their lengths."""


class Pieces(NamedTuple):
    """Pieces of consecutive texts: ``starts`` and ``ends`` are character positions in ``text``; text ``i`` has pieces ``bounds[i]`` to ``bounds[i + 1]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@cache
def _kinds() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = _SPACE
    return table


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The definition of a byte-level BPE tokenizer, ready to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) != ("ByteLevel", True, False):
        raise ValueError("only byte-level BPE tokenizers without normaliser and prefix space are supported")
    return definition


@cache
def tokenizer(definition: str) -> tuple[Tokenizer, tuple[str, ...]]:
    """The tokenizer, and the strings that it takes for single special tokens."""
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made, tuple(token.content for token in made.get_added_tokens_decoder().values())


def split_pieces(texts: pa.Array, special: tuple[str, ...] = ()) -> Iterator[Pieces]:
    """The pieces of all ``texts``, in chunks of whole texts; a null has none."""
    for _, _, data, offsets in text_chunks(texts, 1 << 18):
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) < len(data):
            offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        kinds = _kinds()[codes]
        begins = np.ones(len(codes) + 1, bool)
        begins[1:-1] = (kinds[:-1] != _SPACE) & (kinds[1:] != kinds[:-1])
        begins[offsets] = True
        fresh = set(offsets.tolist())
        for token in special:
            at = text.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right"):
                    begins[at + 1 : end] = False
                    begins[end] = True
                    fresh.add(end)
                at = text.find(token, end)
        _join_endings(text, codes, kinds, begins, offsets, fresh)
        borders = np.flatnonzero(begins)
        starts = borders[:-1]
        hashes = hash_runs(codes + np.uint64(77), starts) if len(starts) else np.zeros(0, np.uint64)
        yield Pieces(text, starts, borders[1:], hashes, np.searchsorted(starts, offsets))


def _join_endings(text: str, codes: np.ndarray, kinds: np.ndarray, begins: np.ndarray, offsets: np.ndarray, fresh: set[int]) -> None:
    """Move the border behind an apostrophe to the end of an ending such as ``'s``.

    That holds where the apostrophe comes first in its word: at a ``fresh`` start, or behind
    anything but a blank, which would join it, or another sign.
    """
    for at in np.flatnonzero(codes == ord("'")).tolist():
        if at in fresh or (kinds[at - 1] != _OTHER and codes[at - 1] != 0x20):
            end = int(offsets[np.searchsorted(offsets, at, "right")])
            size = _ENDINGS.get(text[at + 1 : min(at + 2, end)]) or _ENDINGS.get(text[at + 1 : min(at + 3, end)])
            if size:
                begins[at + 1] = False
                begins[at + 1 + size] = True


_stores: WeakSet[PieceStore] = WeakSet()


def forget_pieces() -> None:
    """Free what all stores of this worker remember.

    Workers serve one job after another. A job that needs memory itself calls this, so that
    it doesn't carry along the pieces of an earlier one, nor the memory that Arrow keeps for reuse.
    """
    for store in _stores:
        store.forget()
    pa.default_memory_pool().release_unused()


class PieceStore:
    """Numbers for every distinct piece, computed once per worker: token ids, or counts for each prefix."""

    def __init__(self, compute: Callable[[list[str]], list[np.ndarray]], kind: type) -> None:
        self._compute, self._kind = compute, kind
        self.forget()
        _stores.add(self)

    def forget(self) -> None:
        self._keys, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._offsets, self._values, self._used = np.zeros(1, np.int64), np.zeros(1 << 16, self._kind), 0

    def look_up(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(values, first, size)``: piece ``i`` has ``values[first[i] : first[i] + size[i]]``."""
        unique, sample, inverse = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(unique) > max(MOST_PIECES, 2 * len(unique)):
            self.forget()
        at = np.searchsorted(self._keys, unique)
        new = np.ones(len(unique), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != unique[inside]
        if new.any():
            ends = pieces.ends[sample[new]].tolist()
            self._add(self._compute([pieces.text[a:b] for a, b in zip(pieces.starts[sample[new]].tolist(), ends, strict=True)]))
            entries = np.arange(len(self._offsets) - 1 - new.sum(), len(self._offsets) - 1)
            self._keys, self._entries = np.insert(self._keys, at[new], unique[new]), np.insert(self._entries, at[new], entries)
            at = np.searchsorted(self._keys, unique)
        entry = self._entries[at][inverse]
        return self._values, self._offsets[entry], self._offsets[entry + 1] - self._offsets[entry]

    def _add(self, found: list[np.ndarray]) -> None:
        sizes = np.cumsum([len(values) for values in found])
        need = self._used + int(sizes[-1])
        if need > len(self._values):
            self._values = np.concatenate([self._values[: self._used], np.zeros(max(need, self._used), self._kind)])
        self._values[self._used : need] = np.concatenate(found)
        self._offsets = np.concatenate([self._offsets, self._used + sizes])
        self._used = need
