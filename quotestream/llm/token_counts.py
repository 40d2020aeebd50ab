"""The token count of every prefix of a text, for budgets and truncation without encoding again.

A byte-level BPE encodes a text the only way in which every two neighbouring tokens would also
stay apart on their own. So the last token of a prefix is the one that fits behind the last
token of what is before it, and its count is one more: a dynamic program fills in the counts
of all prefixes from left to right. It runs once for each distinct piece of text; the count of
a prefix is the count up to its last piece plus the count of that piece cut short.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.pieces import WHITE_SPACE, Pieces, PieceStore, default_tokenizer_file, read_vocabulary, split_pieces, tokenizer
from quotestream.llm.storage import read_table
from quotestream.llm.words import scan_texts

TOKEN_LIMIT = 512
_MOST_PAIRS = 2_000_000
_SPACES = "".join(map(chr, WHITE_SPACE))


def _byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes of a piece of text, for one tokenizer definition."""

    def __init__(self, definition: str) -> None:
        model, signs = json.loads(definition)["model"], _byte_signs()
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]

        def as_bytes(token: str) -> bytes:
            return bytes(signs[sign] for sign in token)

        self._ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in self._ranks} | {bytes([byte]): None for byte in range(256)}
        self._longest = max(map(len, self._parts))
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._definition, self._special = definition, tokenizer(definition)[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """The parts at the left (0) or right (1) end of ``token``, from itself down to a byte, with the merges that made and used them up."""
        if (token, side) not in self._edges:
            chain, used = [], len(self._ranks)
            part: bytes | None = token
            while part is not None:
                halves = self._parts[part]
                made = -1 if halves is None else self._ranks[halves]
                chain.append((part, made, used))
                part, used = halves and halves[side], made
            self._edges[token, side] = chain
        return self._edges[token, side]

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether ``a + b`` is encoded as just these two tokens.

        Not if parts at the border would merge while both exist, before merges inside a token
        use one up; of equal merges the one further left comes first.
        """
        left, right, i, j = self._edge(a, 1), self._edge(b, 0), 0, 0
        while True:
            (x, x_made, x_used), (y, y_made, y_used) = left[i], right[j]
            rank = self._ranks.get((x, y))
            if rank is not None and max(x_made, y_made) < rank < x_used and rank <= y_used:
                return False
            if x_made < 0 and y_made < 0:
                return True
            if x_made > y_made:
                i += 1
            else:
                j += 1

    def _word(self, text: bytes) -> list[int]:
        """Token counts of all prefixes, in bytes and from the empty one on, of a text that is merged as a whole."""
        parts, apart = self._parts, self._apart
        if len(apart) > _MOST_PAIRS:
            apart.clear()
        counts, last, opened = [0], [b""], 0
        for end in range(1, len(text) + 1):
            # Only one start is right, so the likely ones come first: the last token grows, or a new one begins.
            for start in chain((opened, end - 1), range(max(0, end - self._longest), end - 1)):
                token = text[start:end]
                if token not in parts:
                    continue
                if start:
                    pair = (last[start], token)
                    if pair not in apart:
                        apart[pair] = self._stay_apart(*pair)
                    if not apart[pair]:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                opened = start
                break
        return counts

    def counts(self, piece: str) -> np.ndarray:
        """Token counts of the prefixes of 1, 2, ... characters of ``piece``.

        White space merges as a whole while nothing follows. Before a word its last character
        stands apart: a blank joins the word, and anything else is a word of its own.
        """
        text, word = piece.encode(), piece.lstrip(_SPACES)
        space = piece[: len(piece) - len(word)]
        if not word or space in ("", " "):
            found = self._word(text)[1:]
        else:
            found = self._word(space.encode())[1:]
            before = self._word(space[:-1].encode())[-1]
            if space[-1] == " ":
                found += [before + count for count in self._word(b" " + word.encode())[2:]]
            else:
                before += self._word(space[-1].encode())[-1]
                found += [before + count for count in self._word(word.encode())[1:]]
        counts = np.array(found, np.uint32)
        if len(text) > len(piece):
            counts = counts[(np.frombuffer(text[1:] + b"a", np.uint8) & 0xC0) != 0x80]
        for special in self._special:
            if piece.endswith(special):
                counts[-1] = 1 + len(tokenizer(self._definition)[0].encode(piece[: -len(special)], add_special_tokens=False).ids)
        return counts


@cache
def _prefix_store(definition: str) -> PieceStore:
    counter = PrefixCounter(definition)
    return PieceStore(lambda pieces: [counter.counts(piece) for piece in pieces], np.uint32)


def prefix_tokens(pieces: Pieces, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """``(counts, bounds)``: the prefixes of text ``i`` have the counts ``counts[bounds[i]:bounds[i + 1]]``."""
    values, first, size = _prefix_store(definition).look_up(pieces)
    before = np.concatenate([[0], np.cumsum(values[first + size - 1].astype(np.int64))])
    bounds = np.concatenate([pieces.starts, [len(pieces.text)]])[pieces.bounds]
    text_of_piece = np.repeat(np.arange(len(pieces.bounds) - 1), np.diff(pieces.bounds))
    before = before[:-1] - before[pieces.bounds[text_of_piece]]
    return values[np.repeat(first - pieces.starts, size) + np.arange(len(pieces.text))] + np.repeat(before, size), bounds


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, keep_prefixes: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` of every document.

    Counts are those of the tokenizer without added tokens; special strings inside a text
    count as it takes them. ``fitting_chars`` is the length of the longest prefix of at most
    ``limit`` tokens. ``keep_prefixes`` adds ``prefix_tokens``, the counts of all prefixes,
    which answer any other budget. A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def count(texts: pa.Array) -> list[pa.Array]:
        totals, fitting, prefixes = [], [], []
        for pieces in split_pieces(texts, tokenizer(shared.value)[1]):
            counts, bounds = prefix_tokens(pieces, shared.value)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                totals.append(int(counts[b - 1]) if b > a else 0)
                within = b - a if totals[-1] <= limit else int(np.flatnonzero(counts[a:b] <= limit).max(initial=-1)) + 1
                fitting.append(within)
                if keep_prefixes:
                    prefixes.append(counts[a:b])
        results = [pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())]
        return [*results, pa.array(prefixes, pa.list_(pa.int64()))] if keep_prefixes else results

    fields = "n_tokens long, fitting_chars long" + ", prefix_tokens array<long>" * keep_prefixes
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = scan_texts(documents.select("doc_id", "text", size), count, fields, ["doc_id", "n_bytes"])
    return counted.select("document.*", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars", *["prefix_tokens"] * keep_prefixes)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file or default_tokenizer_file())
