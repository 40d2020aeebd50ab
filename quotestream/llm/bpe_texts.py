"""Encoding texts with a word-level BPE tokenizer, and decoding token ids.

Such a tokenizer drops white space, so a text's tokens are those of its words in turn, and a
worker asks the library once about each distinct word. A run without white space can still be
very long. It is cut into parts that are encoded in parallel tasks, and neighbouring parts are
joined in a tree: a window around the join is encoded again and grows until its first and last
tokens are those that both sides have there. A BPE encodes a text the only way in which every
two neighbouring tokens fit together, so from then on the joined tokens are those of the whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotestream.llm.storage import read_table, saved
from quotestream.llm.words import scan_texts

LONGEST_RUN = 1 << 16
"""Longer runs of characters without white space are cut into parts of this length."""

MOST_WORDS, MOST_PIECES = 250_000, 600_000
"""Distinct words, and pieces of words, that a worker remembers before it starts afresh."""

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
"""Words of printable ASCII and western letters, whose characters never combine with each other."""

_BYTES = str.maketrans({chr(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)})
"""How a byte-level vocabulary spells the western letters."""

_FIRST_WINDOW = 8
_FEW = 64


class Library(NamedTuple):
    """One tokenizer in the forms that this module needs."""

    whole: Tokenizer
    inside: Tokenizer
    """Merges a stretch from within a word, which has no end of word."""
    ending: Tokenizer
    """Merges a stretch that ends a word."""
    suffix: str
    special: re.Pattern | None
    special_ids: dict[str, int]
    pieces: regex.Pattern | None
    """The pieces of a lower-case word in :data:`_PLAIN` letters, if the tokenizer changes nothing else in it."""
    tokens: np.ndarray
    """The text of every token."""


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str) -> str:
    """The definition of a word-level BPE tokenizer, ready to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    plain = all(not (token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"]) for token in parts["added_tokens"])
    if not parts["model"].get("end_of_word_suffix") or parts["decoder"] or parts["post_processor"] or not plain:
        raise ValueError("only BPE tokenizers with an end-of-word suffix, without decoder and post-processor, are supported")
    return definition


def _piece_pattern(parts: dict) -> regex.Pattern | None:
    """The tokenizer's own split pattern, if a word in :data:`_PLAIN` letters is only put in lower case and split by it."""
    steps = (parts["normalizer"] or {}).get("normalizers", [])
    split, *others = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    harmless = {"NFC", "Lowercase"}
    lowers = any(step["type"] == "Lowercase" for step in steps)
    spaces = all(step["type"] in harmless or (step["type"], step["pattern"].get("Regex")) == ("Replace", r"\s+") for step in steps)
    bytes_only = [(step["type"], step.get("add_prefix_space"), step.get("use_regex")) for step in others] == [("ByteLevel", False, False)]
    if lowers and spaces and bytes_only and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True) and "Regex" in split["pattern"]:
        return regex.compile(split["pattern"]["Regex"])
    return None


@cache
def _library(definition: str) -> Library:
    whole = Tokenizer.from_str(definition)
    whole.no_truncation()
    whole.no_padding()
    parts = json.loads(definition)
    tokens = {token["content"]: token["id"] for token in parts["added_tokens"]}
    bare = parts | {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "truncation": None, "padding": None}
    inside = bare | {"model": parts["model"] | {"end_of_word_suffix": None}}
    special = re.compile(f"({'|'.join(map(re.escape, tokens))})") if tokens else None
    texts = np.array([whole.id_to_token(i) for i in range(max(whole.get_vocab().values()) + 1)], object)
    ending, suffix = Tokenizer.from_str(json.dumps(bare)), parts["model"]["end_of_word_suffix"]
    return Library(whole, Tokenizer.from_str(json.dumps(inside)), ending, suffix, special, tokens, _piece_pattern(parts), texts)


def _as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids) if len(ids) < _FEW else np.array(ids, "<u4").tobytes()


@cache
def _word_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, which remembers the ids of each distinct word.

    Most words share their pieces with others ("word", "Word."), and the library merges a
    piece several times faster than it takes a word apart. So plain words are split here;
    all others go to the library whole.
    """
    words: dict[str, bytes] = {}
    pieces: dict[str, bytes] = {}
    library = _library(definition)

    def learn(known: dict[str, bytes], new: list[str], tokenizer: Tokenizer, texts: list[str]) -> None:
        known.update(zip(new, (_as_bytes(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), strict=True))

    def split(word: str) -> bool:
        return bool(library.pieces and _PLAIN.fullmatch(word)) and not (library.special and library.special.search(word))

    def encode(text: str) -> bytes:
        found = _WORD.findall(text)
        new = set(found).difference(words)
        if len(words) + len(new) > MOST_WORDS:
            words.clear()
            new = set(found)
            if len(pieces) > MOST_PIECES:
                pieces.clear()
        parts = {word: library.pieces.findall(word.lower()) for word in new if split(word)} if new else {}
        if new:
            unknown = list({piece for row in parts.values() for piece in row}.difference(pieces))
            learn(pieces, unknown, library.ending, [piece if piece.isascii() else piece.translate(_BYTES) for piece in unknown])
            words.update((word, b"".join([pieces[piece] for piece in row])) for word, row in parts.items())
            others = [word for word in new if word not in parts]
            learn(words, others, library.whole, others)
        return b"".join(map(words.__getitem__, found))

    return encode


def _decoded(ids: bytes, library: Library) -> str:
    """What the library's ``decode`` makes of ``ids`` without a decoder: the tokens with a blank between them."""
    return " ".join(library.tokens[np.frombuffer(ids, "<u4")].tolist())


def join_halves(left: list[int], right: list[int], ends_word: bool, library: Library) -> list[int]:
    """The tokens of two neighbouring stretches of one word as a whole, from the tokens of each.

    ``ends_word`` tells whether the right one ends the word.
    """
    window = _FIRST_WINDOW
    while True:
        a, b = max(0, len(left) - window), min(window, len(right))
        text = "".join(map(library.inside.id_to_token, left[a:] + right[:b]))
        to_end = ends_word and b == len(right)
        if to_end:
            text = text.removesuffix(library.suffix)
        middle = (library.ending if to_end else library.inside).encode(text, add_special_tokens=False).ids
        if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
            return left[:a] + middle + right[b:]
        window *= 4


def join_tree(parts: list[list[int]], library: Library) -> list[int]:
    """The tokens of one word from those of its parts, joining neighbours level by level."""
    while len(parts) > 1:
        pairs = range(0, len(parts) - 1, 2)
        joined = [join_halves(parts[i], parts[i + 1], i + 2 == len(parts), library) for i in pairs]
        parts = joined + parts[2 * len(joined) :]
    return parts[0]


def _cut_runs(text: str, longest: int, definition: str) -> Iterator[tuple[int, bytes | None, str | None]]:
    """``(word, ids, characters)`` of consecutive stretches of a text.

    Parts of a long word share its number and still have to be encoded; all else has its ids.
    """
    library, encode, word = _library(definition), _word_encoder(definition), 0
    for i, stretch in enumerate(re.split(rf"([^\x20\x09-\x0D]{{{longest + 1},}})", text)):
        if i % 2 == 0:
            yield word, encode(stretch), None
            continue
        for piece in library.special.split(stretch) if library.special else [stretch]:
            if piece in library.special_ids:
                yield word, _as_bytes([library.special_ids[piece]]), None
                continue
            if library.whole.normalizer:
                piece = library.whole.normalizer.normalize_str(piece)
            waiting: list[str] = []
            for characters, _ in [*library.whole.pre_tokenizer.pre_tokenize_str(piece), ("", None)]:
                if 0 < len(characters) <= longest:
                    waiting.append(characters)
                    continue
                found = library.ending.encode_batch_fast(waiting, add_special_tokens=False)
                yield word, b"".join(_as_bytes(tokens.ids) for tokens in found), None
                waiting, word = [], word + 1
                for at in range(0, len(characters), longest):
                    yield word, None, characters[at : at + longest]
                word += 1


def _encode_long(documents: DataFrame, definition: str, longest: int, decode: bool) -> DataFrame:
    """``document, ids`` (and ``decoded``) of texts with long runs, whose parts are spread over all tasks.

    What meets again in one task is the tokens of one document, which was one row before.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    document = T.StructField("document", documents.schema["document"].dataType)
    fields = T.StructType.fromDDL("part int, word int, ids binary, characters string, ends_word boolean").fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts = [*_cut_runs(batch.column("text")[i].as_py(), longest, shared.value)]
                words, ids, characters = zip(*parts, strict=True)
                ends = [following != word for word, following in zip(words, [*words[1:], -1], strict=True)]
                kept = pa.concat_arrays([batch.column("document").slice(i, 1), pa.nulls(len(parts) - 1, batch.column("document").type)])
                keys = pa.array([f"{batch.column('row')[i].as_py()}"] * len(parts))
                columns = [pa.array(range(len(parts)), pa.int32()), pa.array(words, pa.int32()), pa.array(ids, pa.binary()), pa.array(characters, pa.string()), pa.array(ends)]
                yield pa.RecordBatch.from_arrays([keys, kept, *columns], ["row", "document", *(field.name for field in fields)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(shared.value)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            for i, (characters, ends) in enumerate(zip(batch.column("characters").to_pylist(), batch.column("ends_word").to_pylist(), strict=True)):
                if characters is not None:
                    ids[i] = _as_bytes((library.ending if ends else library.inside).encode(characters, add_special_tokens=False).ids)
            plain = pa.array([characters is None for characters in batch.column("characters").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("document"), batch.column("part"), batch.column("word"), pa.array(ids, pa.binary()), plain],
                ["row", "document", "part", "word", "ids", "plain"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part").combine_chunks()
        found: list[bytes] = []
        waiting: list[list[int]] = []
        words = table["word"].to_pylist()
        for word, following, ids, plain in zip(words, [*words[1:], -1], table["ids"].to_pylist(), table["plain"].to_pylist(), strict=True):
            if plain:
                found.append(ids)
                continue
            waiting.append(np.frombuffer(ids, "<u4").tolist())
            if following != word:
                found.append(_as_bytes(join_tree(waiting, _library(shared.value))))
                waiting = []
        whole = b"".join(found)
        texts = [pa.array([_decoded(whole, _library(shared.value))])] if decode else []
        return pa.table([table["document"].slice(0, 1), pa.array([whole], pa.binary()), *texts], ["document", "ids", "decoded"][: 2 + decode])

    row = T.StructField("row", T.StringType())
    numbered = documents.withColumn("row", F.monotonically_increasing_id())
    parts = saved(numbered.mapInArrow(cut, T.StructType([row, document, *fields])), "text-parts")
    spread = parts.repartition(F.xxhash64("row", "part"))
    encoded = spread.mapInArrow(encode, T.StructType([row, document, *fields[:3], T.StructField("plain", T.BooleanType())]))
    text = [T.StructField("decoded", T.StringType())] if decode else []
    return encoded.groupBy("row").applyInArrow(join, T.StructType([document, fields[2], *text]))


def encode_texts(
    documents: DataFrame, tokenizer_file: str, carry: Sequence[str] = ("doc_id",), longest_run: int = LONGEST_RUN, decode: bool = False
) -> DataFrame:
    """``document, ids`` of every document: token ids as little-endian unsigned 32-bit integers.

    Ids are those of the tokenizers library for the whole text without added tokens,
    truncation and padding; special strings inside a text become their ids. A null text
    counts as empty and has no ids. Repeated rows have a row each, and an empty table gives
    none. The ``carry`` columns travel in the struct ``document``. ``decode`` adds the
    column of :func:`decode_texts`, made of the ids in the same task.
    """
    definition = read_definition(tokenizer_file)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> list[pa.Array]:
        words = _word_encoder(shared.value)
        ids = [words(text.as_py() or "") for text in texts]
        decoded = [pa.array((_decoded(row, _library(shared.value)) for row in ids), pa.string())] if decode else []
        return [pa.array(ids, pa.binary()), *decoded]

    names = ["ids", "decoded"][: 1 + decode]
    text = F.col("text").cast("string")
    long = F.coalesce((F.length(text) > longest_run) & text.rlike(rf"[^\x20\x09-\x0D]{{{longest_run + 1}}}"), F.lit(False))
    chosen = documents.select(F.struct(*[F.col(f"`{name}`") for name in carry]).alias("document"), text.alias("text"), long.alias("long"))
    short = scan_texts(chosen.where("not long"), encode, ", ".join(f"{name} {kind}" for name, kind in zip(names, ("binary", "string"), strict=False)), ["document"])
    return short.select("document.document", *names).union(_encode_long(chosen.where("long").select("document", "text"), definition, longest_run, decode))


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded (ids, ...)`` with the column ``decoded``: the text that the library makes of the ids, special tokens included.

    Without a decoder that is the tokens with a blank between them. Null ids give null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(shared.value)
        for batch in batches:
            texts = [None if ids is None else _decoded(ids, library) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file or default_tokenizer_file()
    encoded = encode_texts(read_table(spark, folder, "documents"), path, decode=True)
    return encoded.select(
        "document.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
