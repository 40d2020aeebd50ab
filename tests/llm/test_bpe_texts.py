"""Encoding and decoding against the tokenizers library on whole texts. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotestream.llm import bpe_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def unbroken(seed: int, size: int, letters: str) -> str:
    return "".join(random.Random(seed).choices(letters, k=size))


def test_whole_texts(spark, path):
    library = Tokenizer.from_file(path)
    texts = [
        None, "", " \n\t", "It's THE end, isn't it?", "á ́b ẹ́ ÅÄ Å İstanbul ΑΣ ΑΣ.", "x<|endoftext|>'s <|startoftext|><|startoftext|>", "1 2345 a1b2",
        "non breaking wide　space\x1cunit\x85next", "a" * 5000, "ab" * 700 + " tail", unbroken(1, 3000, "etaoinshrdlu"), "head " + unbroken(2, 900, "ea'sté漢字1!"),
        unbroken(3, 400, "the") + "<|endoftext|>" + "s" * 333 + "'re" + unbroken(4, 500, "in") + "  more words " + "é" * 300, "漢字仮名" * 200, *(unbroken(i, 200 + i, "aeinrst") for i in range(40))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[8], rows[3], (None, "a" * 400, "")], "doc_id long, text string, ids string").repartition(3)
    for longest_run in (64, 1 << 16):
        encoded = bpe_texts.encode_texts(frame, path, ["doc_id", "ids"], longest_run, decode=True).withColumnRenamed("decoded", "at_once")
        found = bpe_texts.decode_texts(encoded, path).collect()
        assert len(found) == len(texts) + 3
        for row in found:
            ids = library.encode(("a" * 400 if row.document.doc_id is None else texts[row.document.doc_id]) or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.at_once == row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["a", "ab", "the", "aeinrst", "!?.", "abcdefghijklmnopqrstuvwxyz"])
def test_halves_join_exactly(path, letters):
    library = bpe_texts._library(bpe_texts.read_definition(path))
    for seed in range(60):
        text = unbroken(seed, 300 + seed, letters)
        size = 5 + seed
        parts = [text[i : i + size] for i in range(0, len(text), size)]
        ids = [(library.ending if i == len(parts) - 1 else library.inside).encode(part, add_special_tokens=False).ids for i, part in enumerate(parts)]
        assert bpe_texts.join_tree(ids, library) == library.ending.encode(text, add_special_tokens=False).ids


def test_words_in_many_spellings(path):
    library = Tokenizer.from_file(path)
    encode = bpe_texts._word_encoder(bpe_texts.read_definition(path))
    signs = "aBz'sTreVE19.,-!?<|>/\\\x00\x1c\x7f\u00a0\u0301éÅßÄÿ÷ "
    for seed in range(300):
        text = unbroken(seed, 200, signs) + " <|endoftext|>'S"
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, path):
    assert bpe_texts.encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).isEmpty()


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="end-of-word suffix"):
        bpe_texts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
