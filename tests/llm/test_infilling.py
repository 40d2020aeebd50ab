"""Fill-in-the-middle examples against the rules written out plainly. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from quotestream.llm import infilling
from quotestream.llm.infilling import rearrange, restored, unit_ends

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark):
    odd = [None, "", " ", "\n\t word ", "one", "a <P> b", "<S", "P> <", "é ü 𝄞 x y  z \v", "<|x|> <<S <P M>", "long " * 30_000, "x" * 80_000]
    texts = [odd[i % len(odd)] if i % 3 else f"text {i}  of\nseveral words {i} " for i in range(400)]
    rows = [(i, text, "clash", -1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[0], (None, "no id", "", 0)], "doc_id long, text string, output string, n int").repartition(3)
    made = rearrange(frame, ["doc_id", "output", "n"])
    found = made.withColumn("again", restored(made.output, made.form)).collect()
    assert len(found) == 402
    for row in found:
        if row.document.doc_id is None:
            assert (row.form, row.output, row.n) == ("plain", "no id", 2)
            continue
        text = texts[row.document.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(row.document.doc_id, text)
        assert row.again == (text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


@pytest.mark.parametrize("most", [3, 1_000_000])
def test_texts_matched_in_stretches(monkeypatch, most):
    text = " a bc\n\n d  e f g   h "
    monkeypatch.setattr(infilling, "_MOST_ENDS", most)
    monkeypatch.setattr(infilling, "_STRETCH", infilling.regex.compile(f"{infilling._UNIT}{{1,{most}}}+"))
    assert unit_ends(text) == [match.end() for match in re.finditer(UNIT, text)]
