"""The training-data operators against brute force on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotestream.llm import decontamination, language_id, mixing, near_dedup, storage, token_counts, token_files, url_filter, vector_search, warc
from quotestream.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, document string, size long"
VOCABULARY = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 120).split()
    texts = [prose(i, 80) for i in range(20)] + [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 100, 9)]
    texts += [texts[0], texts[0].upper(), None, "", " \n", "one", "one two", "ONE two", "x" * 50_000, prose(2, 30_000), "it's <|endoftext|>'s  é\u00a0\u00a0_"]
    rows = [(i, text, None if i % 7 == 0 else "de", None if i % 5 == 0 else f"s{i % 3}", "clash", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(documents):
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", lower(row.text)) for row in documents.collect()}
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set() for i, w in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows_by_id(near_dedup.near_duplicates(documents, 3, 85))
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_one_row_of_each_group_stays(spark, documents):
    twice = documents.union(documents).union(spark.createDataFrame([(None, "no id", None, None, "", 0)], SCHEMA))
    left = near_dedup.without_near_duplicates(twice)
    assert left.columns == documents.columns and left.where("doc_id is null").count() == 1
    assert left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def test_components(spark):
    rng = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + rng.integers(300, 400, (60, 2)).tolist()
    lowest = {node: node for pair in pairs for node in pair if pair[0] != pair[1]}
    for _ in pairs:
        for a, b in pairs:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = components(spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(lowest.items())
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_sketches_hold_little_but_registers(documents):
    sketches = near_dedup.sketch_documents(documents, 3).toArrow()
    assert sketches.nbytes < (2 * near_dedup.REGISTERS + 64) * sketches.num_rows


def test_sketches_merge():
    a, b = (np.random.default_rng(i).integers(0, 2**63, 400).astype(np.uint64) for i in (1, 2))
    merged = np.maximum(near_dedup.set_sketch(a), near_dedup.set_sketch(b))
    assert (merged == near_dedup.set_sketch(np.concatenate([a, b]))).all()


def test_benchmark_overlap(spark, documents):
    text = documents.where("doc_id = 3").first().text.split()
    items = [(1, " ".join(text[5:25]).upper()), (2, prose(99, 30)), (3, " ".join(text[40:43])), (4, None), (5, "--"), (None, " ".join(text[60:75])), (1, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.document.doc_id: row for row in decontamination.benchmark_overlap(documents, benchmark).withColumn("hit", decontamination.hit_words(F.col("runs"))).collect()}
    assert found[3].hit == 20 + 3 + 15 and sorted(found[3]["items"]) == [1, 3]
    assert not found[4].runs and found[22].n_words == 120 and len(found) == documents.count()


def test_mix_reaches_its_targets(documents):
    mixed = mixing.mix_sources(documents).withColumn("taken", mixing.words_taken(F.col("turns"))).join(documents.select("doc_id", "source"), "doc_id")
    totals = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert all(abs(row.taken - row.target) <= 1 and row.target <= 3 * row["size"] + 1e-6 for row in totals)
    assert mixed.where("taken > 3 * size").isEmpty() and mixing.mixture(documents).columns == documents.columns


def test_tokens(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = Tokenizer.from_file(path)
    counted = rows_by_id(token_counts.count_tokens(documents, path, limit=5, keep_prefixes=True))
    token_files.write_token_files(documents, f"{tmp_path}/tokens", path)
    stored, start = rows_by_id(token_files.read_token_files(spark, f"{tmp_path}/tokens")), 0
    for row in documents.orderBy("doc_id").collect():
        ids = made.encode(row.text or "", add_special_tokens=False).ids
        assert (stored[row.doc_id].start, np.frombuffer(stored[row.doc_id].ids, "<u4").tolist()) == (start, [*ids, token_files.END_OF_TEXT])
        assert counted[row.doc_id].n_tokens == len(ids)
        start += len(ids) + 1
        for i, count in enumerate(counted[row.doc_id].prefix_tokens[:60], 1):
            assert count == len(made.encode(row.text[:i], add_special_tokens=False).ids)


def test_packed_values_come_back():
    values = np.random.default_rng(3).integers(0, 2**32, 1003) >> np.random.default_rng(4).integers(0, 32, 1003)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found: dict = {}
    for row in vector_search.nearest(frame.where("vec_id % 20 = 0"), frame, 20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    data = np.array([v for _, v in vectors[:340]])
    for query in range(0, 340, 20):
        order = np.lexsort((np.arange(340), -(data * data[query]).sum(axis=1)))
        assert found[query] == [i for i in order.tolist() if i != query][:20]
    assert len(found) == 17


def test_archives_come_back(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(5, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", "short"), (6, "u", "short"), (7, "u", "y" * 100), (7, "u", "y" * 100), (None, "u", "y" * 100)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive")
    found = warc.read_archives(spark, f"{tmp_path}/archive").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found) == sorted(
        (i or 0, "revisit" if i == 5 else "response", 2 if i == 5 else 0, len((h or "").encode())) for i, _, h in pages)
    assert all(r.payload is None or hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in found)


def test_urls(spark):
    rows = {"http://WWW.x.example.com:80/en/?a": "allow", "https://m.example.com/en/1": "block", "x://www.example.com/en/": "allow", "x://a.net/fr/": "block",
            "x://a.org/xxx/1": "block", "x://essex.org/": "allow", "x://a.org/casino": "allow", "x://a.org/casino?poker": "block", "no-scheme": "allow", None: "allow"}
    frame = spark.createDataFrame([(i, url) for i, url in enumerate(rows)], "page_id long, url string")
    assert {row.page_id: row.verdict for row in url_filter.judge_urls(frame).collect()} == dict(enumerate(rows.values()))


@pytest.mark.parametrize(("url", "unwanted"), [
    ("x://roulette-bonus.org/", True), ("x://www.casino-win.org/", True), ("x://a.org/buy-viagra", True),
    ("x://cheap-pills.org/", True), ("x://a.org/torrent/cracked", True), ("x://link-farm.org/", True), ("x://a.org/adult-education", False), ("x://pharmacy.org/", False),
    ("x://a.org/free-download/editor", False), ("x://a.org/teen/girls-basketball", False), ("x://a.org/loans/cash-isa", False),
    ("x://a.org/drugs/prescription", False), ("x://a.org/download/torrent", False), ("x://a.org/lottery-winner", False)])
def test_unwanted_addresses(url, unwanted):
    assert (url_filter.term_weight(url) >= url_filter.SOFT_HITS) == unwanted


def test_languages_of_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = language_id.document_languages(spark, folder).join(known, "doc_id").where("held_out and lang is not null")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()


def test_rare_languages_reject_noise(spark):
    # Made-up texts: two small languages of random syllables, and noise of random letters.
    rows = [(100 * i + j, prose(1000 * i + j, 80).translate(str.maketrans("bdfgklm", letters)), f"l{i}") for i, letters in enumerate(["bdfgklm", "hjpqvwx"]) for j in range(30)]
    noise = " ".join("".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=6)) for i in range(80))
    models = language_id.learn_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = language_id.judge_languages(spark.createDataFrame([(1, noise), (2, prose(7, 80))], "doc_id long, text string"), models)
    assert {row.document.doc_id: row.accepted for row in judged.collect()} == {1: False, 2: True}


def test_texts_without_letters_have_no_language(spark, documents):
    empty = language_id.learn_models(documents.where("lang = 'none'"))
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    for models in (empty, language_id.learn_models(documents)):
        assert {(row.lang_pred, row.accepted) for row in language_id.judge_languages(odd, models).collect()} == {("und", False)}


def alternating(bits: int, letters: str) -> str:
    """The Thue-Morse sequence in two letters, whose sums of powers don't depend on which letter comes first."""
    return "".join(letters[i.bit_count() % 2] for i in range(1 << bits))


def test_regular_words_stay_apart(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [alternating(10, "ab"), alternating(10, "ba")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counted = rows_by_id(token_counts.count_tokens(frame, path))
    assert [counted[i].n_tokens for i in (0, 1)] == [len(Tokenizer.from_file(path).encode(text).ids) for text in texts]
    assert all(row.kept for row in near_dedup.near_duplicates(frame).collect())
    found = decontamination.benchmark_overlap(frame, spark.createDataFrame([(1, texts[0])], "item_id long, text string"))
    assert {row.document.doc_id: len(row.runs) for row in found.collect()} == {0: 1, 1: 0}


@pytest.mark.parametrize("size", [1, 20_000])
def test_blocks_with_long_texts(spark, monkeypatch, size):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", size)
    base = prose(200, 300).split()
    rows = [(i, " ".join(base[: 300 - 4 * i] + prose(300 + i, 4 * i).split())) for i in range(40)]
    texts = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, text in rows for w in [text.split()]}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows_by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: row.component_id for i, row in found.items()} == group


def test_working_tables_go_and_kept_ones_stay(spark):
    with storage.working_tables(spark):
        working = storage.saved(spark.range(10).repartition(3), "working")
        result = storage.kept(working.where("id < 4"), "result")
        folder = working.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder) and result.count() == 4
