"""Token ids of documents in compact binary blocks.

A block holds whole documents in ascending order of their ids. Its distinct tokens are ranked
by frequency, so common tokens get small numbers, and ranks are stored in one to four bytes
each. Two-bit lengths stand apart in control bytes, so reading needs no branch per token: a
table turns each control byte into four lengths, and numpy gathers all values at once.

Blocks are rows of a Parquet table. Every block has its own ranking and can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestream.llm.pieces import PieceStore, default_tokenizer_file, read_vocabulary, split_pieces, tokenizer
from quotestream.llm.storage import read_table
from quotestream.session import run_folder

BLOCK_TOKENS = 1 << 20
END_OF_TEXT = 2
_BLOCKS = "shard int, before long, n_tokens long, doc_ids binary, sizes binary, ranking binary, controls binary, data binary"
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
"""The four value lengths, in bytes, that each control byte stands for."""


def rank(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids``, most frequent first, and the place of each id among them.

    Ids are counted in a table as long as the vocabulary, which takes less memory than sorting them.
    """
    counts = np.bincount(ids)
    tokens = np.flatnonzero(counts)
    ranking = tokens[np.argsort(-counts[tokens], kind="stable")]
    places = np.zeros(len(counts), np.uint32)
    places[ranking] = np.arange(len(ranking))
    return ranking, places[ids]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """``values`` below 2**32 as control bytes and data bytes."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    lengths = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    controls = (lengths << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return controls.tobytes(), data.tobytes()


def unpack(controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values of control and data bytes."""
    lengths = _LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    source = np.frombuffer(data, np.uint8)
    values = source[ends - lengths].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= source[ends[longer] - lengths[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return values


@cache
def _token_ids(definition: str) -> PieceStore:
    made, _ = tokenizer(definition)
    return PieceStore(lambda pieces: [np.array(found.ids, np.uint32) for found in made.encode_batch_fast(pieces, add_special_tokens=False)], np.uint32)


def encode_texts(texts: pa.Array, definition: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, sizes)`` of runs of texts, each text followed by the end-of-text id."""
    for pieces in split_pieces(texts, tokenizer(definition)[1]):
        values, first, size = _token_ids(definition).look_up(pieces)
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = values[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[pieces.bounds]
        yield np.insert(ids, bounds[1:], END_OF_TEXT), np.diff(bounds) + 1


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, keep_order: bool = False) -> None:
    """Encode ``documents (doc_id, text)`` into token blocks under ``path``, in ascending order of ``doc_id``.

    With ``keep_order`` nothing is sorted: each task writes its rows in the order they come. A null text has no tokens but the end of text. Rows without an id come first; rows that
    repeat an id follow each other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, waiting = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            doc_ids, ids, sizes = (np.concatenate(part) for part in zip(*waiting, strict=True))
            ranking, ranks = rank(ids)
            row = [shard, before, len(ids), doc_ids.tobytes(), sizes.astype("<u4").tobytes(), ranking.astype("<u4").tobytes(), *pack(ranks)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [f.split()[0] for f in _BLOCKS.split(", ")])

        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for ids, sizes in encode_texts(batch.column("text"), shared.value):
                waiting.append((doc_ids[: len(sizes)], ids, sizes))
                doc_ids = doc_ids[len(sizes) :]
                if sum(len(part[1]) for part in waiting) >= BLOCK_TOKENS:
                    yield block()
                    before, waiting = before + sum(len(part[1]) for part in waiting), []
        if waiting:
            yield block()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not keep_order:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


_NO_ID = -(2**63)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document under ``path``.

    ``ids`` are little-endian unsigned 32-bit integers, the end of text included, and
    ``start`` counts the ids of all documents before.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                doc_ids, sizes = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["sizes"], "<u4")
                ids = np.frombuffer(row["ranking"], "<u4")[unpack(row["controls"], row["data"], row["n_tokens"])]
                ends = np.cumsum(sizes, dtype=np.int64)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(np.full(len(sizes), row["shard"], np.int32)), pa.array(row["before"] + ends - sizes),
                     pa.array(sizes.astype(np.int64)), pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "shard", "before", "n_tokens", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shards_before"))
    found = blocks.mapInArrow(documents, "doc_id long, shard int, before long, n_tokens long, ids binary")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("shards_before") + F.col("before")).alias("start"), "n_tokens", "ids")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Position, token count and checksum of every document, as its token file gives it back."""
    path = run_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file or default_tokenizer_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
