"""Exact nearest neighbours by inner product: a block matrix join with int8 tiles.

Query and candidate vectors are packed into blocks, and a join brings every query block
together with every candidate block. A tile's products are computed on int8 values first. The
quantisation error of each product is bounded by the lengths of the rounding residues, so only
pairs that can still be among the nearest are computed again in double precision. Each task
merges the results of its tiles in sorted runs, and a ranking joins the tasks' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestream.llm.storage import read_table, saved

QUERY_BLOCK, CANDIDATE_BLOCK, GROUP_BLOCKS = 1024, 2048, 4
_PAIRS_AT_ONCE = 1 << 16


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors (vec_id, embedding)`` packed into rows ``block, dim, ids, data`` of at most ``rows`` vectors each.

    Vectors without an id, and null, zero or not wholly finite ones, are left out.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, data = zip(*waiting.pop(dim), strict=True)
            columns = [[dim], [np.array(ids, np.int64).tobytes()], [np.concatenate(data).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["dim", "ids", "data"])

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                values = vector.values.to_numpy(zero_copy_only=False)
                waiting.setdefault(len(values), []).append((vec_id, values))
                if len(waiting[len(values)]) == rows:
                    yield block(len(values))
        for dim in list(waiting):
            yield block(dim)

    packed = usable.mapInArrow(pack, "dim int, ids binary, data binary")
    return saved(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """int8 values, their scale, and the lengths of the vectors and of the rounding residues."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    residue = np.linalg.norm(vectors - whole * scale[:, None], axis=1)
    return whole, scale, np.linalg.norm(vectors, axis=1), residue


def possible_pairs(queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that can be among a query's ``k`` largest inner products."""
    q, q_scale, q_length, q_residue = _quantised(queries)
    c, c_scale, c_length, c_residue = _quantised(candidates)
    exact = np.float32 if queries.shape[1] <= 1024 else np.float64  # whole numbers up to 2**24, or 2**53
    product = (q.astype(exact) @ c.astype(exact).T).astype(np.float64) * q_scale[:, None] * c_scale
    error = (q_residue[:, None] * c_length + (q_length + q_residue)[:, None] * c_residue) * (1 + 1e-9) + 1e-12 * q_length[:, None] * c_length
    if len(candidates) > k:
        least = np.partition(product - error, -k, axis=1)[:, -k, None]
        return np.nonzero(product + error >= least)
    return np.nonzero(np.ones(product.shape, bool))


def _tile(row: dict, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query of a tile its ``k`` nearest candidates as sorted ``(-score, vec_id)``."""
    ids, others = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    queries, candidates = (np.frombuffer(row[c], np.float64).reshape(-1, row["dim"]) for c in ("query_data", "data"))
    r, c = possible_pairs(queries, candidates, k + int(np.isin(ids, others).any()))
    r, c = r[ids[r] != others[c]], c[ids[r] != others[c]]
    scores = [(queries[r[i : i + _PAIRS_AT_ONCE]] * candidates[c[i : i + _PAIRS_AT_ONCE]]).sum(axis=1) for i in range(0, len(r), _PAIRS_AT_ONCE)]
    score = -np.concatenate([np.zeros(0), *scores])
    order = np.lexsort((others[c], score, r))
    bounds = np.searchsorted(r[order], np.arange(len(ids) + 1))
    for query, a, b in zip(ids.tolist(), bounds[:-1], bounds[1:], strict=True):
        best = order[a : min(b, a + k)]
        yield query, list(zip(score[best].tolist(), others[c[best]].tolist(), strict=True))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of largest inner product for every query.

    Both tables hold ``vec_id`` and ``embedding``. A candidate with the query's own id is
    skipped; ties go to the smaller id. Vectors that are null, zero, without an id or not
    wholly finite take no part, and vectors of different lengths don't meet.
    """
    query_blocks, blocks = pack_blocks(queries, QUERY_BLOCK), pack_blocks(candidates, CANDIDATE_BLOCK)
    rows, columns = (-(-frame.count() // GROUP_BLOCKS) or 1 for frame in (query_blocks, blocks))

    def group(count: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    lines = query_blocks.select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), "dim",
        group(rows).alias("row"), each(columns).alias("column"))
    others = blocks.select("ids", "data", "dim", each(rows).alias("row"), group(columns).alias("column"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, {}

        def results() -> pa.RecordBatch:
            rows = [(query, vec_id, -score) for query, found in best.items() for score, vec_id in found]
            values = zip(*rows, strict=True) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["query_block"] != current:
                    yield results()
                    current, best = row["query_block"], {}
                for query, found in _tile(row, k):
                    best[query] = list(islice(heapq.merge(best.get(query, []), found), k))
        yield results()

    tiles = lines.join(others, ["row", "column", "dim"]).mapInArrow(multiply, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return tiles.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
