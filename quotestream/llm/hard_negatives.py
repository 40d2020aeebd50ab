"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products, so a range of scores is a ring of distances: one more component
lifts all rows to one length, and then a higher score is a smaller distance. Rows lie in the
leaves of a tree. A node parts its rows among split points, each row going to the nearest,
and keeps the least and greatest distance from each split point to the rows of every branch.
A search drops a branch whose distances from any split point can't meet the wanted ring, and
computes the remaining leaves exactly.

The split points come from a sample of bounded size. All rows are indexed, and results don't
depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestream.llm.storage import read_table, saved

SAMPLE = 4096
"""Rows from which split points are taken, and first bounds for every search."""

BRANCHES, BLOCK, SLICE_BLOCKS, PACKET = 8, 2048, 64, 512
"""Branches of a node, rows of a block, blocks of a leaf that one task searches, and anchors sent at once."""

POSITIVES, NEGATIVES = 5, 3
_SLACK = 1e-6
_RAW = "vec_id long, label long, data binary"


class Rows(NamedTuple):
    """Labelled vectors of whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Index(NamedTuple):
    """``blocks`` holds all rows by leaf; the rest is of bounded size and goes to every task."""

    blocks: DataFrame
    slices: dict[int, int]
    tree: Tree
    ranges: dict[int, np.ndarray]
    sample: Rows


class Tree:
    """Split points of all nodes. Node ``i`` has the points ``points[i]`` and the branches ``branches[i]``, where -1-j is leaf j."""

    def __init__(self, sample: np.ndarray, length: float, leaf_rows: int) -> None:
        self.length, self.leaves = length, 0
        self.points: list[np.ndarray] = []
        self.branches: list[list[int]] = []
        self._grow(self.lift(sample), max(leaf_rows, 2 * BRANCHES))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with one more component, which makes them all equally long."""
        rest = np.maximum(self.length - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        if len(rows) > leaf_rows:
            chosen, gap = [0], distances(rows, rows[:1])[:, 0]
            while len(chosen) < BRANCHES and gap.max() > 0:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                node, points = len(self.points), rows[chosen]
                self.points.append(points)
                self.branches.append([])
                nearest = distances(rows, points).argmin(axis=1)
                self.branches[node] = [self._grow(rows[nearest == i], leaf_rows) for i in range(len(points))]
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The leaf of every row; and for each node passed ``(2, branches, points)``: least and greatest distance."""
        rows, leaf, passed = self.lift(vectors), np.zeros(len(vectors), np.int32), {}
        open_nodes = [(0 if self.points else -1, np.arange(len(rows)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if node < 0:
                leaf[members] = -1 - node
                continue
            if not len(members):
                continue
            gaps = distances(rows[members], self.points[node])
            nearest, count = gaps.argmin(axis=1), len(self.points[node])
            passed[node] = np.stack([np.full((count, count), np.inf), np.full((count, count), -np.inf)])
            for i in range(count):
                inside = nearest == i
                if inside.any():
                    passed[node][:, i] = gaps[inside].min(axis=0), gaps[inside].max(axis=0)
                open_nodes.append((self.branches[node][i], members[inside]))
        return leaf, passed

    def reach(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: dict[int, np.ndarray]) -> np.ndarray:
        """``(queries, leaves)``: whether the leaf can hold a row that scores from ``low`` to ``high`` with the query.

        ``low`` and ``high`` have a column for each range that the query asks for.
        """
        flat = np.column_stack([queries, np.zeros(len(queries))])
        size = (queries.astype(np.float64) ** 2).sum(axis=1)[:, None] + self.length
        slack = _SLACK * (size + 1)
        near, far = (np.sqrt(np.maximum(size - 2 * score + way * slack, 0)) for score, way in ((high, -1), (low, 1)))
        near[low > high] = np.inf
        found = np.zeros((len(queries), self.leaves), bool)
        open_nodes = [(0 if self.points else -1, np.arange(len(queries)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if node < 0:
                found[members, -1 - node] = True
                continue
            if not len(members) or node not in ranges:
                continue
            gaps = distances(flat[members], self.points[node])[:, None]
            least, most = ranges[node]
            for i, branch in enumerate(self.branches[node]):
                # By the triangle inequality a row of the branch is at least `closest` and at most `widest` away.
                closest = np.maximum(least[i] - gaps, gaps - most[i]).max(axis=2)
                widest = (gaps + most[i]).min(axis=2)
                touched = (closest <= far[members] * (1 + _SLACK)) & (widest * (1 + _SLACK) >= near[members])
                open_nodes.append((branch, members[touched.any(axis=1)]))
        return found


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _narrowest(vectors: np.ndarray) -> np.dtype:
    """The smallest type that holds whole numbers exactly."""
    top = np.abs(vectors).max(initial=0)
    return np.dtype("<i2" if top < 2**15 else "<i4" if top < 2**31 else "<f8")


def _pack(vectors: np.ndarray) -> bytes:
    kind = _narrowest(vectors)
    return kind.str.encode() + vectors.astype(kind).tobytes()


def _unpack(data: bytes, rows: int) -> np.ndarray:
    values = np.frombuffer(data[3:], data[:3].decode())
    return values.reshape(rows, len(values) // rows).astype(np.float64)


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(embedding.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that take part: nothing null, all components finite."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).where(
        f"vec_id is not null and label is not null and embedding is not null and {finite}")


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """The vectors of an Arrow column; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dim).all():
        return values.reshape(len(sizes), dim)
    matrix = np.zeros((len(sizes), dim))
    matrix[np.arange(dim) < sizes[:, None]] = values
    return matrix


def build_index(vectors: DataFrame) -> Index:
    """Index all of ``vectors (vec_id, label, embedding)``, whose components are whole numbers."""
    spark = vectors.sparkSession
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows, dim, length = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(square)).first()
    dim, length = dim or 0, length or 0.0
    taken = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = Rows(
        np.array([row.vec_id for row in taken], np.int64), np.array([row.label for row in taken], np.int64),
        np.array([[*row.embedding, *[0.0] * (dim - len(row.embedding))] for row in taken]).reshape(len(taken), dim))
    shared = spark.sparkContext.broadcast(Tree(sample.vectors, length, len(taken) * BLOCK // max(rows, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("embedding"), dim)
            leaf, _ = shared.value.place(matrix)
            data = pa.array([_pack(row) for row in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("vec_id"), batch.column("label"), data], ["leaf", "vec_id", "label", "data"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["leaf", "ids", "labels", "data", "ranges"]
        waiting: list[tuple] = []

        def block() -> pa.RecordBatch:
            leaf, ids, labels, data = zip(*waiting, strict=True)
            matrix = np.concatenate([_unpack(row, 1) for row in data])
            ranges = [
                {"node": node, "branch": i, "point": j, "least": float(found[0, i, j]), "most": float(found[1, i, j])}
                for node, found in shared.value.place(matrix)[1].items() for i, j in zip(*np.nonzero(found[0] < np.inf), strict=True)]
            columns = [[leaf[0]], [np.array(ids, np.int64).tobytes()], [np.array(labels, np.int64).tobytes()], [_pack(matrix)], [ranges]]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        numbers = pa.struct([("node", pa.int32()), ("branch", pa.int32()), ("point", pa.int32()), ("least", pa.float64()), ("most", pa.float64())])
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(numbers)]
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("leaf", "vec_id", "label", "data")), strict=True):
                if waiting and (len(waiting) == BLOCK or row[0] != waiting[0][0]):
                    yield block()
                waiting.append(row)
        if waiting:
            yield block()

    placed = vectors.mapInArrow(place, f"leaf int, {_RAW}")
    # Ranges of leaf and hashed id split a leaf with very many rows over several tasks.
    sorted_rows = placed.withColumn("deal", F.xxhash64("vec_id")).repartitionByRange("leaf", "deal").sortWithinPartitions("leaf").drop("deal")
    ranges_type = "array<struct<node int, branch int, point int, least double, most double>>"
    packed = sorted_rows.mapInArrow(gather, f"leaf int, ids binary, labels binary, data binary, ranges {ranges_type}")
    blocks = saved(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "negative-index")

    ranges: dict[int, np.ndarray] = {}
    bounds = blocks.select(F.explode("ranges").alias("r")).groupBy("r.node", "r.branch", "r.point").agg(F.min("r.least"), F.max("r.most"))
    for node, branch, point, least, most in bounds.collect():
        count = len(shared.value.points[node])
        # A branch without rows keeps an empty range, which nothing meets.
        found = ranges.setdefault(node, np.stack([np.full((count, count), np.inf), np.full((count, count), -np.inf)]))
        found[:, branch, point] = least, most
    slices = {leaf: -(-count // SLICE_BLOCKS) for leaf, count in blocks.groupBy("leaf").count().collect()}
    return Index(blocks.drop("ranges"), slices, shared.value, ranges, sample)


def _first(order: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``(request, score, vec_id)`` the ``k`` highest scores of every request, ties by smaller id."""
    request, score, vec_id = order
    at = np.lexsort((vec_id, -score, request))
    request = request[at]
    place = np.arange(len(at)) - np.searchsorted(request, request)
    at = at[place < k]
    return order[0][at], score[at], vec_id[at]


def _matches(anchors: Rows, low: np.ndarray, high: np.ndarray, rows: Rows, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(request, score, vec_id)`` of all rows in range; request ``i * ranges + j`` is range ``j`` of anchor ``i``."""
    scores = anchors.vectors @ rows.vectors.T
    fitting = (anchors.labels[:, None] == rows.labels) == same_label
    fitting &= anchors.ids[:, None] != rows.ids
    found = []
    for j in range(low.shape[1]):
        i, c = np.nonzero(fitting & (scores >= low[:, j, None]) & (scores <= high[:, j, None]))
        found.append((i * low.shape[1] + j, scores[i, c], rows.ids[c]))
    request, score, vec_id = map(np.concatenate, zip(*found, strict=True))
    return request, score, vec_id


def _raise_low(low: np.ndarray, best: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> None:
    """Where a request has ``k`` rows already, only scores from the lowest of them on matter."""
    request, score, _ = best
    full = np.flatnonzero(np.bincount(request, minlength=low.size) == k)
    low.reshape(-1)[full] = np.maximum(low.reshape(-1)[full], score[np.searchsorted(request, full, "right") - 1])


def search(anchors: DataFrame, index: Index, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, request, rank, vec_id, score``: the ``k`` highest-scoring rows for every range of every anchor.

    ``anchors (vec_id, label, embedding, low, high)`` has arrays of equally many ranges; both
    ends of a range count. Rows must have the anchor's label, or with ``same_label`` unset
    another one, and never its id.
    """
    shared = anchors.sparkSession.sparkContext.broadcast(index._replace(blocks=None))
    dim = index.sample.vectors.shape[1]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, PACKET):
                batch = whole.slice(start, PACKET)
                ids, labels = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
                packet = Rows(ids, labels, _matrix(batch.column("embedding"), dim))
                low, high = (np.array(batch.column(name).to_pylist(), np.float64) for name in ("low", "high"))
                _raise_low(low, _first(_matches(packet, low, high, known.sample, same_label), k), k)
                reached = known.tree.reach(packet.vectors, low, high, known.ranges)
                rows = []
                for leaf in np.flatnonzero(reached.any(axis=0)).tolist():
                    chosen = reached[:, leaf]
                    content = [ids[chosen].tobytes(), labels[chosen].tobytes(), _pack(packet.vectors[chosen]), low[chosen].tobytes(), high[chosen].tobytes()]
                    rows += [(leaf, part, *content) for part in range(known.slices.get(leaf, 0))]
                columns = [*zip(*rows, strict=True)] or [()] * 7
                kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 5
                names = ["leaf", "slice", "anchor_ids", "anchor_labels", "anchor_data", "low", "high"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packet, low, high, best = None, None, None, None, None

        def results() -> pa.RecordBatch:
            request, score, vec_id = best or (np.zeros(0, np.int64),) * 3
            ranges = low.shape[1] if best else 1
            columns = [packet.ids[request // ranges] if best else request, request % ranges, vec_id, score]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, kinds, strict=True)], ["anchor_id", "request", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                key = row["leaf"], row["anchor_ids"]
                if key != current:
                    yield results()
                    ids, labels = (np.frombuffer(row[name], np.int64) for name in ("anchor_ids", "anchor_labels"))
                    packet = Rows(ids, labels, _unpack(row["anchor_data"], len(ids)))
                    low, high = (np.frombuffer(row[name], np.float64).reshape(len(ids), -1).copy() for name in ("low", "high"))
                    current, best = key, (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
                ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
                found = _matches(packet, low, high, Rows(ids, labels, _unpack(row["data"], len(ids))), same_label)
                best = _first(tuple(map(np.concatenate, zip(best, found, strict=True))), k)
                _raise_low(low, best, k)
        yield results()

    routes = anchors.mapInArrow(route, "leaf int, slice int, anchor_ids binary, anchor_labels binary, anchor_data binary, low binary, high binary")
    parts = F.create_map(*[F.lit(x) for pair in index.slices.items() for x in pair]) if index.slices else F.create_map(F.lit(0), F.lit(1))
    blocks = index.blocks.withColumn("slice", F.pmod(F.xxhash64("block"), parts[F.col("leaf")]).cast("int")).drop("block")
    # A merge join hands out all blocks for one packet in a row, so its best rows are merged before they leave the task.
    found = routes.join(blocks.hint("merge"), ["leaf", "slice"]).mapInArrow(compare, "anchor_id long, request int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``vec_id, label, embedding`` with components of whole numbers. An anchor's
    positives are its highest-scoring other rows of the same label. Each gets the
    highest-scoring rows of other labels whose score is from ``low`` to ``high`` percent of
    its own. Ties go to the smaller id. Rows that lack any value or hold one that isn't
    finite take no part, and a shorter vector counts as filled up with zeros. Ids are taken
    to be unique: rows that repeat an id can each be found, but never for that id itself.
    Scores are exact below 2**53. Empty tables give no rows.
    """
    index = build_index(usable(vectors))
    anchors = usable(anchors)
    unbounded = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    pairs = saved(search(unbounded, index, True, positives), "positives")
    slots = F.expr(f"transform(sequence(1, {positives}), i -> get(filter(found, f -> f.rank = i), 0).score)")
    scores = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("rank", "score")).alias("found")).select("anchor_id", slots.alias("scores"))
    # Exact whole bounds: low% rounded up and high% rounded down; a missing positive has an empty range.
    least = F.transform("scores", lambda s: F.coalesce(F.ceil(s * low / 100.0).cast("double"), F.lit(1.0)))
    most = F.transform("scores", lambda s: F.coalesce(F.floor(s * high / 100.0).cast("double"), F.lit(0.0)))
    ranged = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "embedding", least.alias("low"), most.alias("high"))
    found = search(ranged, index, False, negatives).select("anchor_id", (F.col("request") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    positive = pairs.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positive.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector.

    Every seventh vector first gets the next label, so that some labels are wrong.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"), whole_numbers(F.col("embedding")).alias("embedding"))
    return mine(vectors.where("vec_id % 50 = 0"), vectors)
