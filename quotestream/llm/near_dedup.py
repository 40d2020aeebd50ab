"""Groups of nearly equal documents: SetSketch registers, banding, joint estimation, exact check.

A document is the set of its word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold; a group is everything reachable over links.

1. Equal sets are collapsed to one representative by a 128-bit fingerprint, so thousands of
   copies cost one row in everything below.
2. Each set gets a SetSketch: registers that hold minima of exponential hashes on an
   exponentially spaced scale, truncated to 16 bits. Registers are mergeable by maximum, and
   agree between similar sets.
3. Bands of registers are bucket keys. Every member of a bucket is paired with the bucket's
   smallest document only, so a large bucket does not turn into all its pairs. Of a document's
   pairs the one with the smallest partner comes first, and the others only if they still lead
   out of its family.
4. The joint likelihood of the two sketches and set sizes drops hopeless pairs. The others are
   confirmed on their full sets.
5. Likely pairs also form families: documents that resemble each other, whether linked or not.
   Members outside the main group of their family are compared with the whole family, in
   blocks whose set intersections are one matrix product. So no link is lost between documents
   that were only paired with a third one. Before that, families that meet in a bucket are
   joined if sketches of their members agree enough; this too is done in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.graph import components
from quotestream.llm.pieces import forget_pieces
from quotestream.llm.storage import kept, read_table, saved, working_tables
from quotestream.llm.words import SPACED, hash_words, mix, shingle_sets, text_chunks

BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
BLOCK_DOCUMENTS, BLOCK_BYTES = 512, 8 << 20
_ESTIMATED_PAIRS = 256
_SCALE, _RATE, _LAST = 1.001, 20.0, 2**16 - 1
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

_SKETCHES = "doc_id long, n_shingles long, fingerprint binary, registers binary"


def set_sketch(members: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes.

    A register is ``1 - log_b(x)``, rounded down and kept within 16 bits, for the smallest of
    the members' exponential hashes ``x``; the sketch of a union is the elementwise maximum.
    """
    lowest = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (members ^ (members >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(short), 1024):
        hashes = short[at : at + 1024, None] * _FACTORS + _SHIFTS
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x2C1B3C6D)
        np.minimum(lowest, hashes.min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(_SCALE)), 0, _LAST).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each row of ``registers``."""
    bands = registers.reshape(-1, BANDS, BAND_REGISTERS)
    keys = np.tile(_BAND_SEEDS, (len(bands), 1))
    for i in range(BAND_REGISTERS):
        keys = mix(keys + bands[:, :, i].astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches (rows of ``a`` and ``b``), given the set sizes.

    Pairs are taken in blocks: the likelihoods of a pair need many times the memory of its sketches.
    """
    blocks = [slice(first, first + _ESTIMATED_PAIRS) for first in range(0, len(a), _ESTIMATED_PAIRS)]
    return np.concatenate([np.zeros(0), *(_most_likely(a[block], b[block], size_a[block], size_b[block]) for block in blocks)])


def _most_likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    greater, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u, v = (size_a / (size_a + size_b))[:, None], (size_b / (size_a + size_b))[:, None]
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def ahead(share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1)
        return np.clip(-np.log1p(-share * (_SCALE - 1) / _SCALE) / np.log(_SCALE), 1e-12, 1)

    first, second = ahead(u - v * similarity), ahead(v - u * similarity)
    same = np.clip(1 - first - second, 1e-12, 1)
    likelihood = greater * np.log(first) + less * np.log(second) + (REGISTERS - greater - less) * np.log(same)
    return similarity[np.arange(len(a)), likelihood.argmax(axis=1)]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, _, data, offsets in text_chunks(batch.column("text")):
        for i, members in enumerate(shingle_sets(hash_words(data, offsets, SPACED), size)):
            yield first + i, members


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, fingerprint and registers of every document; empty sets have no registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in batches:
            sizes, prints, registers = [], [], []
            for _, members in _sets(batch, shingle_words):
                sizes.append(len(members))
                prints.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                registers.append(set_sketch(members).tobytes() if len(members) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "fingerprint", "registers"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, _SKETCHES)


def _bucket_entries(sketches: DataFrame) -> DataFrame:
    """``doc_id, bucket``: every document in the bucket of each of its bands."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16))
                ids = np.repeat(batch.column("doc_id").to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["doc_id", "bucket"])

    return sketches.select("doc_id", "registers").mapInArrow(entries, "doc_id long, bucket long")


def _least_similarity(percent: int) -> float:
    """Five standard errors of a sketch's estimate below the threshold."""
    return percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs (a, b)`` whose estimated similarity is within five standard errors of the threshold."""
    least = _least_similarity(percent)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            sizes = [batch.column(c).to_numpy() for c in ("na", "nb")]
            yield batch.select(["a", "b"]).filter(pa.array(estimated_similarity(a, b, *sizes) >= least))

    def side(x: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))

    # Saved ids have a known size, so few of them reach every task by broadcast and the other sketches stay where they are.
    ids = saved(pairs.select("a").union(pairs.select("b")).distinct(), "paired")
    sketches = sketches.join(ids, F.col("doc_id") == F.col("a"), "left_semi")
    fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    return pairs.join(side("a"), "a").join(side("b"), "b").where(fits).select("a", "b", "ra", "rb", "na", "nb").mapInArrow(keep, "a long, b long")


def _shingle_sets(documents: DataFrame, pairs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, members`` (the sorted shingle hashes) of all documents in ``pairs``."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for _, found in _sets(batch, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "members"])

    ids = pairs.select("a").union(pairs.select("b")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(ids, F.col("doc_id") == F.col("a"), "left_semi")
    return saved(texts.mapInArrow(members, "doc_id long, members binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose full shingle sets reach the threshold."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("sa"), batch.column("sb"), strict=True):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for x in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(x), F.col("members").alias(f"s{x}")), x)
    return saved(pairs.select("a", "b", "sa", "sb").mapInArrow(check, "a long, b long"), "links")


def linked_in_block(some: list[np.ndarray], others: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of sorted sets, one of ``some`` and one of ``others``, that reach the threshold."""
    sizes = [np.array([len(own) for own in side]) for side in (some, others)]
    shared = np.intersect1d(np.concatenate(some), np.concatenate(others))
    total = np.zeros((len(some), len(others)), np.float32)
    for first in range(0, len(shared), 4096):
        part, sides = shared[first : first + 4096], []
        for side in (some, others):
            matrix = np.zeros((len(side), len(part)), np.float32)
            for i, own in enumerate(side):
                own = own[np.searchsorted(own, part[0]) : np.searchsorted(own, part[-1], "right")]
                at = np.searchsorted(part, own)
                matrix[i, at[part[at] == own]] = 1
            sides.append(matrix)
        total += sides[0] @ sides[1].T
    return np.nonzero(100 * total >= percent * (sizes[0][:, None] + sizes[1] - total))


def _tiles(members: DataFrame, contents: DataFrame) -> DataFrame:
    """``documents``: blocks that together hold every pair of a family's members outside its main component with all its members.

    ``members`` are ``doc_id, family, component``, and ``contents`` adds ``content`` to each ``doc_id``.
    """
    # A document's share of a block: long ones take more of it.
    share = F.greatest(F.octet_length("content") / F.lit(float(BLOCK_BYTES)), F.lit(1 / BLOCK_DOCUMENTS))
    members = members.join(contents.select("doc_id", share.alias("share")), "doc_id")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("count"), F.sum("share").alias("share"))
    greatest = F.struct("count", "component")
    main = sizes.groupBy("family").agg(
        F.max_by("component", greatest).alias("main"), F.sum("share").alias("size"), F.max_by("share", greatest).alias("inside"), F.count("*").alias("components"))
    main = main.where("components > 1").select("family", "main", "size", (F.col("size") - F.col("inside")).alias("outside"))
    members = saved(members.drop("share").join(main, "family"), "families")

    def block(share: str) -> Column:
        return F.greatest(F.ceil(F.round(share, 6)), F.lit(1)).cast("int")

    def its_block(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), block(count)).cast("int")

    def every_block(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), block(count) - 1))

    rows = members.where("component <> main").select("family", its_block("outside").alias("row"), every_block("size").alias("column"), "doc_id", "component", F.lit(True).alias("is_row"))
    columns = members.select("family", every_block("outside").alias("row"), its_block("size").alias("column"), "doc_id", "component", F.lit(False).alias("is_row"))
    return rows.union(columns).join(contents, "doc_id").groupBy("family", "row", "column").agg(
        F.collect_list(F.struct("is_row", "doc_id", "component", "content")).alias("documents")).select("documents")


def _tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[tuple[np.ndarray, np.ndarray, list[bytes]], ...]]:
    """Ids, components and contents of the rows and of the columns of each tile."""
    for tile in batch.column("documents"):
        is_row, ids, component = (tile.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        contents = tile.values.field(3).to_pylist()
        sides = [np.flatnonzero(is_row), np.flatnonzero(~is_row)]
        if all(map(len, sides)):
            yield tuple((ids[side], component[side], [contents[i] for i in side]) for side in sides)


def _links_in_families(groups: DataFrame, families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from members outside the main group of their family to other groups of the family, one for each group and block."""
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(
        groups.select(F.col("node").alias("doc_id"), F.col("component").alias("found")), "doc_id", "left").select(
        "doc_id", "family", F.coalesce("found", "doc_id").alias("component"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (ids, own, some), (_, other, others) in _tile_sides(batch):
                i, j = linked_in_block(*([np.frombuffer(found, np.uint64) for found in side] for side in (some, others)), percent)
                links = np.unique(np.stack([ids[i], other[j]])[:, own[i] != other[j]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    tiles = _tiles(members, sets.withColumnRenamed("members", "content"))
    return saved(tiles.mapInArrow(compare, "a long, b long"), "links")


def _between(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """``pairs`` whose documents are not yet in one family; inside a family other pairs add nothing."""
    for x in ("a", "b"):
        pairs = pairs.join(families.select(F.col("node").alias(x), F.col("component").alias(f"f{x}")), x, "left")
    return pairs.where(F.coalesce("fa", "a") != F.coalesce("fb", "b")).select("a", "b")


def _likely_in_buckets(crowded: DataFrame, families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Likely pairs that share a bucket but no family, as neither resembles the bucket's smallest document enough.

    Of a document's likely partners in one family and block the one with most equal registers stands for all.
    """
    least = _least_similarity(percent) * REGISTERS
    members = crowded.where("n > 2").join(families, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("bucket").alias("family"), F.coalesce("component", "doc_id").alias("component"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for (ids, own, some), (other_ids, other, others) in _tile_sides(batch):
                registers = np.frombuffer(b"".join(others), np.uint16).reshape(-1, REGISTERS)
                for a, family, row in zip(ids, own, some, strict=True):
                    equal = (registers == np.frombuffer(row, np.uint16)).sum(axis=1)
                    near = np.flatnonzero((equal >= least) & (other != family))
                    near = near[np.argsort(-equal[near], kind="stable")]
                    best = near[np.unique(other[near], return_index=True)[1]]
                    pairs += [(min(a, b), max(a, b)) for b in other_ids[best]]
            a, b = zip(*pairs, strict=True) if pairs else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    tiles = _tiles(members, sketches.select("doc_id", F.col("registers").alias("content")))
    return tiles.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` rows as ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of ``shingle_words``-word shingles share at least ``percent`` per
    cent of their union are linked; ``component_id`` is the smallest reachable ``doc_id`` and
    ``kept`` tells that it is the document's own. Words are runs without ASCII white space,
    A-Z in lower case; a text of fewer words is one shingle. A null or blank text has no
    shingles and no links. A row without ``doc_id`` is never linked, has no ``component_id``
    and is kept. Rows that repeat a ``doc_id`` must repeat its text; each is returned.
    """
    sketches = saved(sketch_documents(documents, shingle_words).withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    least = F.min(F.struct("doc_id", "row"))
    classes = saved(filled.groupBy("fingerprint").agg(least.alias("least")).select("fingerprint", "least.doc_id", "least.row"), "classes")
    chosen = filled.join(classes.select("row"), "row", "left_semi")
    chosen = saved(chosen.drop("fingerprint", "row"), "representatives")
    classes = classes.select("fingerprint", F.col("doc_id").alias("first"))
    entries = _bucket_entries(chosen)

    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    shared = saved(shared, "shared-buckets")
    crowded = saved(entries.join(shared, "bucket"), "buckets")
    pairs = crowded.where("doc_id > lowest").select(F.col("lowest").alias("a"), F.col("doc_id").alias("b")).distinct()
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    likely = saved(_likely(first, chosen, percent), "candidates")
    families = components(likely)
    likely = likely.union(saved(_likely(_between(pairs, families), chosen, percent), "candidates"))
    families = components(likely)
    likely = likely.union(saved(_likely_in_buckets(crowded, families, chosen, percent), "candidates"))
    sets = _shingle_sets(documents, likely, shingle_words)
    links = _confirmed(likely, sets, percent)
    families = components(likely)
    inside = _links_in_families(components(links), families, sets, percent)
    groups = components(links.union(inside))

    representative = sketches.join(classes, "fingerprint", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).alias("first"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return representative.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Of rows that repeat an id one stays. Rows without an id, and blank texts, all stay.
    """
    with working_tables(documents.sparkSession):
        groups = kept(near_duplicates(documents, shingle_words, percent).where("doc_id is not null"), "groups")
    left = documents.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
    repeated = saved(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
