"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, again and again up to a number of
repeats. A copy's virtual finish time is the words its source has served up to and including
it, divided by the source's target; ordering all copies by it interleaves the sources in
proportion to their targets at every point. The targets sum to the budget, so the budget runs
out at virtual time 1, and a copy being served at that moment is cut there.

Running totals are taken in two steps, over slices of the shuffled order and then inside each
slice, so that no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestream.llm.storage import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SLICE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``sizes (source, source_size)``, one row per source.

    Sources take the ``weights`` in turn, by code point with null last, and share the total
    size by them. No target exceeds ``max_repeats`` times its source; what is above goes to
    the other sources by weight until none is above. A source fills up first the smaller its
    size is for its weight, so running sums in that order tell where the line lies.
    """
    in_turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (in_turn + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level).withColumn("open", F.col("most") >= F.col("level") * F.col("weight"))
    line = F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy(F.lit(0)))
    return levelled.select("source", "source_size", F.least("most", line * F.col("weight")).alias("target"))


def running_total(frame: DataFrame, group: str, order: str, amount: str, slices: int) -> DataFrame:
    """``frame`` with ``served``: the ``amount`` of a group's rows before this one, by ``order``.

    ``order`` is a uniformly spread 64-bit hash. Its range is cut into ``slices``, whose sums
    are few enough to add up first.
    """
    sliced = frame.withColumn("slice", (F.shiftright(order, 32) + F.lit(2**31)) * F.lit(slices) / F.lit(2**32))
    sliced = sliced.withColumn("slice", F.floor("slice"))
    sums = sliced.groupBy(group, "slice").agg(F.sum(amount).alias("slice_sum"))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("its_group"), F.col("slice").alias("its_slice"), F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("slices_before"))
    inside = Window.partitionBy(group, "slice").orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("its_group")) & (F.col("slice") == F.col("its_slice"))
    return within.join(sums, same).withColumn("served", F.col("slices_before") + F.col("before")).drop("its_group", "its_slice", "slices_before", "before", "slice")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, turns``.

    ``turns`` holds a struct ``(finish_time, taken)`` for each copy that the mix serves; the
    copies of all documents in the order of ``finish_time`` are the mix. ``taken`` is less than
    ``size`` only for the copy that is cut where its source reaches its target. ``size`` counts
    words (runs without ASCII white space; a null text has none), and a document without words
    has no turns. The order within a source follows a hash of ``doc_id``, so reruns agree.
    Null is a source of its own. Rows that repeat an id are documents of their own.
    """
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = saved(sizes, "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    slices = max(1, sizes.count() // SLICE_ROWS)
    queued = running_total(sizes.withColumn("shuffled", F.xxhash64("doc_id")), "source", "shuffled", "size", slices)
    targets = targets.withColumnRenamed("source", "its_source")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("its_source")))

    def turn(copy: Column) -> Column:
        start = copy * F.col("source_size") + F.col("served")
        taken = F.least(F.greatest(F.round("target").cast("long") - start, F.lit(0)), F.col("size"))
        return F.struct(F.try_divide(start + F.col("size"), F.col("target")).alias("finish_time"), taken.alias("taken"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), turn), lambda t: t["taken"] > 0)
    return queued.select("doc_id", "size", "source_size", "target", turns.alias("turns"))


def words_taken(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, turn: total + turn["taken"])


def mixture(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, sorted by virtual finish time.

    A copy that the mix cuts is included whole if at least half of it is taken. ``doc_id`` must
    be unique; rows without one take no part in the mix and come once, at the end.
    """
    named = documents.where("doc_id is not null")
    turns = mix_sources(named, weights, max_repeats).select(F.col("doc_id").alias("served_id"), F.filter("turns", lambda t: t["taken"] * 2 >= F.col("size"))["finish_time"].alias("times"))
    served = named.select(F.struct("*").alias("document")).join(saved(turns.where("size(times) > 0"), "turns"), F.col("document.doc_id") == F.col("served_id"))
    copies = served.select("document", F.explode("times").alias("time"))
    rest = documents.where("doc_id is null").select(F.struct("*").alias("document"), F.lit(float("inf")).alias("time"))
    return copies.union(rest).repartitionByRange("time").sortWithinPartitions("time").select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", words_taken(F.col("turns")).alias("taken"))
