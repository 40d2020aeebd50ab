"""Finding the whole message that a truncated one was cut from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.operators.decoding import decode_messages, with_typed_fields
from quotestream.operators.neighbours import with_nearest
from quotestream.schema import POSITION
from quotestream.session import run_folder


def _past_prefix(value: Column) -> Column:
    """The least bytes above everything that begins with ``value``; null if there are none.

    The last byte goes up by one; bytes of 255 at the end fall away first.
    """
    digits = F.regexp_replace(F.hex(value), "(FF)+$", "")
    last = F.conv(F.right(digits, F.lit(2)), 16, 10).cast("int") + 1
    raised = F.concat(digits.substr(F.lit(1), F.length(digits) - 2), F.lpad(F.hex(last), 2, "0"))
    return F.when(digits != "", F.unhex(raised))


def complete_truncated(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """For each message that is no JSON, how many whole values begin with its bytes, and the value if only one does.

    Whole values are the distinct values of good messages. They are sorted by their bytes,
    together with the first and last place that each truncated message could take. All values
    that begin with it lie between the two, so their number is the difference of two
    ranks, and no pair is ever formed. Range partitions (``partitions`` of them, or as many
    as Spark chooses) share the sorting. Null and empty values are left out.
    """
    spark = messages.sparkSession
    run = run_folder(spark, "truncated")
    flagged = with_typed_fields(decode_messages(messages, keep=(*POSITION, "value")), reason="reason").select(*POSITION, "value", "reason")
    flagged.where("reason is null or (reason = 'not_json' and octet_length(value) > 0)").write.parquet(f"{run}/values")
    values = spark.read.schema(flagged.schema).parquet(f"{run}/values")

    nowhere = [F.lit(None).cast(flagged.schema[c].dataType).alias(c) for c in POSITION]
    whole = values.where("reason is null").select("value").distinct().select(F.col("value").alias("place"), F.lit(1).alias("kind"), *nowhere)
    truncated = values.where("reason is not null")
    # Kind 0 sorts before an equal whole value, which also begins with the truncated bytes.
    starts = truncated.select(F.col("value").alias("place"), F.lit(0).alias("kind"), *POSITION)
    ends = truncated.select(_past_prefix(F.col("value")).alias("place"), F.lit(-1).alias("kind"), *POSITION)
    order = [F.col("place").asc_nulls_last(), F.col("kind")]
    places = whole.unionByName(starts).unionByName(ends).withColumn("last", F.col("place").isNull())
    places = places.repartitionByRange(partitions, *order) if partitions else places.repartitionByRange(*order)
    places.withColumn("slice", F.spark_partition_id()).write.parquet(f"{run}/sorted")
    places = spark.read.parquet(f"{run}/sorted")

    found = with_nearest(places, [], F.col("slice"), ["last", "place", "kind"], F.when(F.col("kind") == 1, F.col("place")), "before")
    start, end = (F.max(F.when(F.col("kind") == kind, F.col("before"))) for kind in (0, -1))
    found = found.where("kind < 1").groupBy(*POSITION).agg(start.alias("_start"), end.alias("_end"))
    found = found.withColumn("n_candidates", F.col("_end.n") - F.col("_start.n"))
    return found.select(*POSITION, "n_candidates", F.when(F.col("n_candidates") == 1, F.col("_end.value")).alias("whole_value"))
