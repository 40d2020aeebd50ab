"""Saved Bloom filters of the keys in each partition of the stored quote table.

An insert asks the filter first: a key that it does not know is new, and only for the others
are stored partitions read. Every partition has a number of blocks of 32,768 bits, the size of
Spark's bitmaps, and a key sets four bits of one block. Bitmaps are built and merged by
aggregates, so each load adds its own and none is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.schema import KEY, PARTITION_COLUMNS

BLOCK_BITS = 32_768
BLOCK_KEYS = 3_000
"""Keys a block is made for: about 1% of unknown keys then look known."""

_SIZES = "trade_date date, symbol_bucket int, blocks bigint"
_BITMAPS = "trade_date date, symbol_bucket int, block bigint, bitmap binary"


def _bits() -> Column:
    """The four bits of a key inside its block, from four parts of one hash."""
    spread = F.xxhash64(*KEY, F.lit(1))
    return F.array(*[F.shiftrightunsigned(spread, 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(4)])


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


class KeyFilter:
    """Handle on the filters in folder ``path``, which starts out empty.

    ``room`` is how many times its first load a partition is expected to grow. A partition that
    grows further still gets right answers, but more and more keys look known. Keys with a null
    are never known, as they equal no stored key.
    """

    def __init__(self, spark: SparkSession, path: str, room: int = 4):
        self.sizes, self.bitmaps, self.room = f"{path}/sizes", f"{path}/bitmaps", room
        for part, schema in ((self.sizes, _SIZES), (self.bitmaps, _BITMAPS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(part)

    def _placed(self, keys: DataFrame) -> DataFrame:
        """``keys`` with ``blocks``, null for partitions without a filter."""
        # A load that failed halfway may have left a second size; all loads agree on the first they find.
        sizes = keys.sparkSession.read.schema(_SIZES).parquet(self.sizes)
        sizes = sizes.groupBy(*PARTITION_COLUMNS).agg(F.max("blocks").alias("blocks"))
        return keys.join(sizes, list(PARTITION_COLUMNS), "left")

    def add(self, keys: DataFrame) -> None:
        """Make ``keys`` (with the store's partition columns) known. Do so before storing them."""
        keys = keys.select(*KEY, *PARTITION_COLUMNS).dropna()
        fresh = self._placed(keys).where("blocks is null").groupBy(*PARTITION_COLUMNS)
        fresh.agg(F.ceil(F.count("*") * self.room / BLOCK_KEYS).alias("blocks")).write.mode("append").parquet(self.sizes)
        block = F.pmod(F.xxhash64(*KEY), F.col("blocks")).alias("block")
        bits = self._placed(keys).select(*PARTITION_COLUMNS, block, F.explode(_bits()).alias("bit"))
        bitmaps = bits.groupBy(*PARTITION_COLUMNS, "block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        bitmaps.write.mode("append").parquet(self.bitmaps)

    def flag(self, quotes: DataFrame) -> DataFrame:
        """``quotes`` (with the store's partition columns) and ``known``: false only for keys never added."""
        bitmaps = quotes.sparkSession.read.schema(_BITMAPS).parquet(self.bitmaps)
        bitmaps = bitmaps.groupBy(*PARTITION_COLUMNS, "block").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        placed = self._placed(quotes).withColumn("block", F.pmod(F.xxhash64(*KEY), F.col("blocks")))
        found = placed.join(bitmaps, [*PARTITION_COLUMNS, "block"], "left")
        known = F.forall(_bits(), lambda bit: _is_set(F.col("bitmap"), bit))
        return found.select(*quotes.columns, F.coalesce(known, F.lit(False)).alias("known"))
