"""The stored quote table and its write policies.

The table is a Parquet catalog table with the eight quote columns plus two partition
columns: ``trade_date``, the UTC day of the trade time, and ``symbol_bucket``, a hash
bucket of the symbol. Both follow from the key, so every copy of a key lands in the
same partition: a write only ever touches the (day, bucket) partitions its batch
carries, and readers that filter on trade time or symbol prune the rest. Within a
partition, files are clustered by symbol and newest trade time first, so Parquet
row-group statistics let a symbol filter skip most of a partition.

Two write policies keep one row per (symbol, trade time):

* :meth:`QuoteStore.insert_new` stores a key only when it is new. It appends files and
  never rewrites existing ones, so stored rows stay byte-identical and replays change
  nothing.
* :meth:`QuoteStore.upsert` replaces a key's row: by its last arrival (``tie='last'``),
  or column by column with the byte-order rule (``tie='column_max'``). The new content
  of the (day, bucket) partitions with a new or changed row is staged first, then those
  partitions are overwritten; all others are untouched. (On a table format with ``MERGE
  INTO`` the same winners would be merged row by row instead.)
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions import symbol_bucket, utc_date
from quotestream.operators.arrival import column_max, first_arrival, last_arrival
from quotestream.operators.reports import newest_first_history
from quotestream.schema import (
    KEY,
    PARTITION_COLUMNS,
    POSITION,
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    BUCKETS_PROPERTY,
    SYMBOL_BUCKET,
    TRADE_DATE,
)
from quotestream.session import remove_own_folder, run_folder
from quotestream.sinks.key_filter import KeyFilter

# SQL words a namespace or table may not be named, whatever their case.
RESERVED_WORDS = frozenset(
    """
    ALL AND ANY AS AUTHORIZATION BOTH CASE CAST CHECK COLLATE COLUMN CONSTRAINT CREATE CROSS
    CURRENT_DATE CURRENT_TIME CURRENT_TIMESTAMP CURRENT_USER DISTINCT ELSE END ESCAPE EXCEPT
    FALSE FETCH FILTER FOR FOREIGN FROM FULL GRANT GROUP HAVING IN INNER INTERSECT INTO IS JOIN
    LATERAL LEADING LEFT NATURAL NOT NULL OFFSET ON ONLY OR ORDER OUTER OVERLAPS PRIMARY
    REFERENCES RIGHT SELECT SESSION_USER SOME TABLE THEN TIME TO TRAILING UNION UNIQUE USER
    USING WHEN WHERE WITH KEYSPACE
    """.split()
)
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str, what: str) -> str:
    """``name`` if it can name a namespace or table, else a ValueError naming it."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"invalid {what} name {name!r}: use letters, digits and underscores, not starting with a digit")
    if name.upper() in RESERVED_WORDS:
        raise ValueError(f"invalid {what} name {name!r}: it is a reserved word")
    return name


def required_columns() -> list[tuple[str, str]]:
    """The eight stored columns with their SQL types."""
    return [(f.name, f.dataType.simpleString().upper()) for f in QUOTE_SCHEMA.fields]


def _qualified(namespace: str, table: str) -> str:
    return f"`{check_identifier(namespace, 'namespace')}`.`{check_identifier(table, 'table')}`"


def ensure_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    namespace_location: str | None = None,
    symbol_buckets: int = 1,
) -> DataFrame:
    """Create the namespace and the quote table if missing; an existing table keeps its rows.

    Returns one row per required column of the resulting table (``column_name``,
    ``data_type``). Invalid or reserved names fail with an error naming them.

    ``symbol_buckets`` splits each trade day into that many partitions by symbol hash;
    it is fixed when the table is created. One bucket suits small tables; for large
    ones choose it so that a (day, bucket) partition holds a few GB, since an upsert
    rewrites whole partitions and every partition costs a directory to list.
    """
    if not isinstance(symbol_buckets, int) or symbol_buckets < 1:
        raise ValueError(f"symbol_buckets must be a positive integer, not {symbol_buckets!r}")
    name = _qualified(namespace, table)
    location = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{location}")
    columns = ", ".join(f"`{c}` {t}" for c, t in required_columns())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `{TRADE_DATE}` DATE, `{SYMBOL_BUCKET}` INT) "
        f"USING parquet PARTITIONED BY (`{TRADE_DATE}`, `{SYMBOL_BUCKET}`) "
        f"TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{symbol_buckets}')"
    )
    present = {f.name: f.dataType.simpleString().upper() for f in spark.table(name).schema.fields}
    rows = [(c, present[c]) for c, _ in required_columns() if c in present]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def missing_columns(spark: SparkSession, name: str) -> list[str]:
    """Required columns that table ``name`` lacks, by exact name; extra columns are allowed."""
    present = set(spark.table(name).columns)
    return [c for c, _ in required_columns() if c not in present]


def reconcile_table(spark: SparkSession, namespace: str, table: str, on_mismatch: str = "raise") -> list[str]:
    """Check the quote table for missing required columns.

    ``on_mismatch='raise'`` (the default) fails with an error naming them and leaves the
    table as it is; ``'recreate'`` drops the table and creates it empty with the
    required columns; ``'report'`` only returns the list.
    """
    if on_mismatch not in ("raise", "recreate", "report"):
        raise ValueError(f"on_mismatch must be 'raise', 'recreate' or 'report', not {on_mismatch!r}")
    name = _qualified(namespace, table)
    missing = missing_columns(spark, name)
    if missing and on_mismatch == "raise":
        raise ValueError(f"table {namespace}.{table} lacks required column(s): {', '.join(missing)}")
    if missing and on_mismatch == "recreate":
        spark.sql(f"DROP TABLE {name}")
        ensure_table(spark, namespace, table)
    return missing


def with_partition_columns(quotes: DataFrame, buckets: int = 1) -> DataFrame:
    """Add the store's partition columns, both derived from the key."""
    return quotes.withColumn(TRADE_DATE, utc_date(F.col("last_trade_date_time"))).withColumn(
        SYMBOL_BUCKET, symbol_bucket(F.col("symbol"), buckets)
    )


def _clustered(frame: DataFrame) -> DataFrame:
    # Range partitioning on (day, bucket, symbol, newest first) gives each task a
    # contiguous slice of the table's order: few files per partition, and a heavy symbol
    # still spreads over tasks.
    order = [F.col(TRADE_DATE), F.col(SYMBOL_BUCKET), F.col("symbol"), F.col("last_trade_date_time").desc()]
    return frame.repartitionByRange(*order).sortWithinPartitions(*order)


def _not_in(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """``quotes`` that ``stored`` lacks or holds with other values."""
    old = stored.select(*[F.col(c).alias("_old_" + c) for c in QUOTE_COLUMNS])
    same = [F.col(c) == F.col("_old_" + c) for c in KEY]
    same += [F.col(c).eqNullSafe(F.col("_old_" + c)) for c in QUOTE_COLUMNS if c not in KEY]
    return quotes.select(*QUOTE_COLUMNS).join(old, same, "left_anti")


class QuoteStore:
    """Handle on a stored quote table ``namespace.table``."""

    def __init__(self, spark: SparkSession, namespace: str, table: str):
        self.spark = spark
        self.namespace = namespace
        self.table = table
        self.name = _qualified(namespace, table)
        properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        self.buckets = int(properties.get(BUCKETS_PROPERTY, "1"))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        namespace: str,
        table: str,
        namespace_location: str | None = None,
        on_mismatch: str = "raise",
        symbol_buckets: int = 1,
    ) -> "QuoteStore":
        """Ensure the table exists and has the required columns, then return a handle on it."""
        ensure_table(spark, namespace, table, namespace_location, symbol_buckets)
        reconcile_table(spark, namespace, table, on_mismatch)
        return cls(spark, namespace, table)

    def read(self) -> DataFrame:
        """The eight stored columns."""
        return self.spark.table(self.name).select(*QUOTE_COLUMNS)

    def read_range(self, symbol: str, start, end) -> DataFrame:
        """One symbol's stored quotes with trade time in ``[start, end)``.

        The symbol's bucket and the range's days become partition filters, so no other
        partition is read.
        """
        start, end = (F.lit(t).cast("timestamp") for t in (start, end))
        its_partitions = (F.col(SYMBOL_BUCKET) == symbol_bucket(F.lit(symbol), self.buckets)) & F.col(TRADE_DATE).between(
            utc_date(start), utc_date(end)
        )
        time = F.col("last_trade_date_time")
        its_rows = (F.col("symbol") == F.lit(symbol)) & (time >= start) & (time < end)
        return self.spark.table(self.name).where(its_partitions & its_rows).select(*QUOTE_COLUMNS)

    def history(self, symbol: str, start, end) -> DataFrame:
        """:meth:`read_range` with ``recency``: 1 for the newest quote, then 2, 3, …."""
        return newest_first_history(self.read_range(symbol, start, end))

    def _stored_for(self, batch: DataFrame, by_symbol: bool) -> DataFrame:
        """Stored rows that may share a key with ``batch`` (which carries the partition columns).

        The batch's days and buckets become partition filters, so only those partitions
        are read. There are no more of them than calendar days and buckets of the table.
        With ``by_symbol`` the range of the batch's symbols is pushed to the Parquet scan
        as well, where the symbol-clustered files let it skip row groups.
        Reads go through the batch's own session: inside a streaming ``foreachBatch``
        that is a session of its own, sharing this table's catalog.
        """
        days, buckets, first, last = batch.agg(
            F.collect_set(TRADE_DATE), F.collect_set(SYMBOL_BUCKET), F.min("symbol"), F.max("symbol")
        ).first()
        stored = batch.sparkSession.table(self.name).select(*QUOTE_COLUMNS, *PARTITION_COLUMNS)
        stored = stored.where(F.col(TRADE_DATE).isin(days) & F.col(SYMBOL_BUCKET).isin(buckets))
        return stored.where(F.col("symbol").between(F.lit(first), F.lit(last))) if by_symbol else stored

    def _write(self, quotes: DataFrame, overwrite: bool) -> None:
        rows = _clustered(quotes.select(*QUOTE_COLUMNS, *PARTITION_COLUMNS))
        spark = rows.sparkSession
        if not overwrite:
            rows.write.insertInto(self.name)
            return
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            rows.write.insertInto(self.name, overwrite=True)
        finally:
            spark.conf.set(setting, before)

    def append(self, quotes: DataFrame) -> None:
        """Append quotes as they are (no key check): for loading a table known to hold none of their keys."""
        self._write(with_partition_columns(quotes, self.buckets), overwrite=False)

    def _new(self, batch: DataFrame) -> DataFrame:
        stored = self._stored_for(batch, by_symbol=True).select(*KEY, *PARTITION_COLUMNS)
        return batch.join(stored, [*KEY, *PARTITION_COLUMNS], "left_anti")

    def only_new(self, quotes: DataFrame) -> DataFrame:
        """``quotes`` whose keys are not stored yet; only the partitions they belong to are read."""
        return self._new(with_partition_columns(quotes, self.buckets)).select(quotes.columns)

    def build_key_filter(self, path: str) -> KeyFilter:
        """A filter of all stored keys in the new folder ``path``, to be given to every later insert."""
        made = KeyFilter(self.spark, path)
        made.add(self.spark.table(self.name))
        return made

    def insert_new(self, quotes: DataFrame, order: Sequence[str] = POSITION, key_filter: KeyFilter | None = None) -> None:
        """Store each key's first arrival by ``order``, only for keys not already stored.

        Stored rows are never rewritten, and running the same batch again adds nothing. With a
        ``key_filter`` of all stored keys, only partitions that may hold a key of the batch are
        read; the result is the same, and the filter learns the new keys.
        """
        winners = with_partition_columns(first_arrival(quotes, order), self.buckets)
        staging = run_folder(self.spark, f"staging-{self.table}") if key_filter else None
        new = None
        try:
            if key_filter:
                # Kept in files: Spark drops what it has cached from the filter once the filter is written to.
                flagged = key_filter.flag(winners)
                flagged.write.parquet(staging)
                winners = winners.sparkSession.read.schema(flagged.schema).parquet(staging)
            else:
                winners.persist()
            # The new keys are read twice by the clustered write (boundary sample, then
            # the write itself), so they are kept rather than joined twice.
            if key_filter:
                unknown = winners.where("not known")
                new = unknown.unionByName(self._new(winners.where("known"))).persist()
                # Known before they are stored: a failure in between costs a needless read, not a repeated key.
                key_filter.add(new)
            else:
                new = self._new(winners).persist()
            self._write(new, overwrite=False)
        finally:
            winners.unpersist()
            if new is not None:
                new.unpersist()
            if staging:
                remove_own_folder(self.spark, staging)

    def _carried_over(self, changed: DataFrame) -> DataFrame:
        """Rows that stay as they are in the partitions of ``changed``, which are rewritten whole.

        The semi join drops partitions that only the combination of days and buckets names. They
        are few and sent to every task: a shuffle on them would bring all rows of a day to one task.
        """
        partitions = F.broadcast(changed.select(*PARTITION_COLUMNS).distinct())
        kept = self._stored_for(changed, by_symbol=False).join(partitions, list(PARTITION_COLUMNS), "left_semi")
        return kept.join(changed.select(*KEY), list(KEY), "left_anti")

    def upsert(self, quotes: DataFrame, order: Sequence[str] = POSITION, tie: str = "last") -> None:
        """Replace stored rows by the batch's quotes; the stored row counts as the earliest arrival.

        ``tie='last'``: each key present in the batch takes its last arrival as a whole
        row. ``tie='column_max'``: each value column is chosen over the stored row and all
        of the batch's rows by the byte-order rule. Only the (day, bucket) partitions in
        which a row is new or changes are rewritten, so the same batch again writes nothing.
        """
        if tie not in ("last", "column_max"):
            raise ValueError(f"tie must be 'last' or 'column_max', not {tie!r}")
        batch = with_partition_columns(quotes, self.buckets).persist()
        spark = quotes.sparkSession
        staging = run_folder(spark, f"staging-{self.table}")
        changed = None
        try:
            stored = self._stored_for(batch, by_symbol=True)
            if tie == "last":
                winners = last_arrival(batch, order)
            else:
                rivals = stored.join(batch.select(*KEY).distinct(), list(KEY), "left_semi")
                winners = column_max(rivals.select(*QUOTE_COLUMNS).unionByName(batch.select(*QUOTE_COLUMNS)))
            changed = with_partition_columns(_not_in(winners, stored), self.buckets).persist()
            if changed.isEmpty():
                return
            kept = self._carried_over(changed)
            # The table cannot be overwritten by a plan that reads it, so the new content
            # of the affected partitions is written to a staging folder first. If the overwrite
            # fails midway, that folder may hold the only copy of some rows, so it stays.
            kept.unionByName(changed).write.parquet(staging)
            self._write(spark.read.parquet(staging), overwrite=True)
            remove_own_folder(spark, staging)
        finally:
            batch.unpersist()
            if changed is not None:
                changed.unpersist()
