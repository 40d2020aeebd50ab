"""Tables of the ``llm`` jobs: reading inputs and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotestream.session import remove_own_folder, run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
"""Spark's setting to delete the shuffle files of a query when it ends."""

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
"""Spark's setting for the size of the batches that Python workers get."""

_WHILE_SAVING = {FREE_SHUFFLES: "true", BATCH_BYTES: str(4 << 20)}

_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder under the session's shared folder, and read from there.

    The files cut the lineage and outlive a lost executor; every later use reads them. So the
    shuffles behind them are of no more use, and are deleted at once. Texts reach Python in batches
    of 4 MiB: every batch is held several times over, by Spark and by its worker.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    if (working := _working.get()) is not None:
        working.append(path)
    before = {name: spark.conf.get(name) for name in _WHILE_SAVING}
    try:
        for name, value in _WHILE_SAVING.items():
            spark.conf.set(name, value)
        frame.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are ``saved`` inside when the block ends; write what is to stay before, by :func:`kept`."""
    token = _working.set([])
    try:
        yield
    finally:
        made = _working.get()
        _working.reset(token)
        for path in made or []:
            remove_own_folder(spark, path)


def kept(frame: DataFrame, name: str) -> DataFrame:
    """:func:`saved`, for a result that outlives the working tables it was made from."""
    token = _working.set(None)
    try:
        return saved(frame, name)
    finally:
        _working.reset(token)
