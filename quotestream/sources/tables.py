"""Reading named Parquet tables and the stored quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.schema import QUOTE_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_quotes(source: DataFrame | str, spark: SparkSession | None = None) -> DataFrame:
    """The eight stored quote columns of a quote table, given as a DataFrame, a path or a table name.

    Extra columns (such as the store's partition column) are left out; Catalyst prunes
    the scan to the columns used downstream.
    """
    if isinstance(source, DataFrame):
        frame = source
    elif spark is None:
        raise ValueError("a SparkSession is needed to read a quote table by name or path")
    elif "/" in source:
        frame = spark.read.parquet(source)
    else:
        frame = spark.table(source)
    return frame.select(*[F.col(c) for c in QUOTE_COLUMNS])
