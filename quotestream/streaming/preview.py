"""Printing the first records of each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestream.functions import utf8_text


def preview(stream: DataFrame, n: int = 10, interval: str | None = "5 seconds", checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``n`` records of every micro-batch to the console (values as text)."""
    shown = stream.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("value"))
    writer = shown.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def preview_batches(stream: DataFrame, folder: str, checkpoint: str, n: int = 10, available_now: bool = True) -> StreamingQuery:
    """Print the first ``n`` records of every micro-batch and keep them in ``folder``.

    Each micro-batch's preview goes to its own ``batch_id=`` subfolder, so a replayed
    batch replaces its preview.
    """
    shown = stream.select("topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{folder}/batch_id={batch_id}"
        batch.limit(n).write.mode("overwrite").parquet(part)
        print(f"-- micro-batch {batch_id}")
        # Printed from what was kept: taking the first records again could give others.
        batch.sparkSession.read.schema(batch.schema).parquet(part).show(n, truncate=120)

    writer = shown.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
