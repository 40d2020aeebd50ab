"""Structured Streaming jobs over message logs.

Ingest uses no watermark: late quotes are accepted whatever their age, and a
watermark would silently drop them. Deduplication therefore happens
against the stored table inside ``foreachBatch`` rather than in operator state, which
holds only running aggregates. The one exception is the search for undelivered quotes,
whose streams come in order of time.
"""
from quotestream.streaming.preview import preview, preview_batches

__all__ = [
    "preview",
    "preview_batches",
]
