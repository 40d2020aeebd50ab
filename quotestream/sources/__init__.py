"""Readers: message logs (batch, stream, incremental), the stored quote table and side tables."""

from quotestream.sources.messages import (
    group_positions,
    messages_before,
    messages_since,
    read_messages,
    starting_offsets,
    stream_messages,
)
from quotestream.sources.tables import read_table, read_quotes

__all__ = [
    "group_positions",
    "messages_before",
    "messages_since",
    "read_messages",
    "starting_offsets",
    "stream_messages",
    "read_table",
    "read_quotes",
]
