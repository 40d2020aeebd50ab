"""Writers: message topics (Kafka or archived topic folders) and the stored quote table."""
from quotestream.sinks.key_filter import KeyFilter
from quotestream.sinks.store import (
    QuoteStore,
    ensure_table,
    reconcile_table,
    required_columns,
)

__all__ = [
    "KeyFilter",
    "QuoteStore",
    "ensure_table",
    "reconcile_table",
    "required_columns",
]
