"""DataFrame-to-DataFrame operators: decoding, typing, choosing winners, reports and diagnostics."""
from quotestream.operators.arrival import column_max, first_arrival, last_arrival
from quotestream.operators.decoding import (
    REJECT_REASONS,
    conversion_audit,
    decode_messages,
    feed_answers_by_symbol,
    map_feed_fields,
    reject_bad_quotes,
    response_errors,
    retry_other_encoding,
    feed_quotes,
    split_good_and_bad,
    to_canonical,
    type_quotes,
    unpack_responses,
    with_version,
)
from quotestream.operators.offsets import (
    consumer_lag,
    end_offsets,
    message_count,
    missing_offset_ranges,
    partition_load,
    unread_message_count,
)
from quotestream.operators.ranking import rank_within
from quotestream.operators.reports import (
    ingest_report,
    latest_n_per_symbol,
    latest_quote_per_symbol,
    newest_first_history,
    quote_count,
    sample_symbols,
    symbol_history_range,
)
from quotestream.operators.sampling import weighted_sample
from quotestream.operators.summaries import (
    daily_key_summaries,
    daily_price_summaries,
    distinct_keys_by_range,
    price_shifts,
)
from quotestream.operators.truncation import complete_truncated

__all__ = [name for name in dir() if not name.startswith("_")]
