"""quotestream: ingest and query market quotes with Spark.

Captured feed responses are unpacked and published as JSON messages; message logs
(batch, streaming or incremental) are decoded, cleaned and typed; quotes are kept in a
stored table with one row per (symbol, trade time) by insert-if-absent or versioned
upsert; reports, history and data-quality views sit on top.

Packages:

* :mod:`quotestream.functions` column rules (JSON fields, parsing, encoding)
* :mod:`quotestream.sources`   message-log and table readers
* :mod:`quotestream.operators` DataFrame operators
* :mod:`quotestream.sinks`     topic publishing and the stored quote table
* :mod:`quotestream.streaming` Structured Streaming jobs
* :mod:`quotestream.plans`     ready-made jobs over a folder of tables
* :mod:`quotestream.partitioning` size-checked broadcasts, spreading small scans
* :mod:`quotestream.session`   the shared working folder of a session
"""

__version__ = "0.1.0"
