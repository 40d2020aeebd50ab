"""Ready-made jobs over a folder of quote tables.

Each job takes a SparkSession and a folder holding the tables by name
(``quote_messages``, ``verbose_messages``, ``feed_responses``, ``stock_quotes``,
``watchlists``, ``consumer_offsets``, one ``<name>.parquet`` each) and returns a
DataFrame. Jobs that write (the stored table, topics, quarantines, checkpoints) do so
in a new folder under the session's shared folder on every call, and return what they
wrote, read back.
"""
