"""tidepool: streaming and batch ETL on Spark DataFrames.

The library decodes JSON and CSV topic messages into typed tables, counts
events in event-time windows with watermarks, keeps running totals by key,
tokenizes text, cleanses a cash ledger and runs checkpointed SQL jobs that
write to topics, files, relational tables and keyed stores.

Every transform is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the same code serves batch and Structured Streaming input.
"""

__version__ = "0.1.0"
