"""Job-market analytics on Spark: feed ingestion, daily snapshot history and technology demand."""

__version__ = "0.1.0"
