"""Job-market and feed analytics. Functions take DataFrames, typically the snapshot history of all feeds."""
