"""Models trained with Spark MLlib or plain aggregations, each evaluated on held-out data."""
