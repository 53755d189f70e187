"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.feeds import ARRAY, PAGED, Feed
from demandlens.operators.dictionary import Dictionary
from demandlens.queries.inputs import (
    create_warehouse_with_demand,
    create_empty_warehouse,
    prepare_ingest,
    read_snapshots_with_title,
)
from demandlens.sources.dataset import Dataset
from demandlens.streaming.demand import demand_stream
from demandlens.streaming.ingest import ingest_stream
from demandlens.streaming.volume import load_volume_stream


def _run_stream_ingest(data: Dataset, feed: Feed) -> DataFrame:
    warehouse, landing = prepare_ingest(data, [feed])
    ingest_stream(warehouse, feed, landing.stream(feed))
    return read_snapshots_with_title(warehouse, feed)


def incremental_paged_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed pages, ingesting each run once it is complete and valid, and return the paged feed's history."""
    return _run_stream_ingest(Dataset(spark, data_dir), PAGED)


def incremental_array_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses, routing late arrivals to their snapshot date, and return the array feed's history."""
    return _run_stream_ingest(Dataset(spark, data_dir), ARRAY)


def stream_tech_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream loads into the demand table, retracting the counts of replaced postings, and return the table."""
    dataset = Dataset(spark, data_dir)
    dictionary = Dictionary(dataset.keywords())
    warehouse = create_warehouse_with_demand(dataset, dictionary)
    demand_stream(
        warehouse, Dataset(spark, data_dir, streaming=True).loads(), dictionary
    )
    return warehouse.demand().read()


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incoming load volume per feed and hour, deduplicating redelivered records."""
    volume_table = load_volume_stream(
        create_empty_warehouse(spark), Dataset(spark, data_dir, streaming=True).loads()
    )
    return volume_table.read().drop("received_date")
