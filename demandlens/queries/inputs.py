"""Shared helpers for preparing query inputs."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandlens.feeds import FEEDS, Feed
from demandlens.operators.demand import daily_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.staging import sightings
from demandlens.plans.loading import import_history
from demandlens.plans.models import rebuild_demand
from demandlens.schemas import SNAPSHOT_COLUMNS
from demandlens.scratch import materialize, scratch_path
from demandlens.session import run_concurrently
from demandlens.sources.dataset import Dataset
from demandlens.sources.landing import LandingZone
from demandlens.sources.warehouse import Warehouse


def load_history_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dictionary]:
    """Load the history of all feeds and the current keyword dictionary."""
    data = Dataset(spark, data_dir)
    return data.history(), Dictionary(data.keywords())


def materialize_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the demand fact so that a query can reuse it without rescanning the history."""
    return materialize(daily_demand(*load_history_and_dictionary(spark, data_dir)))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def warehouse_copy(data: Dataset, feeds: Iterable[Feed] = FEEDS) -> Warehouse:
    """Create a warehouse populated with the dataset's history for the given feeds."""
    warehouse = create_empty_warehouse(data.spark)
    import_history(warehouse, data.history(), feeds)
    return warehouse


def create_warehouse_with_demand(data: Dataset, dictionary: Dictionary) -> Warehouse:
    """Create a warehouse with the dataset's history and the demand table computed from it."""
    warehouse = create_empty_warehouse(data.spark)
    history = data.history()
    run_concurrently(
        data.spark,
        partial(import_history, warehouse, history),
        partial(rebuild_demand, warehouse, history, dictionary),
    )
    return warehouse


def prepare_ingest(
    data: Dataset, feeds: Iterable[Feed] = FEEDS
) -> tuple[Warehouse, LandingZone]:
    """Return a `warehouse_copy` and a new landing zone with the dataset's responses for `feeds` written as files."""
    feeds = list(feeds)
    landing = LandingZone(data.spark, scratch_path(data.spark, "landing"))
    landing_jobs = (partial(landing.land, feed, data.responses(feed)) for feed in feeds)
    warehouse, *_ = run_concurrently(
        data.spark, partial(warehouse_copy, data, feeds), *landing_jobs
    )
    return warehouse, landing


def read_snapshots_with_title(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's stored history with the title extracted from each payload, for displaying ingest results."""
    snapshots = warehouse.snapshots(feed).read().withColumn("feed", lit(feed.name))
    with_title = sightings(snapshots, "title", keep=SNAPSHOT_COLUMNS)
    return with_title.select(*with_title.drop("payload").columns, "payload")
