"""Warehouse storage: a single directory containing the snapshot history and all derived tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from demandlens import schemas
from demandlens.feeds import FEEDS, Feed
from demandlens.session import configure
from demandlens.sources.dataset import CUSTOM_FEEDS_DIR, list_feeds, union_feeds
from demandlens.sources.day_table import Days, DayTable
from demandlens.sources.files import Location

_MARKER_FILE = "_WAREHOUSE"


class Warehouse:
    """Stores tables under `<root>/<name>.parquet`, so a warehouse can also be read as a `Dataset`.

    A new or empty directory is initialized with empty history tables when first opened. A non-empty directory
    without the marker file is rejected, so a mistyped path cannot overwrite unrelated files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, root)
        entries = self.root.names()
        if not entries:
            (self.root / _MARKER_FILE).write_text("")
        elif _MARKER_FILE not in entries:
            raise ValueError(f"{root} is neither empty nor a warehouse")
        for feed in FEEDS:
            self.snapshots(feed).location.make_folder()

    def feeds(self) -> list[Feed]:
        """List the feeds that have a history table in this warehouse."""
        return list_feeds(self.root)

    def add_feeds(self, *feeds: Feed) -> None:
        """Register each new feed and create an empty history table for it."""
        formats = {feed.name: feed.format for feed in self.feeds()}
        for feed in feeds:
            if formats.get(feed.name, feed.format) is not feed.format:
                raise ValueError(
                    f"The history of feed {feed.name!r} is in the {formats[feed.name].name} format"
                )
            if feed.name not in formats:
                self.snapshots(feed).location.make_folder()
                (self.root / CUSTOM_FEEDS_DIR / feed.identifier).write_text(
                    json.dumps([feed.name, feed.format.name])
                )

    def snapshots(self, feed: Feed) -> DayTable:
        """Return a feed's raw history table, with one row per posting and day."""
        return self.day_table(f"{feed.identifier}_snapshots", schemas.SNAPSHOTS_SCHEMA)

    def history(self, days: Days = None) -> DataFrame:
        """Read the snapshots of all feeds, optionally limited to the given days."""
        return union_feeds(lambda feed: self.snapshots(feed).read(days), self.feeds())

    def staged_history(self) -> DayTable:
        """Return the history of all feeds in typed columns, which enables column pruning in analytical queries."""
        return self.day_table("staged_history", schemas.STAGED_HISTORY_SCHEMA)

    def run_log(self, feed: Feed) -> DayTable:
        """Return the table recording the status and row counts of each ingested run."""
        return self.day_table(f"{feed.identifier}_runs", schemas.RUN_LOG_SCHEMA)

    def rejected(self, feed: Feed) -> DayTable:
        """Return the table of raw records that failed validation."""
        return self.day_table(f"{feed.identifier}_rejected", schemas.REJECTED_SCHEMA)

    def demand(self) -> DayTable:
        """Return the table of distinct posting counts per day and technology."""
        return DayTable(
            self._location("tech_demand"), schemas.DEMAND_SCHEMA, small_days=True
        )

    def demand_sketches(self) -> DayTable:
        """Return the table of posting ID sketches per day and technology. Sketches can be merged across days."""
        return DayTable(
            self._location("demand_sketches"),
            schemas.DEMAND_SKETCHES_SCHEMA,
            small_days=True,
        )

    def alerts(self) -> DayTable:
        """Return the table of raised alerts for a downstream notifier to consume."""
        return DayTable(
            self._location("alerts"), schemas.ALERTS_SCHEMA, small_days=True
        )

    def day_table(
        self, name: str, schema: str, day_column: str = "snapshot_date"
    ) -> DayTable:
        """Return a date-partitioned table."""
        return DayTable(self._location(name), schema, day_column)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return a DataFrame that reads the written data."""
        path = self._location(name).path
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def published(self, name: str, schema: str) -> DataFrame | None:
        """Read a table written by `publish`, or return None if it has no `_SUCCESS` marker."""
        location = self._location(name)
        return (
            self.spark.read.schema(schema).parquet(location.path)
            if (location / "_SUCCESS").exists()
            else None
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table."""
        df.write.parquet(self._location(name).path, mode="append")

    def table(self, name: str, schema: str) -> DataFrame:
        """Read the table `name`, or return an empty DataFrame if it does not exist."""
        location = self._location(name)
        return self.spark.read.schema(schema).parquet(
            *([location.path] if location.exists() else [])
        )

    def state(self, job: str) -> Location:
        """Return the state directory of a restartable job."""
        return self.root / "state" / job

    def _location(self, name: str) -> Location:
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return self.root / f"{name}.parquet"
