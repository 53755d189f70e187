"""Landing zone for raw feed responses, stored as JSON Lines and partitioned by feed and date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.feeds import Feed
from demandlens.functions.documents import ISO_JSON_OPTIONS
from demandlens.session import configure
from demandlens.sources.dataset import response_schema, stream_schema
from demandlens.sources.day_table import Days, list_partition_days, rebalance_by_day
from demandlens.sources.files import Location

# A response body is a single JSON string, which may exceed the parser's default length limit.
_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


class LandingZone:
    """Files under `<root>/<feed>/snapshot_date=<day>/`. They are only added to, so any load can be replayed.

    A damaged file fails the read instead of passing for a missing answer.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, root)

    def land(self, feed: Feed, responses: DataFrame) -> None:
        """Append a feed's responses to the landing zone."""
        writer = rebalance_by_day(responses, "snapshot_date").write.partitionBy(
            "snapshot_date"
        )
        writer.options(**ISO_JSON_OPTIONS).json(self._folder(feed).path, mode="append")

    def days(self, feed: Feed) -> list[date]:
        """List the feed's partition dates."""
        return list_partition_days(self._folder(feed), "snapshot_date")

    def read(self, feed: Feed, days: Days = None) -> DataFrame:
        """Read a feed's responses, optionally limited to the given days."""
        base_path = self._folder(feed).path
        available_days = self.days(feed)
        selected_days = (
            available_days
            if days is None
            else sorted(set(available_days).intersection(days))
        )
        reader = self.spark.read.options(**_READ_OPTIONS, basePath=base_path)
        return reader.json(
            [f"{base_path}/snapshot_date={day}" for day in selected_days],
            response_schema(feed),
        )

    def stream(self, feed: Feed, batch_bytes: int | None = None) -> DataFrame:
        """Read a feed's responses as a stream. `batch_bytes` sets the approximate micro-batch size for a backlog."""
        reader = self.spark.readStream.options(**_READ_OPTIONS)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.json(
            self._folder(feed).path, stream_schema(response_schema(feed))
        )

    def _folder(self, feed: Feed) -> Location:
        feed_dir = self.root / feed.identifier
        feed_dir.make_folder()
        return feed_dir
