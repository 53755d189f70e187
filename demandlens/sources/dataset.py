"""Readers for a directory of input tables, each a Parquet file or directory named `<name>.parquet`."""

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandlens import schemas
from demandlens.feeds import FEEDS, Feed, get_builtin_feed
from demandlens.session import configure
from demandlens.sources.files import Location

CUSTOM_FEEDS_DIR = "_feeds"


def response_schema(feed: Feed) -> str:
    """Return the schema of a feed's recorded responses."""
    return (
        schemas.PAGED_RESPONSES_SCHEMA
        if feed.paginated
        else schemas.ARRAY_RESPONSES_SCHEMA
    )


def stream_schema(schema: str) -> StructType:
    """Move `snapshot_date` to the end of the schema, where Spark puts it if partitions appear after stream start."""
    return StructType(
        sorted(
            StructType.fromDDL(schema), key=lambda field: field.name == "snapshot_date"
        )
    )


def list_feeds(folder: Location) -> list[Feed]:
    """Return the built-in feeds and any custom feeds registered with the warehouse in `folder`."""
    feed_configs = (
        config_file.read_text()
        for config_file in (folder / CUSTOM_FEEDS_DIR).children()
    )
    custom_feeds = sorted(
        json.loads(config_json) for config_json in feed_configs if config_json
    )
    return [
        *FEEDS,
        *(
            get_builtin_feed(format_name).named(name)
            for name, format_name in custom_feeds
        ),
    ]


def union_feeds(
    read_feed: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union all feeds with a leading `feed` column. Filtering on that column prunes the other feeds' scans.

    If custom feeds are included, a `format` column names the built-in feed whose payload format each row uses.
    """

    def read_with_feed_columns(feed: Feed) -> DataFrame:
        df = read_feed(feed).select(lit(feed.name).alias("feed"), "*")
        return (
            df.withColumn("format", lit(feed.format.name))
            if len(feeds) > len(FEEDS)
            else df
        )

    return reduce(DataFrame.unionByName, map(read_with_feed_columns, feeds))


class Dataset:
    """Read-only access to the input tables in `folder`, as batch tables or, with `streaming`, as file streams."""

    def __init__(
        self, spark: SparkSession, folder: str, streaming: bool = False
    ) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.streaming = streaming

    def snapshots(self, feed: Feed) -> DataFrame:
        """Read a feed's snapshot history, with one row per posting and day."""
        return self._read(
            f"{feed.identifier}_snapshots", schemas.EXPORTED_SNAPSHOTS_SCHEMA
        )

    def history(self) -> DataFrame:
        """Read the snapshots of all feeds."""
        return union_feeds(
            self.snapshots, list_feeds(Location(self.spark, self.folder))
        )

    def responses(self, feed: Feed) -> DataFrame:
        """Read all of a feed's responses, including failed attempts."""
        return self._read(f"{feed.identifier}_responses", response_schema(feed))

    def loads(self) -> DataFrame:
        """Read the normalized records pending load."""
        return self._read("load_batches", schemas.LOADS_SCHEMA)

    def keywords(self) -> DataFrame:
        """Read the active keyword dictionary."""
        return self._read("tech_keywords", schemas.KEYWORDS_SCHEMA)

    def draft_keywords(self) -> DataFrame:
        """Read the proposed revision of the keyword dictionary."""
        return self._read("draft_keywords", schemas.KEYWORDS_SCHEMA)

    def registry(self) -> DataFrame:
        """Read the registered sources and their attribution terms."""
        return self._read("feed_sources", schemas.REGISTRY_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not self.streaming:
            return self.spark.read.schema(schema).parquet(path)
        if Location(self.spark, path).is_file():
            # The file stream source rejects a path to a single file but accepts a glob that matches it.
            path = f"{self.folder}/{{{name}.parquet}}"
        return self.spark.readStream.schema(stream_schema(schema)).parquet(path)
