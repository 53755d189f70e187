"""Upsert rows into a snapshot history and count the resulting inserts and updates.

Incoming rows have the snapshot columns plus an `arrival` column that orders rows with the same key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from demandlens.feeds import FEED_NAMES, FEEDS, Feed
from demandlens.functions.dates import utc_date
from demandlens.functions.documents import to_json_object
from demandlens.operators.joins import fits_broadcast
from demandlens.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_KEY


@dataclass(frozen=True)
class RunMetadata:
    """Metadata identifying one load. It is generated once, so every row and retried task gets the same values."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    received_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    snapshot_date: date | None = None

    @property
    def day(self) -> date:
        return self.snapshot_date or self.received_at.astimezone(UTC).date()


def wrap_records(
    records: DataFrame,
    source: str,
    metadata: RunMetadata,
    order_column: str | None = None,
) -> DataFrame:
    """Convert any DataFrame with a string or integer `guid` to incoming rows with a JSON payload.

    The payload holds every column except `order_column`. For duplicate guids, the highest `order_column` takes
    precedence on merge; without an order column, the choice is arbitrary but deterministic.
    """
    payload = to_json_object(
        *(name for name in records.columns if name != order_column)
    )
    return records.select(
        lit(source).alias("source"),
        col("guid").cast("string").alias("source_job_id"),
        lit(metadata.day).alias("snapshot_date"),
        lit(metadata.received_at).alias("loaded_at"),
        lit(metadata.run_id).alias("run_id"),
        payload.alias("payload"),
        struct(order_column or xxhash64(payload)).alias("arrival"),
    )


def filter_known_feeds(loads: DataFrame) -> DataFrame:
    """Return the load rows that belong to a known feed."""
    return loads.filter(col("feed").isin(FEED_NAMES))


def load_day() -> Column:
    """Return a load row's `snapshot_date`, falling back to the UTC date of `received_at`."""
    return coalesce("snapshot_date", utc_date(col("received_at")))


def incoming_from_loads(
    loads: DataFrame, feeds: Sequence[Feed] = FEEDS, run_id: str | None = None
) -> DataFrame:
    """Convert load rows to incoming rows with a `feed` column. Missing run IDs get `run_id`, by default a new ID.

    A row is routed to the feed it names, unless one of `feeds` uses that format and is named after the row's source.
    """
    has_custom_feed = lit(False)
    for base_feed in FEEDS:
        custom_feed_names = [
            feed.name
            for feed in feeds
            if feed.format is base_feed and feed.name != base_feed.name
        ]
        has_custom_feed |= (col("feed") == base_feed.name) & col("source").isin(
            custom_feed_names
        )
    existing_run_id = col("run_id") if "run_id" in loads.columns else lit(None)
    return filter_known_feeds(loads).select(
        when(has_custom_feed, col("source")).otherwise(col("feed")).alias("feed"),
        "source",
        col("source_job_id").cast("string"),
        load_day().alias("snapshot_date"),
        col("received_at").alias("loaded_at"),
        coalesce(existing_run_id, lit(run_id or RunMetadata().run_id)).alias("run_id"),
        "payload",
        struct("received_at", "record_id").alias("arrival"),
    )


def incoming_from_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's valid records to incoming rows, keeping `response_id`. The payload holds the typed fields."""
    return records.select(
        lit(feed.name).alias("source"),
        col("guid").alias("source_job_id"),
        "snapshot_date",
        col("fetched_at").alias("loaded_at"),
        "run_id",
        to_json_object(*feed.field_names).alias("payload"),
        struct("fetched_at", "response_id", "record_position").alias("arrival"),
        "response_id",
    )


def compact_updated_keys(
    change_log: DataFrame, updates: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Compact `change_log` to one equivalent incoming row for each key present in `updates`.

    Both sides are deduplicated before the join, so hot keys do not cause skew.
    """
    key_cols = [*extra_key_cols, *SNAPSHOT_KEY]
    return _deduplicate_by_key(change_log, key_cols, col("arrival")).join(
        updates.select(*key_cols).distinct(), key_cols, "left_semi"
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: list[str], order_by: Column
) -> DataFrame:
    """Return one row per key, taking `source` from the earliest row and the other columns from the latest."""
    aggregated = df.groupBy(*key_cols).agg(
        min_by("source", order_by).alias("source"),
        max_by(struct("loaded_at", "run_id", "payload", "arrival"), order_by).alias(
            "last"
        ),
    )
    return aggregated.select(*key_cols, "source", "last.*")


def merge_snapshots(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged existing rows, and the latest incoming row for each (source_job_id, snapshot_date).

    `source` is never updated: it comes from the existing row, or else the earliest incoming row. Hot keys are
    pre-aggregated before the shuffle. Existing payloads are not shuffled if the incoming keys can be broadcast.
    """
    keys = incoming.select(*SNAPSHOT_KEY)
    keys = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    sources = existing.join(keys, SNAPSHOT_KEY, "left_semi").select(
        *SNAPSHOT_KEY, col("source").alias("first_source")
    )
    latest = _deduplicate_by_key(incoming, SNAPSHOT_KEY, col("arrival")).join(
        sources, SNAPSHOT_KEY, "left"
    )
    merged = latest.withColumn("source", coalesce("first_source", "source")).select(
        *SNAPSHOT_COLUMNS
    )
    return existing.join(keys, SNAPSHOT_KEY, "left_anti"), merged


def count_changes(
    existing: DataFrame, incoming: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Count the inserted, updated and total rows from merging `incoming`, per run and day.

    The first row for a new key is an insert; every other row is an update, even if it changes nothing.
    Duplicate rows count once. `extra_key_cols` names additional key columns, such as the feed.
    """
    key_cols = [*extra_key_cols, *SNAPSHOT_KEY]
    changes = incoming.select(*key_cols, "arrival", "run_id").distinct()
    first_runs = changes.groupBy(*key_cols).agg(
        min_by("run_id", "arrival").alias("run_id")
    )
    inserts = first_runs.join(existing, key_cols, "left_anti").withColumn(
        "is_insert", lit(True)
    )
    inserted = count("is_insert")
    total = count_if(col("is_insert").isNull())
    return (
        changes.unionByName(inserts, allowMissingColumns=True)
        .groupBy(*extra_key_cols, "run_id", "snapshot_date")
        .agg(
            inserted.alias("inserted"),
            (total - inserted).alias("updated"),
            total.alias("total"),
        )
    )
