"""Shared loader that upserts normalized records into the snapshot history."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from demandlens.feeds import FEEDS, Feed, get_builtin_feed
from demandlens.functions.numbers import null_to_zero
from demandlens.operators.upsert import (
    RunMetadata,
    count_changes,
    incoming_from_loads,
    merge_snapshots,
    wrap_records,
)
from demandlens.scratch import materialize
from demandlens.session import run_concurrently
from demandlens.sources.day_table import Days, DayTable, distinct_days
from demandlens.sources.warehouse import Warehouse


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows whose `feed` column matches the given feed."""
    return df.filter(col("feed") == feed.name)


def import_history(
    warehouse: Warehouse, history: DataFrame, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Populate a new warehouse's snapshot tables from an export. Raises ValueError if a table is not empty.

    Any custom feeds with rows in the export are imported in addition to `feeds`.
    """

    def import_feed(feed: Feed) -> None:
        table = warehouse.snapshots(feed)
        table.recover()
        if table.days() and not table.read().isEmpty():
            raise ValueError(f"The {feed.name} history is not empty")
        table.overwrite(filter_by_feed(history, feed))

    custom_feeds = []
    if "format" in history.columns:
        feed_formats = (
            history.filter(col("feed") != col("format"))
            .select("feed", "format")
            .distinct()
            .collect()
        )
        custom_feeds = [
            get_builtin_feed(format_name).named(name)
            for name, format_name in feed_formats
        ]
        warehouse.add_feeds(*custom_feeds)
    run_concurrently(
        warehouse.spark,
        *(partial(import_feed, feed) for feed in [*feeds, *custom_feeds]),
    )


def upsert(
    table: DayTable,
    incoming: DataFrame,
    days: Days = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> list[date]:
    """Upsert incoming rows into a snapshot table and return the affected days. Empty input writes nothing.

    Pass `days`, if known, to avoid an extra scan. `prepare` transforms those days' existing rows before the merge.
    """
    days = distinct_days(incoming) if days is None else sorted(days)

    def merge_incoming(existing: DataFrame) -> DataFrame:
        unchanged, changed = merge_snapshots(
            prepare(existing) if prepare else existing, incoming
        )
        return unchanged.unionByName(table.by_day(changed, days))

    table.rewrite(days, merge_incoming)
    return days


def upsert_feeds(warehouse: Warehouse, incoming: DataFrame) -> list[date]:
    """Upsert incoming rows into their feeds' snapshot tables and return the affected days."""
    days_by_feed = dict(
        incoming.groupBy("feed").agg(collect_set("snapshot_date")).collect()
    )
    target_feeds = (feed for feed in warehouse.feeds() if feed.name in days_by_feed)
    jobs = (
        partial(
            upsert,
            warehouse.snapshots(feed),
            filter_by_feed(incoming, feed),
            days_by_feed[feed.name],
        )
        for feed in target_feeds
    )
    return sorted(set().union(*run_concurrently(warehouse.spark, *jobs)))


def apply_loads(warehouse: Warehouse, loads: DataFrame) -> list[date]:
    """Upsert load batches and return the affected days. This operation is idempotent."""
    return upsert_feeds(warehouse, incoming_from_loads(loads, warehouse.feeds()))


def load_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    run_metadata: RunMetadata | None = None,
    source: str | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Upsert any DataFrame with a `guid` column as one load, defaulting to today's UTC date and a new run id.

    A custom feed, such as `PAGED.named("forum")`, gets its own snapshot table. Returns one row with the load's run_id,
    snapshot_date and inserted, updated and total counts, which are 0 for an empty load.
    """
    run_metadata = run_metadata or RunMetadata()
    warehouse.add_feeds(feed)
    incoming = wrap_records(records, source or feed.name, run_metadata, order_column)
    table = warehouse.snapshots(feed)
    table.recover()
    count_columns = (
        null_to_zero(F.sum(name)).alias(name)
        for name in ("inserted", "updated", "total")
    )
    run_columns = lit(run_metadata.run_id).alias("run_id"), lit(run_metadata.day).alias(
        "snapshot_date"
    )
    changes = materialize(
        count_changes(table.read([run_metadata.day]), incoming).agg(
            *run_columns, *count_columns
        )
    )
    upsert(table, incoming)
    return changes
