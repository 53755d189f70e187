"""Queries for loading, reading, auditing and backing up the snapshot history."""

import logging
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.analytics import feed_health
from demandlens.feeds import ARRAY, PAGED, Feed
from demandlens.operators.audits import audit_raw_tables
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.registry import attach_registry, find_unregistered_sources
from demandlens.operators.upsert import count_changes, incoming_from_loads
from demandlens.plans.backups import describe_history, run_restore_drill
from demandlens.plans.ingest import ingest
from demandlens.plans.loading import apply_loads
from demandlens.plans.notices import log_problems
from demandlens.plans.onboarding import load_with_attribution, register_sources
from demandlens.plans.reconciliation import reconcile
from demandlens.queries.inputs import (
    create_empty_warehouse,
    prepare_ingest,
    read_snapshots_with_title,
    warehouse_copy,
)
from demandlens.scratch import scratch_path
from demandlens.sources.dataset import Dataset, union_feeds
from demandlens.sources.day_table import distinct_days
from demandlens.sources.registry import read_registry_csv, write_registry_csv


def _run_batch_ingest(data: Dataset, feed: Feed) -> DataFrame:
    warehouse, landing = prepare_ingest(data, [feed])
    ingest(warehouse, landing, feed)
    return read_snapshots_with_title(warehouse, feed)


def ingest_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and return the paged feed's history. Each run is loaded all-or-nothing."""
    return _run_batch_ingest(Dataset(spark, data_dir), PAGED)


def ingest_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses, skipping metadata and invalid records, and return the array feed's history."""
    return _run_batch_ingest(Dataset(spark, data_dir), ARRAY)


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending loads and return the history of both feeds, one row per posting and day."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse_copy(data)
    apply_loads(warehouse, data.loads())
    return warehouse.history()


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each pending load would insert and update."""
    data = Dataset(spark, data_dir)
    incoming = incoming_from_loads(data.loads())
    history = data.history()
    return count_changes(
        history.filter(history["snapshot_date"].isin(distinct_days(incoming))),
        incoming,
        "feed",
    )


def scan_snapshots(
    spark: SparkSession, data_dir: str, day: date | None = date(2026, 4, 13)
) -> DataFrame:
    """Read the stored history of both feeds for one day, or for all days if `day` is None."""
    return warehouse_copy(Dataset(spark, data_dir)).history(day and [day])


def delete_snapshot(
    spark: SparkSession, data_dir: str, day: date = date(2026, 4, 8)
) -> DataFrame:
    """Delete one day's partition from the paged feed's history and return the remaining rows."""
    snapshots = warehouse_copy(Dataset(spark, data_dir), [PAGED]).snapshots(PAGED)
    snapshots.clear_day(day)
    return snapshots.read()


def attach_source_registry(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Add the required source attribution to each sighting. Unregistered sources are logged as errors."""
    data = Dataset(spark, data_dir)
    history = data.history().select("feed", "source_job_id", "snapshot_date", "source")
    log_problems(
        find_unregistered_sources(history, data.registry()),
        "Unregistered sources",
        logging.ERROR,
    )
    return attach_registry(history, data.registry(), strict)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored postings per source and day."""
    return feed_health.compute_row_counts(Dataset(spark, data_dir).history())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's missing or late-loaded days, as candidates for backfill."""
    return feed_health.snapshot_gaps(Dataset(spark, data_dir).history())


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a feed's posting volume spikes or drops sharply."""
    return feed_health.volume_anomalies(Dataset(spark, data_dir).history())


def audit_raw_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables' key and required columns, both as stored and as if the pending loads were appended."""
    data = Dataset(spark, data_dir)
    return audit_raw_tables(data.history(), data.loads())


def backup_and_restore_history(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Back up and restore the history, then summarize the restored data. Uses an ephemeral key by default."""
    history = Dataset(spark, data_dir).history()
    path = scratch_path(spark, "backup")
    return describe_history(
        run_restore_drill(
            history, path, key or secrets.token_bytes(32), create_empty_warehouse(spark)
        )
    )


def onboard_registered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each registered source a feed and apply pending loads. Returns counts and attribution per feed and day."""
    data = Dataset(spark, data_dir)
    registry_path = scratch_path(spark, "registry")
    write_registry_csv(data.registry(), registry_path)
    warehouse = warehouse_copy(data)
    register_sources(warehouse, read_registry_csv(spark, registry_path))
    return load_with_attribution(warehouse, data.loads(), Dictionary(data.keywords()))


def reconcile_landed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed postings with the stored history, flagging those that differ or are missing on either side."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: reconcile(data.responses(feed), data.snapshots(feed), feed)
    )
