"""Streaming ingestion of feed responses from the landing zone.

The latest record for a key is determined by fetch time, not landing time. Each stream therefore appends valid
records to a date-partitioned log and resolves a micro-batch's keys from the affected partitions. Replay is
idempotent: it only adds duplicates to the log, which resolve to the same result.
"""

from datetime import date

from pyspark.sql import DataFrame

from demandlens import schemas
from demandlens.feeds import Feed
from demandlens.operators import records
from demandlens.operators.upsert import incoming_from_records, compact_updated_keys
from demandlens.plans.ingest import (
    validate_paginated_runs,
    validate_responses,
    build_run_log_entries,
    get_logged_days,
    of_runs,
    record_runs,
    set_rejects_aside,
)
from demandlens.plans.loading import upsert
from demandlens.schemas import RESPONSE_KEY, SNAPSHOT_KEY
from demandlens.scratch import materialize, working_table
from demandlens.session import run_concurrently
from demandlens.sources.day_table import DayTable, distinct_days
from demandlens.sources.warehouse import Warehouse
from demandlens.streaming.runner import run_stream

_RECORD_LOG_SCHEMA = (
    f"{schemas.SNAPSHOTS_SCHEMA}, response_id bigint, "
    "arrival struct<fetched_at: timestamp, response_id: bigint, record_position: int>"
)
_RESPONSE_LOG_SCHEMA = (
    "run_id string, response_id bigint, snapshot_date date, page_offset bigint, attempt int, total_count bigint, "
    "record_count int, invalid_records bigint, faults bigint"
)


class _FeedStream:
    """State tables and micro-batch processing for a single feed's stream."""

    def __init__(self, warehouse: Warehouse, feed: Feed) -> None:
        self.warehouse, self.feed = warehouse, feed
        self.state = warehouse.state(f"ingest_{feed.identifier}")
        self.history = warehouse.snapshots(feed)
        self.record_log = DayTable(self.state / "records", _RECORD_LOG_SCHEMA)
        self.answer_log = DayTable(self.state / "answers", _RESPONSE_LOG_SCHEMA)
        self.displaced = DayTable(self.state / "displaced", schemas.SNAPSHOTS_SCHEMA)

    def on_batch(self, responses: DataFrame) -> None:
        with working_table(validate_responses(responses, self.feed)) as validated:
            incoming = incoming_from_records(
                records.filter_valid_records(validated), self.feed
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: set_rejects_aside(self.warehouse, self.feed, validated),
                lambda: (
                    self._settle_runs(validated, incoming)
                    if self.feed.paginated
                    else self._settle_records(incoming)
                ),
            )

    def _settle_records(self, incoming: DataFrame) -> None:
        """Log all valid records, then upsert the most recently fetched record in the log for each incoming key."""
        days = distinct_days(incoming)
        self.record_log.append(incoming)
        upsert(
            self.history,
            compact_updated_keys(self.record_log.read(days), incoming),
            days,
        )

    def _settle_runs(self, validated: DataFrame, incoming: DataFrame) -> None:
        """Revalidate the runs that received a response and reconcile all of their keys in the history.

        A late response can complete a run, but it can also supersede a page and invalidate an already loaded run.
        That run's keys then fall back to another valid run, or else to the rows it overwrote. Log reads are limited
        to the date partitions of the affected runs and of other runs with overlapping dates.
        """
        run_concurrently(
            self.warehouse.spark,
            lambda: self.record_log.append(incoming),
            lambda: self.answer_log.append(
                records.summarize_responses(validated, self.feed)
            ),
        )
        affected_runs = materialize(validated.select("run_id").distinct())
        days = get_logged_days(self.warehouse, self.feed, affected_runs).union(
            distinct_days(validated)
        )
        overlapping_runs = materialize(
            self.answer_log.read(days).select("run_id").distinct()
        )
        responses = self.answer_log.read(
            days | get_logged_days(self.warehouse, self.feed, overlapping_runs)
        )
        run_statuses, pages = validate_paginated_runs(
            of_runs(responses, overlapping_runs), self.feed
        )

        logged_records = self.record_log.read(days)
        accepted = logged_records.join(pages, RESPONSE_KEY, "left_semi")
        keys = materialize(
            of_runs(logged_records, affected_runs).select(*SNAPSHOT_KEY).distinct()
        )
        self.history.recover()
        self._remember_displaced(accepted, days)
        originals = self.displaced.read(days).join(keys, SNAPSHOT_KEY, "left_semi")

        def restore_originals(existing: DataFrame) -> DataFrame:
            return existing.join(originals, SNAPSHOT_KEY, "left_anti").unionByName(
                originals.dropna(subset="payload")
            )

        updated = run_statuses.join(affected_runs, "run_id", "left_semi")
        runs = materialize(
            build_run_log_entries(
                updated, self.displaced.read(days).dropna(subset="payload"), accepted
            )
        )
        upsert(
            self.history,
            compact_updated_keys(accepted, keys),
            distinct_days(originals),
            prepare=restore_originals,
        )
        record_runs(self.warehouse, self.feed, runs, days)

    def _remember_displaced(self, accepted: DataFrame, days: set[date]) -> None:
        """Back up each key's existing row before its first write, using a null payload if no row exists."""
        new_keys = (
            accepted.select(*SNAPSHOT_KEY)
            .distinct()
            .join(self.displaced.read(days), SNAPSHOT_KEY, "left_anti")
        )
        self.displaced.append(
            new_keys.join(self.history.read(days), SNAPSHOT_KEY, "left")
        )


def ingest_stream(
    warehouse: Warehouse, feed: Feed, responses: DataFrame, interval: str | None = None
) -> None:
    """Update a feed's history from a stream of responses, with the same result as a single batch load.

    Each rejected record is quarantined once. Paginated runs are loaded only when complete and valid, and the run
    log tracks the status of each.
    """
    warehouse.add_feeds(feed)
    stream = _FeedStream(warehouse, feed)
    run_stream(responses, stream.state, stream.on_batch, interval)
