"""Load responses from the landing zone into the history.

The paginated feed is strict: each run is all-or-nothing. The array feed is lenient: valid records are loaded and
invalid ones are quarantined. For both, rejected records and a run log are stored alongside the history.
"""

import json
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from demandlens import schemas
from demandlens.feeds import Feed
from demandlens.functions.numbers import null_to_zero
from demandlens.operators import records
from demandlens.operators.joins import broadcast_or_salted_join
from demandlens.operators.pagination import (
    INCOMPLETE,
    PASSED,
    validate_runs,
    get_valid_run_pages,
    traverse_pages,
)
from demandlens.operators.responses import (
    deduplicate_responses,
    explode_records,
    parse_responses,
)
from demandlens.operators.upsert import count_changes, incoming_from_records
from demandlens.plans.loading import upsert
from demandlens.plans.notices import log_problems
from demandlens.schemas import RESPONSE_KEY, SNAPSHOT_KEY
from demandlens.scratch import (
    materialize,
    working_table,
    working_tables,
    materialize_to_parquet,
)
from demandlens.session import run_concurrently
from demandlens.sources.day_table import Days, distinct_days
from demandlens.sources.landing import LandingZone
from demandlens.sources.warehouse import Warehouse

RUN_KEY = ["run_id", "snapshot_date"]


def validate_responses(
    responses: DataFrame, feed: Feed, limit: int | None = None
) -> DataFrame:
    """Return normalized records, plus a placeholder row for each response without records.

    Only invalid records keep their JSON. Duplicate responses produce duplicate rows; every downstream step counts
    them once, which avoids shuffling response bodies.
    """
    parsed = parse_responses(responses, feed, limit)
    checked = records.normalize(explode_records(parsed, keep_empty=True), feed)
    return checked.withColumn("record", when(~records.is_valid(), col("record")))


def validate_paginated_runs(
    summaries: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Validate a paginated feed's runs. Return the result per run and day, and the pages of the runs that passed."""
    traversed = materialize(traverse_pages(summaries))
    run_results = (
        validate_runs(summaries, traversed, feed)
        .withColumn("snapshot_date", explode("days"))
        .drop("days")
    )
    return run_results, materialize(get_valid_run_pages(traversed))


def _validate_runs_lenient(summaries: DataFrame, feed: Feed) -> DataFrame:
    """Validate non-paginated runs. A run passes if any attempt returned a valid response, even with invalid records."""
    valid_response_count = count("record_count")
    return summaries.groupBy(*RUN_KEY).agg(
        when(valid_response_count > 0, PASSED).otherwise(INCOMPLETE).alias("status"),
        F.max("total_count").alias("advertised_total"),
        valid_response_count.alias("pages"),
        null_to_zero(F.sum("record_count")).alias("records"),
        F.sum("invalid_records").alias("invalid_records"),
        records.bad_fields(bit_or("faults"), feed).alias("bad_fields"),
        lit(None).cast("bigint").alias("missing_offset"),
    )


def set_rejects_aside(warehouse: Warehouse, feed: Feed, checked: DataFrame) -> None:
    """Quarantine the invalid records. Reloading a response does not create duplicates."""
    rejects = records.rejected(checked, feed)
    warehouse.rejected(feed).replace_rows(
        rejects, [*RESPONSE_KEY, "record_position"], distinct_days(rejects)
    )


def select_loadable_records(
    checked: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return the validation result per run and day, and the loadable records with their typed fields."""
    summaries = records.summarize_responses(checked, feed)
    valid_records = records.filter_valid_records(checked)
    if not feed.paginated:
        return _validate_runs_lenient(summaries, feed), valid_records
    run_results, valid_pages = validate_paginated_runs(summaries, feed)
    return run_results, valid_records.join(valid_pages, RESPONSE_KEY, "left_semi")


def build_run_log_entries(
    run_results: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Add insert and update counts to the run results. Materialize these entries before modifying the history."""
    entries = run_results.join(count_changes(existing, incoming), RUN_KEY, "left").drop(
        "total"
    )
    return entries.fillna(0, ["inserted", "updated"])


def of_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter responses or their records to the given distinct `runs`, avoiding join skew from large runs."""
    return broadcast_or_salted_join(df, runs, ["run_id"], ["response_id"], "left_semi")


def get_logged_days(warehouse: Warehouse, feed: Feed, runs: DataFrame) -> set[date]:
    """Return the days logged for any of `runs`. The run log has one row per run and day, and serves as an index."""
    run_log = warehouse.run_log(feed)
    run_log.recover()
    return (
        set(distinct_days(run_log.read().join(runs, "run_id", "left_semi")))
        if run_log.days()
        else set()
    )


def record_runs(
    warehouse: Warehouse, feed: Feed, runs: DataFrame, days: Collection[date]
) -> None:
    """Upsert `runs` into the run log and report those that were not loaded."""
    warehouse.run_log(feed).replace_rows(runs, RUN_KEY, days)
    failed_runs = runs.filter(col("status") != PASSED).select(
        *RUN_KEY, "status", "missing_offset", "bad_fields"
    )
    log_problems(failed_runs, f"Runs of the {feed.name} feed that were not loaded")


class _BatchIngestor:
    """Runs resumable batch loads for one feed.

    A load writes its run log entries and a checkpoint referencing them before modifying the history. After an
    interruption, the next call replays that load first and restores its insert counts, because rows that were
    already inserted would otherwise count as updates.
    """

    def __init__(self, warehouse: Warehouse, landing: LandingZone, feed: Feed) -> None:
        self.warehouse = warehouse
        self.landing = landing
        self.feed = feed
        self.history = warehouse.snapshots(feed)
        self.state = warehouse.state(f"load_{feed.identifier}")
        self.note = self.state / "unfinished"

    def run(self, days: set[date], limit: int | None) -> None:
        self.history.recover()
        if checkpoint_json := self.note.read_text():
            checkpoint = json.loads(checkpoint_json)
            interrupted_days = set(map(date.fromisoformat, checkpoint["days"]))
            entries = self.warehouse.spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(
                (self.state / checkpoint["entries"]).path
            )
            self._load(interrupted_days, checkpoint["limit"], entries)
            if limit == checkpoint["limit"]:
                days = days - interrupted_days
        if days:
            self._load(days, limit)

    def _load(
        self,
        days: set[date],
        limit: int | None,
        previous_entries: DataFrame | None = None,
    ) -> None:
        with working_tables(self.warehouse.spark) as store:
            checked = store(
                validate_responses(self.landing.read(self.feed, days), self.feed, limit)
            )
            runs = checked.select("run_id").distinct()
            other_days = (
                get_logged_days(self.warehouse, self.feed, runs) - days
                if self.feed.paginated
                else set()
            )
            if other_days:
                other_pages = of_runs(self.landing.read(self.feed, other_days), runs)
                checked = checked.unionByName(
                    store(validate_responses(other_pages, self.feed))
                )
            run_concurrently(
                self.warehouse.spark,
                partial(
                    self._store_records,
                    checked,
                    days,
                    other_days,
                    limit,
                    previous_entries,
                ),
                partial(set_rejects_aside, self.warehouse, self.feed, checked),
            )

    def _store_records(
        self,
        checked: DataFrame,
        days: set[date],
        other_days: set[date],
        limit: int | None,
        previous: DataFrame | None,
    ) -> None:
        run_results, loadable_records = select_loadable_records(checked, self.feed)
        incoming = incoming_from_records(loadable_records, self.feed)
        entries = build_run_log_entries(
            run_results, self.history.read(days | other_days), incoming
        )
        if other_days:
            incoming = _drop_stale_rows(incoming, self.history.read(other_days))
        with self.state.temporary_folder("entries", keep_on_error=True) as temp_dir:
            entries = materialize_to_parquet(
                (
                    entries
                    if previous is None
                    else _merge_insert_counts(entries, previous)
                ),
                temp_dir.path,
            )
            self.note.write_text(
                json.dumps(
                    {
                        "days": sorted(map(str, days)),
                        "limit": limit,
                        "entries": temp_dir.name,
                    }
                )
            )
            upsert(
                self.history,
                incoming,
                distinct_days(entries.filter(col("inserted") + col("updated") > 0)),
            )
            record_runs(self.warehouse, self.feed, entries, days | other_days)
            self.note.write_text("")


def _drop_stale_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming rows whose key already has a more recently fetched row in `existing`."""
    load_times = existing.select(*SNAPSHOT_KEY, col("loaded_at").alias("stored_at"))
    is_current = col("stored_at").isNull() | (col("stored_at") <= col("loaded_at"))
    return (
        incoming.join(load_times, SNAPSHOT_KEY, "left")
        .filter(is_current)
        .drop("stored_at")
    )


def _merge_insert_counts(entries: DataFrame, previous: DataFrame) -> DataFrame:
    total = col("inserted") + col("updated")
    inserted = least(greatest("inserted", "inserted_before"), total)
    joined = entries.join(
        previous.select(*RUN_KEY, col("inserted").alias("inserted_before")),
        RUN_KEY,
        "left",
    )
    return joined.withColumns({"inserted": inserted, "updated": total - inserted}).drop(
        "inserted_before"
    )


def ingest(
    warehouse: Warehouse,
    landing: LandingZone,
    feed: Feed,
    days: Days = None,
    limit: int | None = None,
) -> None:
    """Load a feed's landed responses for the given days, or backfill all days if `days` is None.

    Each response is parsed once, and only the date partitions that receive records are rewritten. A paginated run is
    validated together with its pages from previously ingested days. Use `limit` for a trial load of the first records
    of each array. A custom feed, such as `ARRAY.named("forum")`, loads into its own history with its name as the source.
    """
    landed_days = set(landing.days(feed))
    warehouse.add_feeds(feed)
    _BatchIngestor(warehouse, landing, feed).run(
        landed_days if days is None else landed_days.intersection(days), limit
    )


def split_records(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish and return a feed's valid and invalid records as two tables, without loading them into the history."""
    with working_table(
        validate_responses(deduplicate_responses(responses), feed)
    ) as checked:
        return (
            warehouse.publish(
                f"{feed.name}_valid_records", records.filter_valid_records(checked)
            ),
            warehouse.publish(
                f"{feed.name}_invalid_records", records.rejected(checked, feed)
            ),
        )
