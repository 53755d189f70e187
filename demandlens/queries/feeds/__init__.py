"""Queries for reading, validating and monitoring feed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from demandlens.analytics import feed_health
from demandlens.feeds import ARRAY, PAGED
from demandlens.functions.documents import variant_text
from demandlens.operators import records
from demandlens.operators.pagination import validate_runs, traverse_pages
from demandlens.operators.responses import (
    extract_feed_records,
    extract_records_with_limits,
)
from demandlens.plans.ingest import validate_responses, split_records
from demandlens.plans.notices import log_problems
from demandlens.queries.inputs import create_empty_warehouse
from demandlens.sources.dataset import Dataset, union_feeds
from demandlens.sources.paginated import RecordedPageFetcher, scan_pages

_RECORD_KEY = ["response_id", "record_position"]


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's JSON and its page's reported total, for all successful pages, traversed or not."""
    raw_records = extract_feed_records(Dataset(spark, data_dir).responses(PAGED), PAGED)
    return raw_records.select(
        *_RECORD_KEY,
        "run_id",
        "page_offset",
        "total_count",
        variant_text("record").alias("record"),
    )


def scan_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON of each record in the array feed's successful responses, excluding metadata entries."""
    raw_records = extract_feed_records(Dataset(spark, data_dir).responses(ARRAY), ARRAY)
    return raw_records.select(
        *_RECORD_KEY, "run_id", variant_text("record").alias("record")
    )


def scan_paginated_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from paged runs that can be read to completion, and log the incomplete runs."""
    scan = scan_pages(RecordedPageFetcher(Dataset(spark, data_dir).responses(PAGED)))
    warehouse = create_empty_warehouse(spark)
    incomplete_runs = warehouse.publish("unfinished_runs", scan.unfinished)
    log_problems(
        incomplete_runs,
        f"Runs that could not be finished, all listed in {warehouse.root.path}",
    )
    return scan.records


def normalize_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the paged feed's successful responses, normalized to 20 typed fields."""
    normalized = records.normalize(
        extract_feed_records(Dataset(spark, data_dir).responses(PAGED), PAGED), PAGED
    )
    return records.filter_valid_records(normalized).select(
        *_RECORD_KEY, "total_count", *PAGED.field_names
    )


def normalize_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the array feed's successful responses, normalized to 12 typed fields."""
    normalized = records.normalize(
        extract_feed_records(Dataset(spark, data_dir).responses(ARRAY), ARRAY), ARRAY
    )
    return records.filter_valid_records(normalized).select(
        *_RECORD_KEY, *ARRAY.field_names
    )


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each paged run can be loaded and, if not, the rejection reason."""
    responses = Dataset(spark, data_dir).responses(PAGED)
    traversed_pages = traverse_pages(
        records.summarize_responses(validate_responses(responses, PAGED), PAGED)
    )
    return validate_runs(responses, traversed_pages, PAGED).drop(
        "missing_offset", "days"
    )


def validate_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each array-feed record is accepted and which of its fields are invalid."""
    valid, invalid = split_records(
        create_empty_warehouse(spark), ARRAY, Dataset(spark, data_dir).responses(ARRAY)
    )
    rejected = invalid.select(
        *_RECORD_KEY, "raw_id", lit(False).alias("accepted"), "bad_fields"
    )
    return rejected.union(valid.select(*_RECORD_KEY, "guid", lit(True), array()))


def limit_feed_prefix(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (5, 0, -2)
) -> DataFrame:
    """Return the array-feed records a trial load would ingest under each limit. Limits apply before validation."""
    raw_records = extract_records_with_limits(
        Dataset(spark, data_dir).responses(ARRAY), ARRAY, limits
    )
    valid = records.filter_valid_records(records.normalize(raw_records, ARRAY))
    return valid.select(explode("limits").alias("feed_limit"), *_RECORD_KEY, "guid")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in each feed to detect new fields and type changes."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: feed_health.detect_schema_drift(data.responses(feed), feed)
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, retries and failures per feed and day."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: feed_health.fetch_health(data.responses(feed), feed)
    )
