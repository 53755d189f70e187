"""An offset-paginated source with a pluggable page fetcher."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct, transform

from demandlens.feeds import PAGED
from demandlens.functions import values
from demandlens.functions.documents import variant_field, variant_text
from demandlens.operators.joins import with_group_aggregates
from demandlens.operators.pagination import find_incomplete_runs, traverse_pages
from demandlens.operators.responses import deduplicate_responses, parse_responses
from demandlens.schemas import RESPONSE_KEY
from demandlens.scratch import materialize, scratch_path, materialize_to_parquet
from demandlens.sources.live import JobBoardClient


class PageFetcher(Protocol):
    """Fetches responses from a paginated source."""

    def fetch(self) -> DataFrame:
        """Return all responses, including failed attempts. Re-evaluating the result must not repeat any request."""


@dataclass(frozen=True)
class RecordedPageFetcher:
    """Replays recorded responses without network access. Attempts beyond the third are never used."""

    responses: DataFrame

    def fetch(self) -> DataFrame:
        return self.responses


@dataclass(frozen=True)
class LivePageFetcher:
    """Fetches pages from a live job board for each (run_id, snapshot_date) in `runs`."""

    board: JobBoardClient
    runs: DataFrame

    def fetch(self) -> DataFrame:
        return self.board.fetch_pages(self.runs)


@dataclass(frozen=True)
class PageScanResult:
    """The `records` from complete runs, and the `unfinished` runs with their missing offset."""

    records: DataFrame
    unfinished: DataFrame


def _serialize_record(element: Column) -> Column:
    record = element["record"]
    return struct(
        values.text(variant_field(record, "guid")).alias("guid"),
        variant_text(record).alias("record"),
    )


def scan_pages(fetcher: PageFetcher) -> PageScanResult:
    """Read every page of each run. Return valid and invalid records as JSON with their `record_offset` in the listing.

    Response bodies are parsed once and materialized in the shared scratch directory, which the result reads from.
    """
    parsed = parse_responses(deduplicate_responses(fetcher.fetch()), PAGED)
    path = scratch_path(parsed.sparkSession, "pages")
    responses = materialize_to_parquet(
        parsed.withColumn("records", transform("records", _serialize_record)), path
    )
    traversed = materialize(traverse_pages(responses.drop("records")))
    finished = with_group_aggregates(
        traversed, ["run_id"], ["response_id"], finished=F.max("is_last")
    ).filter("finished")
    pages = responses.join(
        finished.select(*RESPONSE_KEY, "advertised_total"), RESPONSE_KEY
    )
    records = pages.select(
        "*", posexplode("records").alias("position", "element")
    ).select(
        "run_id",
        (col("page_offset") + col("position")).alias("record_offset"),
        "response_id",
        "advertised_total",
        "element.*",
    )
    return PageScanResult(records, find_incomplete_runs(responses, traversed))
