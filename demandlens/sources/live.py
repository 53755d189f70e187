"""HTTP client for live job boards. Requests run on the executors, and each attempt is recorded as a row."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandlens import __version__, schemas
from demandlens.feeds import PAGED
from demandlens.operators.pagination import find_incomplete_runs, traverse_pages
from demandlens.operators.responses import MAX_ATTEMPTS, parse_responses
from demandlens.scratch import materialize

HttpResponse = tuple[int | None, str | None]
Endpoint = Callable[[Mapping[str, int]], HttpResponse]


@dataclass(frozen=True)
class HttpEndpoint:
    """Sends a GET request with query parameters. Returns (status, body), or (None, None) on a transport error."""

    url: str
    timeout_seconds: float = 30

    def __call__(self, params: Mapping[str, int]) -> HttpResponse:
        query = ("&" if "?" in self.url else "?") + urlencode(params) if params else ""
        request = Request(
            self.url + query, headers={"User-Agent": f"demandlens/{__version__}"}
        )
        try:
            try:
                response = urlopen(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff: the retry delay starts at `first_seconds` and doubles up to `max_seconds`."""

    first_seconds: float = 2
    max_seconds: float = 10

    def wait(self, failure_count: int) -> None:
        sleep(min(self.first_seconds * 2 ** (failure_count - 1), self.max_seconds))


def _count_elements(response: HttpResponse, paginated: bool) -> int | None:
    """Return the number of elements in a response, or None if the request should be retried."""
    status, body = response
    if status is None or not 200 <= status < 300:
        return None
    try:
        elements = json.loads(body)
        if paginated:
            elements = elements["jobs"] if type(elements["totalCount"]) is int else None
    except (ValueError, LookupError, TypeError):
        return None
    return len(elements) if isinstance(elements, list) else None


@dataclass(frozen=True)
class JobBoardClient:
    """Fetches from `endpoint` with at most `connections` concurrent requests and up to three attempts per request.

    Responses are checkpointed eagerly, so downstream steps and executor loss do not trigger further requests.
    """

    endpoint: Endpoint
    page_size: int = 100
    pages_per_range: int = 20
    connections: int = 8
    backoff: Backoff = Backoff()

    def fetch_arrays(self, runs: DataFrame) -> DataFrame:
        """Fetch a non-paginated board's JSON array for each (run_id, snapshot_date) and return all attempts."""
        null_offset = lit(None).cast("bigint")
        return self._fetch_ranges(
            runs.withColumns({"start": null_offset, "stop": null_offset})
        ).drop("page_offset")

    def fetch_pages(self, runs: DataFrame) -> DataFrame:
        """Fetch every page of a paginated board for each (run_id, snapshot_date) and return all attempts.

        The first page provides the total count, and the remaining offsets are split into ranges fetched in parallel.
        If a board ignores the page size, pagination can reach an offset no range requested; fetching resumes there.
        """
        runs = materialize(runs)
        responses = self._fetch_ranges(
            runs.withColumns({"start": lit(0), "stop": lit(1)})
        )
        while not (
            ranges := materialize(self._ranges_to_go(runs, responses))
        ).isEmpty():
            responses = materialize(responses.unionByName(self._fetch_ranges(ranges)))
        return responses

    def _ranges_to_go(self, runs: DataFrame, responses: DataFrame) -> DataFrame:
        traversed = materialize(
            traverse_pages(parse_responses(responses, PAGED).drop("records"))
        )
        requested = responses.select(
            "run_id", col("page_offset").alias("missing_offset")
        )
        pending_runs = find_incomplete_runs(runs, traversed).join(
            requested, ["run_id", "missing_offset"], "left_anti"
        )
        first_pages = traversed.where(col("page_offset") == 0)
        start = col("missing_offset")
        total = col("advertised_total")
        is_second_page = start == col("record_count")
        length = when(is_second_page, start * self.pages_per_range).otherwise(total)
        return (
            pending_runs.join(first_pages, "run_id")
            .withColumn("start", explode(sequence(start, total - 1, length)))
            .select(
                "run_id",
                "snapshot_date",
                "start",
                least(col("start") + length, total).alias("stop"),
                total,
            )
        )

    def _fetch_ranges(self, ranges: DataFrame) -> DataFrame:
        schema = StructType(
            StructType.fromDDL(schemas.PAGED_RESPONSES_SCHEMA).fields[1:]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for attempts in self._read_range(
                        row["start"], row["stop"], row.get("advertised_total")
                    ):
                        yield pa.RecordBatch.from_pylist(
                            [row | attempt for attempt in attempts], arrow_schema
                        )

        responses = ranges.repartition(self.connections, "run_id", "start").mapInArrow(
            fetch_partition, schema
        )
        response_id = xxhash64("run_id", "page_offset", "attempt", "fetched_at").alias(
            "response_id"
        )
        return materialize(responses.select(response_id, "*"))

    def _read_range(
        self, offset: int | None, stop: int | None, total: int | None
    ) -> Iterator[list[dict]]:
        """Yield the attempts for each page in a range. Requests are capped at `stop` if another range follows."""
        if offset is None:
            yield self._request({})[0]
            return
        has_next_range = total is not None and stop < total
        while offset < stop:
            limit = (
                min(self.page_size, stop - offset) if has_next_range else self.page_size
            )
            attempts, element_count = self._request({"offset": offset, "limit": limit})
            yield attempts
            if not element_count:
                return
            offset += element_count

    def _request(self, params: Mapping[str, int]) -> tuple[list[dict], int | None]:
        """Send a request with retries. Return the attempts and the element count (None if every attempt failed)."""
        attempts = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempts:
                self.backoff.wait(len(attempts))
            status, body = response = self.endpoint(params)
            attempts.append(
                {
                    "fetched_at": datetime.now(UTC),
                    "page_offset": params.get("offset"),
                    "attempt": attempt,
                    "http_status": status,
                    "body": body,
                }
            )
            if (
                element_count := _count_elements(response, paginated=bool(params))
            ) is not None:
                return attempts, element_count
        return attempts, None
