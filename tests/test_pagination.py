"""Tests for page traversal and fetching pages from a job board API."""

import io
import json
from random import Random
from urllib.error import HTTPError

import pytest

from demandlens import schemas
from demandlens.feeds import ARRAY
from demandlens.operators.pagination import traverse_pages
from demandlens.operators.responses import extract_feed_records
from demandlens.sources import live
from demandlens.sources.live import Backoff, HttpEndpoint, JobBoardClient
from demandlens.sources.paginated import (
    LivePageFetcher,
    RecordedPageFetcher,
    scan_pages,
)
from tests.support.rows import (
    day,
    make_df,
    make_paged_response,
    make_paged_record,
    collect_sorted_tuples,
)

RESPONSES_SCHEMA = "run_id string, page_offset bigint, attempt int, response_id bigint, total_count bigint, record_count int"
NO_BACKOFF = Backoff(0, 0)


def reference_page_offsets(page_sizes, total_count):
    offset = 0
    while offset in page_sizes:
        yield offset
        if (
            page_sizes[offset] == 0
            or (offset := offset + page_sizes[offset]) >= total_count
        ):
            return


@pytest.mark.parametrize("block", [4, 1024])
def test_traversal_matches_sequential_pagination(spark, block):
    rng, rows, expected = Random(5), [], []
    for run_id in map(str, range(60)):
        total_count = rng.randint(0, 60)
        page_sizes = {
            offset: rng.choice([0, *[1, 2, 3, 9] * 12])
            for offset in range(60)
            if rng.random() < 0.97
        }
        rows += [
            (run_id, offset, 1, offset, total_count if offset == 0 else 1, size)
            for offset, size in page_sizes.items()
        ]
        expected += [
            (run_id, offset)
            for offset in reference_page_offsets(page_sizes, total_count)
        ]
    assert collect_sorted_tuples(
        traverse_pages(make_df(spark, rows, RESPONSES_SCHEMA), block),
        "run_id",
        "page_offset",
    ) == sorted(expected)


def test_traversal_of_long_run_skips_unreachable_pages(spark):
    responses = spark.range(100_000).selectExpr(
        "'long' AS run_id",
        "id * 10 AS page_offset",
        "1 AS attempt",
        "id AS response_id",
        "1000000L AS total_count",
        "20 AS record_count",
    )
    summary = traverse_pages(responses).selectExpr(
        "count(*)", "max(page_offset % 20)", "count_if(is_last)"
    )
    assert collect_sorted_tuples(summary) == [(50_000, 0, 1)]


def test_scan_preserves_raw_records_and_reports_incomplete_runs(spark):
    raw_records = [
        make_paged_record(7, extra={"a": [1.5, None]}),
        None,
        make_paged_record("p2"),
    ]
    rows = [
        make_paged_response("whole", 0, raw_records[:2], 3),
        make_paged_response("whole", 2, raw_records[2:], 3),
        make_paged_response("cut", 0, raw_records, 9),
    ]
    scan = scan_pages(
        RecordedPageFetcher(make_df(spark, rows, schemas.PAGED_RESPONSES_SCHEMA))
    )
    assert [
        json.loads(record)
        for _, record in collect_sorted_tuples(scan.records, "record_offset", "record")
    ] == raw_records
    assert collect_sorted_tuples(scan.unfinished) == [("cut", 3)]


def board(
    page_size_fn, total_count=45, fails=lambda offset, attempt: False, obeys_limit=True
):
    """Return a client for a fake job board that serves postings with IDs 0 to `total_count` - 1."""
    attempts = {}

    def endpoint(params):
        offset = params["offset"]
        attempts[offset] = attempts.get(offset, 0) + 1
        if fails(offset, attempts[offset]):
            return [(None, None), (429, "slow down"), (200, '{"jobs": [')][
                attempts[offset] % 3
            ]
        size = (
            min(page_size_fn(offset), params["limit"])
            if obeys_limit
            else page_size_fn(offset)
        )
        jobs = [
            {"guid": str(job_id)}
            for job_id in range(offset, min(offset + size, total_count))
        ]
        return 200, json.dumps({"jobs": jobs, "totalCount": total_count})

    return JobBoardClient(endpoint, pages_per_range=2, backoff=NO_BACKOFF)


def make_single_run_df(spark):
    return make_df(spark, [("run", day(0))], "run_id string, snapshot_date date")


@pytest.mark.parametrize(
    "live_board",
    [
        pytest.param(board(lambda offset: 20), id="capped pages"),
        pytest.param(
            board(lambda offset: 5 - offset % 3, fails=lambda _, attempt: attempt < 3),
            id="short and flaky",
        ),
        pytest.param(
            board(lambda offset: 7 if offset else 5, obeys_limit=False),
            id="ignores the limit",
        ),
    ],
)
def test_live_scan_reads_every_posting_once(spark, live_board):
    scan = scan_pages(LivePageFetcher(live_board, make_single_run_df(spark)))
    assert collect_sorted_tuples(scan.records, "record_offset", "guid") == [
        (offset, str(offset)) for offset in range(45)
    ]


def test_live_fetch_stops_retrying_page_after_three_attempts(spark):
    responses = board(
        lambda offset: 5, fails=lambda offset, _: offset == 20
    ).fetch_pages(make_single_run_df(spark))
    assert collect_sorted_tuples(responses.filter("page_offset = 20"), "attempt") == [
        (1,),
        (2,),
        (3,),
    ]
    scan = scan_pages(RecordedPageFetcher(responses))
    assert (
        collect_sorted_tuples(scan.records),
        collect_sorted_tuples(scan.unfinished),
    ) == ([], [("run", 20)])


def test_live_array_fetch_uses_single_request(spark):
    client = JobBoardClient(
        lambda params: (200, json.dumps([params, {"id": "1"}])), backoff=NO_BACKOFF
    )
    assert collect_sorted_tuples(
        extract_feed_records(client.fetch_arrays(make_single_run_df(spark)), ARRAY),
        "attempt",
        "record_position",
    ) == [(1, 1)]


def test_backoff_doubles_up_to_max_delay(monkeypatch):
    delays = []
    monkeypatch.setattr(live, "sleep", delays.append)
    for failure_count in range(1, 5):
        Backoff().wait(failure_count)
    assert delays == [2, 4, 8, 10]


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO(request.full_url.encode()),
        )

    def raise_timeout(request, timeout):
        raise TimeoutError

    endpoint = HttpEndpoint("https://board.example/api?section=a")
    monkeypatch.setattr(live, "urlopen", raise_http_error)
    assert endpoint({"offset": 5}) == (
        429,
        "https://board.example/api?section=a&offset=5",
    )
    monkeypatch.setattr(live, "urlopen", raise_timeout)
    assert endpoint({}) == (None, None)
