"""Query tests with small inputs and hand-computed results: ties, missing days, window boundaries and IDs shared across feeds."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from demandlens.queries.catalog import all_queries
from tests.support.rows import (
    KEYWORDS,
    make_response,
    day,
    make_timestamp,
    make_load_record,
    make_paged_response,
    make_snapshot_row,
    collect_sorted_tuples,
    write_dataset,
)


class Example(NamedTuple):
    """A query test case: input rows and the `expected` values of `columns` after filtering the result by `where`."""

    sightings: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"
    tables: dict[str, list] | None = None


def make_paged_posting(job_id, day_offset, *tags, **fields):
    return make_snapshot_row(
        "paged", str(job_id), day_offset, categories=tags, **fields
    )


def make_array_posting(job_id, day_offset, *tags, **fields):
    return make_snapshot_row("array", str(job_id), day_offset, tags=tags, **fields)


def make_salaried_posting(job_id, day_offset, pay, *tags):
    return make_paged_posting(
        job_id,
        day_offset,
        *tags,
        min_salary=pay,
        currency="USD",
        salary_period="annual",
    )


def make_daily_postings(counts_by_day, *tags):
    """Build the given number of paged-feed postings for each day offset."""
    return [
        make_paged_posting(f"{tags} {n}", day_offset, *tags)
        for day_offset, count in counts_by_day.items()
        for n in range(count)
    ]


DUPLICATED_RESPONSE = make_paged_response(
    "run", 0, [{"guid": "a", "company_name": 1}, {"guid": None}, {}, 7], 4
)
# Synthetic malformed payloads: complete JSON values followed by trailing data.
PAYLOADS_WITH_TRAILING_DATA = [
    '{"title":"T","categories":["python"]}' + suffix
    for suffix in (',"x":1', ",{}", ',{}],"x":[{}', "]}")
]

EXAMPLES = {
    "scan_paged_feed": Example(
        [],
        "run_id",
        [("whole",)],
        tables={
            "paged_responses": [
                make_paged_response("whole", 0, [{"guid": "a"}], 1),
                make_paged_response(
                    "cut",
                    0,
                    [],
                    0,
                    body='{"jobs":[{"guid":"a"}],"totalCount":1},"error":"cut"',
                ),
            ]
        },
    ),
    "scan_array_feed": Example(
        [],
        "run_id",
        [(" ",)],
        tables={
            "array_responses": [
                make_response('[{"id":"a"}]' + suffix, suffix)
                for suffix in (" ", ',"x":1', ",[]", "]}")
            ]
        },
    ),
    "stage_paged_feed": Example(
        [
            make_snapshot_row("paged", str(n), 0, payload)
            for n, payload in enumerate(PAYLOADS_WITH_TRAILING_DATA)
        ]
        + [
            make_paged_posting(job_id, 0, 2.0, title={"b": 1, "a": 2}, seniority=level)
            for job_id, level in [("fit", []), ("misfit", 5)]
        ],
        "title categories",
        [(None, None)] * 4 + [('{"b":1,"a":2}', ["2.0"])] * 2,
    ),
    "stage_array_feed": Example(
        [
            make_snapshot_row("array", "fit", 0, position=2.0, tags=[]),
            make_snapshot_row("array", "misfit", 0, position=2.0, tags="x"),
        ],
        "title categories",
        [("2.0", None), ("2.0", [])],
    ),
    "job_categories": Example(
        [
            make_paged_posting("whole", 0, "python"),
            *(
                make_snapshot_row("paged", str(n), 0, payload)
                for n, payload in enumerate(PAYLOADS_WITH_TRAILING_DATA)
            ),
        ],
        "source_job_id",
        [("whole",)],
    ),
    "feed_schema_drift": Example(
        [],
        "feed field json_type records share last_seen declared",
        [
            ("array", "id", "number", 2, 1.0, day(3), True),
            ("paged", "company_name", "number", 1, 1 / 3, day(0), False),
            ("paged", "guid", "null", 1, 1 / 3, day(0), True),
            ("paged", "guid", "string", 1, 1 / 3, day(0), True),
        ],
        tables={
            "paged_responses": [DUPLICATED_RESPONSE, DUPLICATED_RESPONSE],
            "array_responses": [
                make_response(
                    [{"notice": ""}, {"id": 1}], f"run {day_offset}", day_offset
                )
                for day_offset in (0, 3)
            ],
        },
    ),
    "fetch_health": Example(
        [],
        "responses requests timeouts throttled bad_responses retried_requests failed_requests",
        [(6, 4, 1, 1, 4, 2, 2)],
        tables={
            "paged_responses": [
                *[DUPLICATED_RESPONSE] * 2,
                make_paged_response("run", 4, [], 0, http_status=None, body=None),
                make_paged_response("run", 4, [], 0, attempt=2, http_status=429),
                make_paged_response("run", 4, [], 0, attempt=3, http_status=299),
                make_paged_response("run", 8, [], 0, attempt=4),
                make_paged_response("other", 0, [], 0, http_status=300),
            ]
        },
    ),
    "snapshot_row_counts": Example(
        [
            make_paged_posting(n, 0)
            | {"run_id": run_id, "loaded_at": make_timestamp(0, n)}
            for n, run_id in enumerate(["r", "r", "s", None])
        ]
        + [make_array_posting(0, 0) | {"source": "paged"}],
        "feed source row_count runs last_loaded_at",
        [
            ("array", "paged", 1, 0, make_timestamp(0)),
            ("paged", "paged", 4, 2, make_timestamp(0, 3)),
        ],
    ),
    "snapshot_gaps": Example(
        [
            make_paged_posting(n, 0) | {"loaded_at": make_timestamp(0, hour)}
            for n, hour in enumerate([23.99, 24])
        ]
        + [make_array_posting(0, 2) | {"loaded_at": make_timestamp(3, 0)}],
        "feed snapshot_date late_rows status stale_days",
        [
            ("array", day(0), 0, "missing", None),
            ("array", day(1), 0, "missing", None),
            ("array", day(2), 1, "late", 0),
            ("paged", day(0), 1, "ok", 0),
            ("paged", day(1), 0, "missing", 1),
            ("paged", day(2), 0, "missing", 2),
        ],
    ),
    "volume_anomalies": Example(
        make_daily_postings(dict(enumerate([10] * 7 + [15, 16, 0, 5]))),
        "snapshot_date baseline score label",
        [
            (day(6), None, None, "unscored"),
            (day(7), 10, 5 / 1.4826, "normal"),
            (day(8), 10, 6 / 1.4826, "spike"),
            (day(9), 10, -10 / 1.4826, "collapse"),
            (day(10), 10, -5 / 1.4826, "normal"),
        ],
        f"snapshot_date >= '{day(6)}'",
    ),
    "audit_raw_constraints": Example(
        [make_paged_posting("a", 0), make_array_posting("a", 0)],
        "feed scope check_name failures",
        [
            ("array", "appended", "snapshot_date", 2),
            ("paged", "appended", "unique_key", 1),
        ],
        "NOT passed",
        {
            "load_batches": [make_load_record("paged", "a", 0, make_timestamp(0))] * 2
            + [make_load_record("array", "a", None, make_timestamp(0))] * 2
        },
    ),
    "group_demand_history": Example(
        [
            make_paged_posting("a", 0, "Python", "Java", "hr"),
            make_array_posting("a", 0, "Python", "AI"),
            make_paged_posting("b", 0, "AI", "Postgre"),
        ],
        "position tech_group mentions jobs share",
        [(1, "language", 2, 1, 0.4), (2, "ml", 2, 2, 0.4), (3, "database", 1, 1, 0.2)],
    ),
    "rank_latest_demand": Example(
        [
            make_paged_posting("a", 0, "SQL"),
            make_paged_posting("a", 1, "Python", "Java"),
            make_array_posting("b", 1, "Python"),
            make_paged_posting("a", 2),
        ],
        "position technology job_count",
        [(1, "Python", 2), (2, "Java", 1)],
    ),
    "demand_trend": Example(
        make_daily_postings({0: 2, 6: 4, 7: 3, 8: 5}, "Python")
        + make_daily_postings({1: 1}, "hr"),
        "snapshot_date job_count average_7d count_week_ago change_percent",
        [
            (day(0), 2, 2, None, None),
            (day(1), 0, 1, None, None),
            (day(6), 4, 2, None, None),
            (day(7), 3, 7 / 3, 2, 50),
            (day(8), 5, 4, 0, None),
        ],
    ),
    "demand_movers": Example(
        [
            make_paged_posting(
                n, day_offset, "SQL", "Python" if n <= day_offset else "Java"
            )
            for day_offset in (0, 1, 3)
            for n in range(4)
        ]
        + [
            make_array_posting(job_id, day_offset)
            for day_offset in range(4)
            for job_id in (0, "untagged")
        ],
        "technology days mean_share slope correlation direction",
        [
            ("Java", 3, 1 / 3, -0.2, -1.0, "falling"),
            ("Python", 3, 7 / 15, 0.2, 1.0, "rising"),
            ("SQL", 3, 0.8, 0.0, None, "flat"),
        ],
    ),
    "demand_change_breakdown": Example(
        [make_paged_posting("back", day_offset, "SQL") for day_offset in (0, 2)]
        + [
            make_paged_posting("lost", 0, "SQL"),
            make_paged_posting("new", 2, "SQL"),
            make_paged_posting("shared", 0, "SQL"),
            make_array_posting("gone", 0, "SQL"),
        ]
        + [make_array_posting("shared", day_offset, "SQL") for day_offset in (1, 2)]
        + [
            make_array_posting("edited", 0, "SQL"),
            make_array_posting("edited", 1),
            make_array_posting("edited", 2, "SQL"),
        ],
        "snapshot_date previous_count job_count kept listed tagged delisted untagged feed_missing feed_resumed",
        [
            (day(0), 0, 5, 0, 5, 0, 0, 0, 0, 0),
            (day(1), 5, 1, 1, 0, 0, 1, 1, 2, 0),
            (day(2), 1, 4, 1, 1, 1, 0, 0, 0, 1),
        ],
    ),
    "weekly_demand_rollup": Example(
        [
            make_paged_posting("a", 0, "SQL"),
            make_array_posting("a", 6, "Java"),
            make_paged_posting("b", 6, "SQL"),
            make_paged_posting("c", 6),
            make_paged_posting("b", 7, "hr"),
        ],
        "week_start level tech_group technology job_count",
        [
            (day(0), "group", "language", "all", 2),
            (day(0), "technology", "language", "Java", 1),
            (day(0), "technology", "language", "SQL", 2),
            (day(0), "total", "all", "all", 2),
            (day(7), "group", "other", "all", 1),
            (day(7), "technology", "other", "other", 1),
            (day(7), "total", "all", "all", 1),
        ],
    ),
    "demand_by_feed": Example(
        [
            make_paged_posting("a", 0, "SQL", "Java"),
            make_array_posting("a", 0, "sql"),
            make_array_posting("A", 0, "sql"),
        ],
        "technology job_count paged_count array_count shared_ids",
        [("Java", 1, 1, 0, 0), ("SQL", 2, 1, 2, 1)],
    ),
    "demand_by_segment": Example(
        [
            make_paged_posting("a", 0, "SQL", seniority=["Old"]),
            make_paged_posting(
                "a",
                1,
                "SQL",
                seniority=["Mid", "Mid", " Mid"],
                employment_type="Contract",
            ),
            make_paged_posting(
                "b",
                0,
                "SQL",
                seniority=["Mid"],
                location_restrictions=["", None],
                employment_type="",
            ),
            make_array_posting("c", 0, "SQL"),
        ],
        "dimension segment postings share",
        [
            ("employment_type", "Contract", 1, 0.5),
            ("employment_type", "unspecified", 1, 0.5),
            ("location", "unspecified", 2, 1),
            ("seniority", " Mid", 1, 0.5),
            ("seniority", "Mid", 2, 1),
        ],
    ),
    "timezone_coverage": Example(
        [
            make_paged_posting(n, 0, "SQL", timezone_restrictions=utc_offsets)
            for n, utc_offsets in enumerate([[5.5, -3.5], [5.5, 6], [6], []])
        ],
        "utc_offset postings share",
        [(-4, 1, 0.25), (-3.5, 2, 0.5), (5, 1, 0.25), (5.5, 3, 0.75), (6, 3, 0.75)],
        "utc_offset BETWEEN -4 AND -3.1 OR utc_offset BETWEEN 5 AND 6",
    ),
    "unexpired_demand": Example(
        [
            make_paged_posting(
                "edge",
                0,
                "SQL",
                pub_date=make_timestamp(-6, 0).isoformat(),
                expiry_date=make_timestamp(0, 0).isoformat(),
            ),
            make_paged_posting(
                "beyond",
                0,
                "Java",
                pub_date=make_timestamp(-7, 23.9).isoformat(),
                expiry_date=make_timestamp(-1, 23.9).isoformat(),
            ),
            make_paged_posting(
                "shared",
                0,
                "Python",
                pub_date="soon",
                expiry_date="1970-01-01T00:00:00Z",
            ),
            make_array_posting(
                "shared", 0, "Python", date=make_timestamp(1, 0).isoformat()
            ),
        ],
        "technology job_count unexpired_count fresh_count",
        [("Java", 1, 0, 0), ("Python", 1, 1, 0), ("SQL", 1, 1, 1)],
    ),
    "tech_cooccurrence": Example(
        [
            make_paged_posting("a", 0, "JavaScript"),
            make_array_posting("a", 0, "Java", "SQL"),
            make_paged_posting("b", 0, "SQL"),
            make_paged_posting("c", 0, "hr"),
        ],
        "technology_a technology_b postings postings_a postings_b lift jaccard",
        [
            ("Java", "JavaScript", 1, 2, 1, 1.5, 0.5),
            ("Java", "SQL", 1, 2, 2, 0.75, 1 / 3),
        ],
    ),
    "frequent_tech_stacks": Example(
        make_daily_postings({0: 3}, "SQL", "Python", "Java")
        + make_daily_postings({0: 1}, "SQL", "Python")
        + make_daily_postings({0: 396}, "AI")
        + make_daily_postings({0: 9}, "hr"),
        "stack stack_size postings support",
        [("Python | SQL", 2, 4, 0.01)],
    ),
    "posting_versions": Example(
        [
            make_paged_posting(
                "a", 0, 2.0, {"b": 1, "a": 2}, title="A", min_salary=100
            ),
            make_paged_posting(
                "a", 3, {"b": 1, "a": 2}, 2.0, 2.0, title="A", min_salary="100"
            ),
            make_paged_posting(
                "a", 4, 2.0, {"b": 1, "a": 2}, title="a", min_salary=100
            ),
            make_paged_posting(
                "a", 5, 2.0, {"b": 1, "a": 2}, title="A", min_salary=100
            ),
        ],
        "version valid_from valid_to sightings title",
        [
            (1, day(0), day(4), 2, "A"),
            (2, day(4), day(5), 1, "a"),
            (3, day(5), None, 1, "A"),
        ],
    ),
    "daily_posting_flow": Example(
        [
            make_paged_posting(job_id, day_offset)
            for day_offset, job_ids in {0: "ab", 2: "ac", 3: "bc"}.items()
            for job_id in job_ids
        ]
        + [make_array_posting("c", 1)],
        "snapshot_date previous_date listed added continued returned removed",
        [
            (day(0), None, 2, 2, 0, 0, 0),
            (day(2), day(0), 2, 1, 1, 0, 1),
            (day(3), day(2), 2, 0, 1, 1, 1),
        ],
        "feed = 'paged'",
    ),
    "posting_survival": Example(
        [
            make_paged_posting(job_id, day_offset, "SQL")
            for job_id, day_offsets in {"a": [0], "b": [0, 2], "c": [0, 5]}.items()
            for day_offset in day_offsets
        ]
        + [make_array_posting("a", 1, "SQL")],
        "duration_days at_risk closed still_open survival",
        [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (6, 1, 0, 1, 0.375)],
    ),
    "top_companies_by_technology": Example(
        [
            make_paged_posting(n, 0, "SQL", company_name=name)
            for n, name in enumerate(["Z  z", " z Z", *"fedcba", " ", None])
        ],
        "position company postings share",
        [
            (1, "z z", 2, 0.25),
            (2, "a", 1, 0.125),
            (3, "b", 1, 0.125),
            (4, "c", 1, 0.125),
            (5, "d", 1, 0.125),
        ],
    ),
    "technology_adoption": Example(
        [
            *(
                make_paged_posting(n, day_offset, "SQL", company_name="Steady")
                for n, day_offset in enumerate([0, 6, 7])
            ),
            make_paged_posting("before", 6, "hr", company_name="Convert"),
            make_array_posting("after", 7, "SQL", company="CONVERT"),
            make_paged_posting("first", 13, "SQL", company_name="Fresh"),
        ],
        "week_start companies adopters newcomers",
        [(day(0), 1, 0, 1), (day(7), 3, 1, 1)],
    ),
    "deduplicated_demand": Example(
        [
            make_paged_posting("a", 0, "SQL", company_name="Acme", title="Dev"),
            make_paged_posting(
                "b",
                0,
                "SQL",
                company_name="ACME ",
                title="dev",
                application_link="link",
            ),
            make_array_posting("c", 0, "SQL", apply_url="link"),
            make_paged_posting("shared", 0, "Java", application_link=""),
            make_array_posting("shared", 0, "Java", apply_url=""),
        ],
        "technology job_count distinct_jobs",
        [("Java", 1, 2), ("SQL", 3, 1)],
    ),
    "feed_overlap": Example(
        [make_paged_posting(link, 1, "SQL", application_link=link) for link in "abcd"]
        + [
            make_array_posting(f"x{link}", day_offset, "SQL", apply_url=link)
            for link, day_offset in {"a": 2, "b": 1, "e": 0}.items()
        ],
        "jobs paged_only array_only shared paged_first array_first estimated_jobs",
        [(5, 2, 1, 2, 1, 0, 5 * 4 / 3 - 1)],
    ),
    "reposting_companies": Example(
        [
            make_paged_posting(day_offset, day_offset, company_name="Acme", title=title)
            for day_offset, title in {0: "Dev", 4: "dev", 9: "Ops"}.items()
        ]
        + [
            make_array_posting("a", 20, company="Acme", position="Dev"),
            make_paged_posting("b", 0, company_name="Once", title="Dev"),
        ],
        "company postings reposts repost_share longest_days",
        [("acme", 4, 1, 0.25, 5)],
    ),
    "salary_by_technology": Example(
        [
            make_salaried_posting(n, 0, pay, "SQL")
            for n, pay in enumerate([10, 20, 40, 130, 0])
        ]
        + [make_array_posting(0, 0, "SQL", salary_min=1, salary_max=4)],
        "currency postings with_pay mean_pay p25 median_pay p75",
        [("USD", 5, 4, 50, 17.5, 30, 62.5), ("unknown", 1, 1, 2.5, 2.5, 2.5, 2.5)],
    ),
    "salary_trend": Example(
        [
            make_salaried_posting("a", day_offset, pay, "SQL")
            for day_offset, pay in {0: 999, 6: 100, 7: 165, 21: 50}.items()
        ]
        + [
            make_salaried_posting("b", day_offset, pay, "SQL")
            for day_offset, pay in {0: 200, 7: 999, 8: None}.items()
        ],
        "week_start postings median_pay change_percent",
        [(day(0), 2, 150, None), (day(7), 1, 165, 10.0), (day(21), 1, 50, None)],
    ),
    "salary_significance": Example(
        [make_salaried_posting(n, 0, 1e9, "SQL") for n in range(6)]
        + [make_salaried_posting(f"low {n}", 0, 50 + n) for n in range(6)],
        "mean_without t_statistic degrees_of_freedom p_value",
        [(52.5, (1e9 - 52.5) / (3.5 / 6) ** 0.5, 5.0, 1e-12)],
    ),
    "salary_quality_audit": Example(
        [make_paged_posting(pay, 0, min_salary=pay) for pay in (9, 10, 100, 1000, 1001)]
        + [
            make_paged_posting("swapped", 0, min_salary=120, max_salary=80),
            make_paged_posting("zero", 0, min_salary=100, max_salary=0),
        ],
        "source_job_id median_pay issues",
        [
            ("1001", 100, ["too_high"]),
            ("9", 100, ["too_low"]),
            ("swapped", 100, ["swapped"]),
            ("zero", 100, ["not_positive"]),
        ],
    ),
    "unmatched_tag_ranking": Example(
        [
            make_paged_posting("a", 0, "HR", "hr", "b", "SQL"),
            make_paged_posting("a", 2, "hr", "b", "\t"),
            make_array_posting("a", 1, "Hr"),
        ],
        "position tag postings sightings first_seen last_seen",
        [
            (1, "hr", 2, 3, day(0), day(2)),
            (2, "\t", 1, 1, day(2), day(2)),
            (3, "b", 1, 2, day(0), day(2)),
        ],
    ),
    "keyword_match_audit": Example(
        [
            make_paged_posting("a", 0, "Retail"),
            make_paged_posting("a", 1, "gen-AI"),
            make_array_posting("a", 0, "retail", "ai2"),
        ],
        "keyword matched_tags postings embedded_postings",
        [("AI", 3, 2, 1), ("SQL", 0, 0, 0)],
        "keyword IN ('AI', 'SQL')",
    ),
    "untagged_mentions": Example(
        [
            make_paged_posting(
                "nurse", 0, title="Nurse", description_html="We go the extra mile"
            ),
            make_paged_posting("tagged", 0, "golang", title="Go Developer"),
            make_paged_posting("silent", 0, "golang", title="Google Developer"),
            make_array_posting("untagged", 0, description="<b>GOLANG</b>"),
        ],
        "technology tagged named named_untagged tag_recall",
        [("Go", 2, 2, 1, 0.5)],
        tables={"tech_keywords": [("Go", "Golang", "language")]},
    ),
    "dictionary_change_impact": Example(
        [
            make_paged_posting("a", 0, "old", "same"),
            make_array_posting("b", 0, "new"),
            make_paged_posting("both", 0, "old"),
            make_array_posting("both", 0, "new"),
        ],
        "technology count_before count_after gained lost",
        [("T", 2, 2, 1, 1), ("other", 2, 2, 1, 1)],
        tables={
            "tech_keywords": [("T", "old", "g"), ("U", "same", "g")],
            "draft_keywords": [("T", "NEW", "g"), ("U", "same", "g"), ("V", "", "g")],
        },
    ),
    "onboard_registered_sources": Example(
        [
            make_paged_posting("a", 0, "SQL") | {"source": "Forum/EU"},
            make_array_posting("b", 1, "Java"),
        ],
        "feed inserted updated feed_mentions mentions attribution",
        [
            ("Forum/EU", 1, 1, 2, 2, "Data from Forum, EU (https://forum.example)"),
            ("array", 1, 0, 0, 2, None),
            ("idle", 0, 0, 0, 2, 'Data from "Idle" ()'),
            ("paged", 0, 0, 1, 2, None),
        ],
        tables={
            "feed_sources": [
                ("Forum/EU", "Forum, EU", "https://forum.example", True),
                ("idle", '"Idle"', "", False),
            ],
            "load_batches": [
                *[
                    make_load_record(
                        "paged", "a", 0, make_timestamp(0, 2), categories=["SQL", "hr"]
                    )
                    | {"source": "Forum/EU"}
                ]
                * 2,
                make_load_record(
                    "paged", "a", None, make_timestamp(0, 1), categories=["Java"]
                )
                | {"source": "Forum/EU"},
                make_load_record("array", "c", 0, make_timestamp(0))
                | {"source": "Forum/EU"},
                make_load_record("idle", "d", 5, make_timestamp(5)),
            ],
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name."""

    def run_example(name, data_dir):
        example = EXAMPLES[name]
        tables = defaultdict(list, tech_keywords=KEYWORDS)
        for row in example.sightings:
            tables[f"{row['feed']}_snapshots"].append(row)
        result_df = all_queries()[name](
            spark, write_dataset(data_dir, **(tables | (example.tables or {})))
        )
        return collect_sorted_tuples(
            result_df.filter(example.where), *example.columns.split()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in EXAMPLES[name].expected
    ]
    assert results[name].result() == expected
