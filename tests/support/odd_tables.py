"""Small input tables covering as many edge cases as possible. All data, including malformed text, is synthetic."""

import json
from random import Random

from tests.support.rows import (
    ABSENT,
    KEYWORDS,
    make_response,
    make_array_record,
    make_timestamp,
    make_load_record,
    make_paged_response,
    make_paged_record,
    make_snapshot_row,
)

TAGS = [
    *(
        "Python",
        "python",
        " Python ",
        "Senior-Python-Developer",
        "Pyton",
        "pythöm",
        "\tPython",
        "python ",
    ),
    *(
        "JavaScript",
        "Java",
        "java script",
        "PostgreSQL",
        "sql",
        "nosql sql",
        "Machine-Learning",
        "machine learning",
    ),
    *(
        "blockchain",
        "AI",
        "\U0001d4b3ai",
        "\U0001f680ai",
        "ai2",
        "Artificial Intelligence",
        "C++",
        "c-plus-plus",
    ),
    *(
        "100%-Remote",
        "100 remote",
        "a_b",
        "axb",
        "R&D\\Lab",
        "it's",
        "other",
        "misc",
        "市场",
        "ZÉPHYR",
        "hr",
    ),
    *("", "   ", "\t", None, 404, True, 1.5, ["Python"], {"name": "Java"}),
]

EDGE_CASE_KEYWORDS = [
    *KEYWORDS,
    ("Python", "Python", "language"),
    ("Python", "PYTHON", "language"),
    ("SQL", "SQL", "database"),
    ("Neural Nets", "AI", "ml"),
    ("C++", "C-Plus-Plus", "language"),
    ('Remote, "fully"', "100%", "perk"),
    ("Snake", "a_b", "perk"),
    ("Lab", "D\\L", "perk"),
    ("Quote", "t's", "perk"),
    ("Zéphyr", "Zéphyr", "hosting"),
    (" Spaced\nname ", " script", "perk"),
    ("other", "misc", "perk"),
    ("Unused", "Fossil", "database"),
    (None, "hr", "perk"),
    ("Hollow", None, "perk"),
    ("Blank", "", "perk"),
    ("Groupless", "hr", ""),
    (None, None, None),
]

DESCRIPTIONS = [
    "<p>Python &amp; SQL</p>",
    "<a href=java>C++ and machine\nlearning</a>",
    "",
    None,
]
PUBLISH_TIMESTAMPS = [
    "2026-04-05T23:30:00-02:00",
    "2026-04-12T00:30:00.123456+05:30",
    "2026-03-31T00:00:00Z",
    None,
]
EXPIRY_TIMESTAMPS = [
    "2026-04-13T00:00:00Z",
    "2026-04-13T01:00:00+02:00",
    "1970-01-01T00:00:00Z",
    "soon",
]
MALFORMED_PAYLOADS = [
    '{"title": "cut',
    "[1, 2]",
    '"text"',
    "null",
    "",
    '{"title": "A"} trailing',
    "{'title': 'A'}",
    "{}",
]


def _make_payload(feed: str, rng: Random, job_number: int) -> dict:
    tags = rng.choice(
        [rng.sample(TAGS, rng.randint(1, 5))] * 12
        + [[], None, '["Python"]', {"a": "Java"}]
    )
    title = rng.choice(
        [f"Role {job_number}"] * 6 + ["Data  Engineer", " data engineer\t", "", None, 7]
    )
    company = rng.choice(
        [
            "Acme",
            "ACME ",
            "Acme",
            "Über\tWorks",
            "über works",
            f"Firm {job_number}",
            " ",
            None,
        ]
    )
    link = rng.choice(
        [f"https://apply.example/{job_number}"] * 3
        + [f"https://apply.example/{job_number % 5}", "", None]
    )
    min_salary = rng.choice(
        [None, 0, -5, "64000.50", 80000, 80000, rng.randrange(40, 140) * 1000]
    )
    max_salary = rng.choice([None, 0, 120000.25, rng.randrange(40, 140) * 1000])
    published_at = rng.choice(PUBLISH_TIMESTAMPS)
    if feed == "array":
        base_fields = {
            "position": title,
            "company": company,
            "apply_url": link,
            "url": f"https://board.example/{job_number}",
        }
        return base_fields | {
            "tags": tags,
            "salary_min": min_salary,
            "salary_max": max_salary,
            "date": published_at,
            "currency": "USD",
        }
    return {
        "title": title,
        "company_name": company,
        "application_link": link,
        "categories": tags,
        "min_salary": min_salary,
        "max_salary": max_salary,
        "currency": rng.choice(["USD"] * 8 + ["usd", None]),
        "salary_period": rng.choice(["annual"] * 8 + ["hourly", None]),
        "pub_date": published_at,
        "expiry_date": rng.choice(EXPIRY_TIMESTAMPS),
        "seniority": rng.choice(
            [["Senior"], ["Mid", "Mid", " Mid"], [], [None, ""], [3], "Senior"]
        ),
        "location_restrictions": rng.choice(
            [["Norvalia", "Westmarrow"], ["unspecified"], None]
        ),
        "timezone_restrictions": rng.choice(
            [[-3.5, 5.5, 5], ["2", None], [], ["UTC"], [99], "1"]
        ),
        "employment_type": rng.choice(["Permanent", "", None, 2]),
        "description_html": rng.choice(DESCRIPTIONS),
    }


def _snapshots(feed: str, day_offsets: list[int], rng: Random) -> list[dict]:
    rows = []
    for job_number in range(45):
        payload = _make_payload(feed, rng, job_number)
        for day_offset in sorted(
            rng.sample(day_offsets, rng.randint(1, len(day_offsets)))
        ):
            payload = (
                _make_payload(feed, rng, job_number) if rng.random() < 0.2 else payload
            )
            row = make_snapshot_row(
                feed,
                (
                    ["", "Job", "job", "job "][job_number]
                    if job_number < 4
                    else str(job_number)
                ),
                day_offset,
                payload,
            )
            rows.append(row | {"run_id": rng.choice([None, "", "r1", "r2"])})
    rows += [
        make_snapshot_row(feed, f"broken {index}", day_offsets[index], text)
        for index, text in enumerate(MALFORMED_PAYLOADS)
    ]
    for row in rng.sample(rows, 12):
        row["source"] = rng.choice(["mirror", "Paged", "trial"])
    for row in rows:
        if row["snapshot_date"] == make_timestamp(4).date() or rng.random() < 0.1:
            row["loaded_at"] = make_timestamp(30, 23.5)
    return rows


def _make_invalid_paged_records() -> list:
    overrides = [
        *(
            {"guid": 7},
            {"title": ABSENT},
            {"title": None},
            {"title": ABSENT, "Title": "Wrong case"},
        ),
        *(
            {"companyName": None, "company_name": "Stand-in"},
            {"employmentType": 2},
            {"currency": ["USD"]},
        ),
        *(
            {"categories": None},
            {"categories": ["a", None]},
            {"categories": ["a", 1]},
            {"seniority": "Senior"},
        ),
        *(
            {"minSalary": "1e3"},
            {"minSalary": True},
            {"minSalary": "12\n"},
            {"minSalary": "١٢"},
            {"maxSalary": ""},
        ),
        *(
            {"timezoneRestrictions": ["UTC+1"]},
            {"timezoneRestrictions": [1, None]},
            {"timezoneRestrictions": [[1]]},
        ),
        *(
            {"pubDate": "1781459499"},
            {"pubDate": ABSENT, "pub_date": 1},
            {"pubDate": 253402300800},
            {"pubDate": 1e30},
        ),
        {"expiryDate": "soon", "applicationLink": {}},
    ]
    return [make_paged_record(**override) for override in overrides] + [
        None,
        3,
        "text",
        [],
        {},
    ]


def _make_edge_case_paged_records() -> list[dict]:
    overrides = [
        {
            "companyName": ABSENT,
            "company_name": "Stand-in",
            "description_html": "<p>Stand-in</p>",
            "perks": {"a": [1]},
        },
        {"maxSalary": None, "max_salary": 5, "minSalary": 0, "expiryDate": 0},
        {"title": "", "categories": ["", " a ", " a "]},
        {
            "minSalary": "+72000.50",
            "maxSalary": 1e5,
            "timezoneRestrictions": ["5.5", -6, 0.25],
        },
        {"pubDate": 1773367674.5},
        {
            "pubDate": -1,
            "expiryDate": None,
            "categories": ["Python", "hr"],
            "excerpt": 'Line\n"quoted" \U0001f680',
        },
    ]
    return [
        make_paged_record(f"odd {index}", **override)
        for index, override in enumerate(overrides)
    ]


def _make_paged_responses() -> list[dict]:
    def make_jobs(*guids: str) -> list[dict]:
        return [
            make_paged_record(guid, title=f"{guid} at {index}", categories=["Java"])
            for index, guid in enumerate(guids)
        ]

    valid_body = json.dumps({"jobs": make_jobs("never"), "totalCount": 1})
    invalid_bodies = ["", "<html>", valid_body[:-3], valid_body + "}"]
    invalid_bodies += ["[]", '{"jobs": null, "totalCount": 1}', '{"jobs": []}']
    rows = [
        make_paged_response("short pages", 0, make_jobs("5", "n1"), 5),
        make_paged_response("short pages", 2, make_jobs("n1"), 99, hour=7),
        make_paged_response("short pages", 3, make_jobs("n2", "n3", "n2"), 1, on=1),
        make_paged_response("short pages", 1, [None], 5),
        make_paged_response("short pages", 6, [None], 5),
        make_paged_response("short pages", -2, make_jobs("before", "start"), 5),
        make_paged_response("retried", 0, None, None, body=None, http_status=None),
        make_paged_response(
            "retried", 0, make_jobs("never"), 1, attempt=2, http_status=429
        ),
        make_paged_response(
            "retried", 0, _make_edge_case_paged_records(), 9, attempt=3, on=25
        ),
        make_paged_response("retried", 4, [], 9, on=25),
        make_paged_response("retried", 4, make_jobs("never"), 9, on=25),
        make_paged_response("same time", 0, make_jobs("x", "5"), 2, http_status=299),
        make_paged_response("fourth attempt", 0, make_jobs("never"), 1, attempt=4),
        make_paged_response("hole", 0, make_jobs("never"), 3),
        make_paged_response("hole", 2, make_jobs("never"), 3),
        make_paged_response("no start", 1, make_jobs("never"), 2),
        make_paged_response("nothing listed", 0, [], 0),
        make_paged_response("negative total", 0, make_jobs("n4"), -1),
        make_paged_response("faulty", 0, _make_invalid_paged_records(), 1),
        make_paged_response("faulty and cut", 0, [make_paged_record(7)], 2),
        make_paged_response("text total", 0, make_jobs("never"), "1"),
        make_paged_response("fractional total", 0, make_jobs("never"), 1.5),
        *(
            make_paged_response("bad bodies", 0, None, None, body=body)
            for body in invalid_bodies
        ),
    ]
    return rows + rows[:3]


def _make_array_responses() -> list[dict]:
    overrides = [
        *(
            {"id": None},
            {"id": 12},
            {"id": True},
            {"slug": 3},
            {"url": ABSENT},
            {"location": None},
            {"company": None},
        ),
        *(
            {"tags": None},
            {"tags": [None]},
            {"tags": ["a", 3]},
            {"tags": "a, b"},
            {"salary_max": "negotiable"},
        ),
        *(
            {"date": "2026-02-30T00:00:00Z"},
            {"date": "yesterday"},
            {"date": "2026"},
            {"date": 1781459499},
        ),
        *(
            {"salary_min": False},
            {"salary_min": 0, "salary_max": "0"},
            {"salary_min": 0.0, "salary_max": "-1.5"},
        ),
        *(
            {"date": "2026-04-01T10:00:00"},
            {"date": "2026-04-01T10:00:00.000001-09:30", "guid": "ignored"},
        ),
        {
            "id": "",
            "position": "",
            "tags": ["Python", "", "Python"],
            "location": "Anywhere",
            "verified": True,
        },
    ]
    metadata = [{"notice": "Link back"}, {"guid": "no id"}, None, 3, "id", ["id"]]
    rows = [
        make_response(
            [
                *metadata[:3],
                *(
                    make_array_record(f"a{n}", **override)
                    for n, override in enumerate(overrides)
                ),
                *metadata[3:],
            ]
        ),
        make_response(
            [
                make_array_record("5", position="First"),
                make_array_record("5", position="Second", tags=["SQL"]),
            ],
            "twice",
        ),
        make_response([make_array_record("5", position="Earlier")], "earlier", hour=1),
        make_response([make_array_record("late", tags=["Java"])], "backfill", on=-3),
        make_response([], "empty"),
        make_response(None, "failed", http_status=None),
        make_response(
            [make_array_record("never")], "failed", attempt=2, http_status=500
        ),
        make_response('[{"id": "cut', "failed", attempt=3),
        make_response([make_array_record("never")], "failed", attempt=4),
        make_response({"id": "object"}, "wrong shape", on=1),
        make_response(json.dumps([make_array_record("never")]) + "]", "trailing", on=1),
    ]
    return rows + rows[:2]


def _make_load_records(rng: Random) -> list[dict]:
    rows = []
    for _ in range(80):
        feed = rng.choice(["paged", "paged", "array", "array", "forum", "Paged"])
        job_number = rng.randrange(38, 52)
        received_at = make_timestamp(
            rng.choice([7, 8, 22]), rng.choice([0, 0.5, 1, 23.999])
        )
        day_offset = rng.choice([None, 2, 7])
        run_id = rng.choice("abc")
        row = make_load_record(
            feed,
            str(job_number),
            day_offset,
            received_at,
            run_id,
            **_make_payload(feed, rng, job_number),
        )
        rows.append(row | {"source": rng.choice([feed, "mirror"])})
    rows.append(
        make_load_record("paged", "broken", 7, make_timestamp(7))
        | {"payload": "no JSON"}
    )
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    untagged_snapshots = [make_snapshot_row("paged", "6", 16)]
    revised_keywords = [
        ("Python 3", "Python", "language"),
        ("People", "hr", "perk"),
        ("", "a", "x"),
    ]
    return {
        "paged_snapshots": _snapshots("paged", [0, 1, 2, 4, 7, 8, 9, 13, 14, 15], rng)
        + untagged_snapshots,
        "array_snapshots": _snapshots("array", [1, 2, 3, 4, 7, 8, 13, 14], rng),
        "paged_responses": _make_paged_responses(),
        "array_responses": _make_array_responses(),
        "load_batches": _make_load_records(rng),
        "tech_keywords": EDGE_CASE_KEYWORDS,
        "draft_keywords": EDGE_CASE_KEYWORDS[2:6] + revised_keywords,
        "feed_sources": [
            ("paged", "Paged (100%s)", "https://paged.example", True),
            ("mirror", "Mirror", "https://mirror.example", False),
            ("array", "Array", "https://array.example", True),
            ("forum", "Forum", "https://forum.example", True),
        ],
    }
