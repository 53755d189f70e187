"""Tests for parsing stored payloads into staged columns."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from demandlens.feeds import ARRAY, PAGED
from demandlens.operators.staging import sightings, stage_snapshots
from demandlens.operators.tags import job_categories
from tests.support.rows import make_history_df, make_snapshot_row, collect_sorted_tuples


def test_salaries_are_exact_to_nine_decimal_places(spark):
    payload = (
        '{"min_salary": 12345678901234567.0000000005, "max_salary": "-0.1234567894"}'
    )
    staged_df = stage_snapshots(
        make_history_df(spark, [make_snapshot_row("paged", "1", 0, payload)]), PAGED
    )
    expected = (Decimal("12345678901234567.000000001"), Decimal("-0.123456789"))
    assert collect_sorted_tuples(staged_df, "min_salary", "max_salary") == [expected]


@pytest.mark.parametrize(
    "fields",
    [{"salary_min": "plenty"}, {"salary_max": [1]}, {"date": "2026-04-06T10:00:00"}],
)
def test_unparseable_value_fails_staging_and_is_null_in_analyses(spark, fields):
    history_df = make_history_df(
        spark, [make_snapshot_row("array", "culprit", 0, **fields)]
    )
    with pytest.raises(
        SparkRuntimeException, match="Unreadable .* culprit on 2026-04-06"
    ):
        stage_snapshots(history_df, ARRAY).collect()
    assert collect_sorted_tuples(sightings(history_df, "pay", "pub_date", keep=[])) == [
        (None, None)
    ]


def test_salary_parsing_accepts_only_numbers_and_decimal_strings(spark):
    salaries = [
        1e22,
        7,
        "+7.50",
        "1e3",
        " 12",
        "NaN",
        "Infinity",
        "",
        True,
        [1],
        {"a": 1},
    ]
    rows = [
        make_snapshot_row("array", f"{n:02}", 0, salary_max=salary, position="Kept")
        for n, salary in enumerate(salaries)
    ]
    staged_rows = collect_sorted_tuples(
        sightings(
            make_history_df(spark, rows), "max_salary", "title", keep=["source_job_id"]
        )
    )
    assert [row[1:] for row in staged_rows] == [
        (salary, "Kept") for salary in [1e22, 7, 7.5, *[None] * 8]
    ]


def test_pay_is_mean_of_positive_salary_bounds(spark):
    bounds = [(10, 20), (None, 20), ("30", 0), (-1, 0)]
    rows = [
        make_snapshot_row("paged", str(n), 0, min_salary=low, max_salary=high)
        for n, (low, high) in enumerate(bounds)
    ]
    staged_df = sightings(make_history_df(spark, rows), "pay")
    assert [
        pay for _, pay in collect_sorted_tuples(staged_df, "source_job_id", "pay")
    ] == [15, 20, 30, None]


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark):
    payload = (
        '{"title": "First", "categories": ["a"], "title": "Last", "categories": 3}'
    )
    staged_df = sightings(
        make_history_df(spark, [make_snapshot_row("paged", "1", 0, payload)]),
        "title",
        "categories",
    )
    assert collect_sorted_tuples(staged_df, "title", "categories") == [("Last", None)]


def test_bridge_table_trims_only_spaces_preserves_case_and_merges_feeds(spark):
    rows = [
        make_snapshot_row(
            "paged",
            "1",
            0,
            categories=[" Python ", "Python", "python", "", None, "\t", 404],
        ),
        make_snapshot_row("array", "1", 0, tags=["Python"]),
        make_snapshot_row("array", "2", 0, tags='["Python"]'),
    ]
    bridge_df = job_categories(make_history_df(spark, rows))
    assert collect_sorted_tuples(bridge_df, "source_job_id", "category") == [
        ("1", "\t"),
        ("1", "404"),
        ("1", "Python"),
        ("1", "python"),
    ]


def test_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="titel"):
        sightings(make_history_df(spark, []), "titel")
