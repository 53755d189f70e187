"""Tests for record-level normalization and validation in the paged and array feeds."""

from datetime import UTC, datetime

import pytest

from demandlens.feeds import ARRAY, PAGED
from demandlens.operators import records
from demandlens.operators.responses import extract_feed_records, parse_responses
from demandlens.sources.dataset import response_schema
from tests.support.rows import (
    ABSENT,
    make_response,
    make_array_record,
    collect_dicts,
    make_df,
    make_paged_response,
    make_paged_record,
    collect_sorted_tuples,
)


def normalize_elements(spark, feed, elements, limit=None):
    response = (
        make_paged_response("run", 0, elements, len(elements))
        if feed.paginated
        else make_response(elements)
    )
    return records.normalize(
        extract_feed_records(
            make_df(spark, [response], response_schema(feed)), feed, limit
        ),
        feed,
    )


def collect_accepted_records(spark, feed, *elements):
    return collect_dicts(
        records.filter_valid_records(
            normalize_elements(spark, feed, list(elements))
        ).orderBy("record_position")
    )


def collect_invalid_fields(spark, feed, *elements):
    validation_df = records.get_validation_results(
        normalize_elements(spark, feed, list(elements)), feed
    )
    return [
        fields
        for _, fields in collect_sorted_tuples(
            validation_df, "record_position", "bad_fields"
        )
    ]


def test_paged_record_fields_are_renamed_and_cast(spark):
    raw_record = make_paged_record(
        employmentType="Contractor",
        minSalary=80,
        maxSalary="120.5",
        categories=["QA", "", "QA"],
        timezoneRestrictions=[1, 5.5, "-3"],
        description="<p>Text</p>",
        expiryDate=1786643498.25,
        unknownKey=1,
    )
    (row,) = collect_accepted_records(spark, PAGED, raw_record)
    assert (row["company_name"], row["employment_type"]) == (
        "Example Works",
        "Contractor",
    )
    assert (row["min_salary"], row["max_salary"]) == (80.0, 120.5)
    assert (row["categories"], row["timezone_restrictions"]) == (
        ["QA", "", "QA"],
        [1.0, 5.5, -3.0],
    )
    assert row["description_html"] == "<p>Text</p>"
    assert row["pub_date"] == datetime(2026, 6, 14, 17, 51, 39, tzinfo=UTC)
    assert row["expiry_date"] == datetime(2026, 8, 13, 17, 51, 38, 250_000, tzinfo=UTC)
    assert "unknownKey" not in row


def test_missing_paged_fields_use_defaults_and_zeros_are_preserved(spark):
    default_row, zero_row = collect_accepted_records(
        spark,
        PAGED,
        make_paged_record(),
        make_paged_record(minSalary=0, maxSalary=None, expiryDate=0),
    )
    assert (default_row["seniority"], default_row["timezone_restrictions"]) == ([], [])
    assert (
        default_row["min_salary"],
        default_row["currency"],
        default_row["expiry_date"],
    ) == (None, None, None)
    assert (zero_row["min_salary"], zero_row["max_salary"]) == (0.0, None)
    assert zero_row["expiry_date"] == datetime(1970, 1, 1, tzinfo=UTC)


def test_falls_back_to_normalized_name_only_when_source_key_is_missing(spark):
    (row,) = collect_accepted_records(
        spark,
        PAGED,
        make_paged_record(
            companyName=ABSENT, company_name="B", maxSalary=None, max_salary=9
        ),
    )
    assert (row["company_name"], row["max_salary"]) == ("B", None)
    assert collect_invalid_fields(
        spark, PAGED, make_paged_record(pubDate=ABSENT, pub_date=1)
    ) == [["pub_date"]]


def test_unix_timestamps_must_be_within_years_1_to_9999(spark):
    seconds = (-62135596801, -62135596800, 253402300799.5, 253402300800)
    assert collect_invalid_fields(
        spark, PAGED, *(make_paged_record(pubDate=s) for s in seconds)
    ) == [["pub_date"], [], [], ["pub_date"]]


def test_validation_reports_all_invalid_fields(spark):
    raw_record = make_paged_record(7, categories=None, minSalary="plenty")
    assert collect_invalid_fields(spark, PAGED, raw_record, None, []) == [
        ["categories", "guid", "min_salary"],
        ["record"],
        ["record"],
    ]


def test_array_record_defaults_and_unknown_salaries(spark):
    default_row, salary_row = collect_accepted_records(
        spark,
        ARRAY,
        make_array_record("11", salary_min=0, salary_max="0"),
        make_array_record(tags=["hr", "aws"], salary_min=75000, salary_max=110000),
    )
    assert (
        default_row["guid"],
        default_row["tags"],
        default_row["location"],
        default_row["description"],
    ) == ("11", [], "", "")
    assert (default_row["salary_min"], default_row["salary_max"]) == (None, 0.0)
    assert (salary_row["tags"], salary_row["salary_min"], salary_row["salary_max"]) == (
        ["hr", "aws"],
        75000.0,
        110000.0,
    )


def test_iso_timestamp_variants_parse_to_same_instant(spark):
    timestamps = [
        "2026-06-18T20:08:00Z",
        "2026-06-18T20:08:00",
        "2026-06-18T20:08",
        "2026-06-18T22:08+02:00",
        "2026-06-18 22:08:00+02",
        "2026-06-19T01:38:00,000+0530",
    ]
    rows = collect_accepted_records(
        spark, ARRAY, *(make_array_record(date=timestamp) for timestamp in timestamps)
    )
    assert [row["date"] for row in rows] == [
        datetime(2026, 6, 18, 20, 8, tzinfo=UTC)
    ] * len(timestamps)


def test_rejects_invalid_timestamps(spark):
    timestamps = ["2026-06-18", "2026-02-29T00:00:00Z", "2026-06-18T25:00:00Z"]
    timestamps += ["0000-01-01T00:00:00Z", "2026-06-18T20:08:00Z\n"]
    assert collect_invalid_fields(
        spark, ARRAY, *(make_array_record(date=timestamp) for timestamp in timestamps)
    ) == [["date"]] * len(timestamps)


def test_duplicate_json_key_uses_last_value(spark):
    body = make_response([make_array_record(position=1)])["body"].replace(
        "}]", ', "position": "Last"}]'
    )
    (row,) = collect_dicts(
        records.filter_valid_records(normalize_elements(spark, ARRAY, body))
    )
    assert row["position"] == "Last"


@pytest.mark.parametrize(
    "limit, kept",
    [(2, ["b"]), (0, ["b", "c"]), (None, ["b", "c"]), (-1, ["b"]), (-9, [])],
)
def test_limit_applies_after_metadata_removal_and_before_validation(spark, limit, kept):
    elements = [
        {"notice": "metadata"},
        make_array_record(None),
        make_array_record("b"),
        make_array_record("c"),
    ]
    assert collect_sorted_tuples(
        records.filter_valid_records(normalize_elements(spark, ARRAY, elements, limit)),
        "guid",
    ) == [(guid,) for guid in kept]


def test_rejects_limit_for_paged_feed(spark):
    with pytest.raises(ValueError, match="limit"):
        parse_responses(make_df(spark, [], response_schema(PAGED)), PAGED, limit=5)
