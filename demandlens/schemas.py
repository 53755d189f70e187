"""Explicit schemas for input and output tables. Schemas are never inferred from files."""

SNAPSHOTS_SCHEMA = "source string, source_job_id string, snapshot_date date, loaded_at timestamp, run_id string, payload string"
EXPORTED_SNAPSHOTS_SCHEMA = f"row_id bigint, {SNAPSHOTS_SCHEMA}"

STAGED_FIELD_TYPES = {
    "title": "string",
    "company_name": "string",
    "apply_link": "string",
    "description": "string",
    "categories": "array<string>",
    "seniority": "array<string>",
    "employment_type": "string",
    "location_restrictions": "array<string>",
    "timezone_restrictions": "array<string>",
    "min_salary": "double",
    "max_salary": "double",
    "currency": "string",
    "salary_period": "string",
    "pub_date": "timestamp",
    "expiry_date": "timestamp",
}
STAGED_HISTORY_SCHEMA = ", ".join(
    [
        "feed string, source_job_id string, snapshot_date date, source string, loaded_at timestamp, run_id string",
        *(f"{name} {data_type}" for name, data_type in STAGED_FIELD_TYPES.items()),
    ]
)

ARRAY_RESPONSES_SCHEMA = (
    "response_id bigint, run_id string, snapshot_date date, fetched_at timestamp, "
    "attempt int, http_status int, body string"
)
PAGED_RESPONSES_SCHEMA = (
    "response_id bigint, run_id string, snapshot_date date, fetched_at timestamp, page_offset bigint, "
    "attempt int, http_status int, body string"
)

LOADS_SCHEMA = (
    "record_id bigint, run_id string, feed string, source string, source_job_id string, snapshot_date date, "
    "received_at timestamp, payload string"
)

KEYWORDS_SCHEMA = "technology string, keyword string, tech_group string"
REGISTRY_SCHEMA = (
    "source string, name string, homepage string, attribution_required boolean"
)

DEMAND_SCHEMA = (
    "snapshot_date date, technology string, tech_group string, job_count bigint"
)
DEMAND_SKETCHES_SCHEMA = (
    "snapshot_date date, technology string, tech_group string, sketch binary"
)
ALERTS_SCHEMA = (
    "snapshot_date date, technology string, metric string, previous_value double, current_value double, "
    "direction string"
)

RUN_LOG_SCHEMA = (
    "run_id string, snapshot_date date, status string, advertised_total bigint, pages bigint, records bigint, "
    "invalid_records bigint, bad_fields array<string>, missing_offset bigint, inserted bigint, updated bigint"
)
REJECTED_SCHEMA = (
    "run_id string, response_id bigint, record_position int, snapshot_date date, raw_id string, "
    "bad_fields array<string>, record string"
)

NEW_POSTINGS_SCHEMA = (
    "feed string, source_job_id string, record_id bigint, received_at timestamp, first_day date, "
    "title string, company_name string"
)
LISTING_SPELLS_SCHEMA = "feed string, source_job_id string, spell_start date, spell_end date, sightings bigint"
LOAD_VOLUME_SCHEMA = "feed string, hour_start timestamp, records bigint, postings bigint, backfill_records bigint, received_date date"

SNAPSHOT_COLUMNS = [
    "source",
    "source_job_id",
    "snapshot_date",
    "loaded_at",
    "run_id",
    "payload",
]
SNAPSHOT_KEY = ["source_job_id", "snapshot_date"]
POSTING_KEY = ["feed", "source_job_id"]
RESPONSE_KEY = ["run_id", "response_id"]
SERIES_KEY = ["technology", "tech_group"]
DEMAND_KEY = ["snapshot_date", *SERIES_KEY]
