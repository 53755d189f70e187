"""Factories for test input rows. All postings, companies and URLs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandlens import schemas
from demandlens.feeds import Feed
from demandlens.operators.dictionary import Dictionary
from demandlens.sources.dataset import response_schema
from demandlens.sources.landing import LandingZone

ABSENT = object()

HISTORY_SCHEMA = f"feed string, {schemas.SNAPSHOTS_SCHEMA}"

KEYWORDS = [
    ("Python", "Python", "language"),
    ("Java", "Java", "language"),
    ("JavaScript", "JavaScript", "language"),
    ("SQL", "SQL", "language"),
    ("PostgreSQL", "Postgre", "database"),
    ("Machine Learning", "Machine-Learning", "ml"),
    ("Artificial Intelligence", "AI", "ml"),
]

TABLE_SCHEMAS = {
    "paged_snapshots": schemas.EXPORTED_SNAPSHOTS_SCHEMA,
    "array_snapshots": schemas.EXPORTED_SNAPSHOTS_SCHEMA,
    "paged_responses": schemas.PAGED_RESPONSES_SCHEMA,
    "array_responses": schemas.ARRAY_RESPONSES_SCHEMA,
    "load_batches": schemas.LOADS_SCHEMA,
    "tech_keywords": schemas.KEYWORDS_SCHEMA,
    "draft_keywords": schemas.KEYWORDS_SCHEMA,
    "feed_sources": schemas.REGISTRY_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_id_counter = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after 2026-04-06, a Monday."""
    return date(2026, 4, 6) + timedelta(days=offset)


def make_timestamp(day_offset: int, hour: float = 6) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time(), UTC) + timedelta(
        hours=hour
    )


def _apply_overrides(record: dict, overrides: dict) -> dict:
    return {
        key: value for key, value in (record | overrides).items() if value is not ABSENT
    }


def _as_json(content: object) -> str | None:
    """Serialize to JSON, leaving strings and None unchanged so tests can pass malformed JSON."""
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def make_paged_record(guid: object = "p1", **overrides: object) -> dict:
    record = {
        "guid": guid,
        "title": "Engineer",
        "companyName": "Example Works",
        "companySlug": "example-works",
        "applicationLink": "https://works.example/apply",
        "pubDate": 1781459499,
    }
    return _apply_overrides(record, overrides)


def make_array_record(job_id: object = "a1", **overrides: object) -> dict:
    record = {
        "id": job_id,
        "slug": "engineer",
        "position": "Engineer",
        "company": "Example Works",
        "date": "2026-06-18T20:08:30+00:00",
        "apply_url": "https://works.example/apply",
        "url": "https://board.example/engineer",
    }
    return _apply_overrides(record, overrides)


def make_response(
    body: object, run: str = "run", on: int = 0, hour: float = 6, **overrides: object
) -> dict:
    row = {
        "response_id": next(_id_counter),
        "run_id": run,
        "snapshot_date": day(on),
        "fetched_at": make_timestamp(on, hour),
        "attempt": 1,
        "http_status": 200,
        "body": _as_json(body),
    }
    return row | overrides


def make_paged_response(
    run: str, offset: int, jobs: object, total_count: object, **overrides: object
) -> dict:
    body = overrides.pop("body", {"jobs": jobs, "totalCount": total_count})
    return make_response(body, run, page_offset=offset, **overrides)


def make_snapshot_row(
    feed: str, job_id: str, on: int, payload: object = None, **fields: object
) -> dict:
    return {
        "feed": feed,
        "row_id": next(_id_counter),
        "source": feed,
        "source_job_id": job_id,
        "snapshot_date": day(on),
        "loaded_at": make_timestamp(on),
        "run_id": None,
        "payload": _as_json(fields if payload is None else payload),
    }


def make_load_record(
    feed: str,
    job_id: str,
    on: int | None,
    received_at: datetime,
    run: str = "load",
    **fields: object,
) -> dict:
    return {
        "record_id": next(_id_counter),
        "run_id": run,
        "feed": feed,
        "source": feed,
        "source_job_id": job_id,
        "snapshot_date": None if on is None else day(on),
        "received_at": received_at,
        "payload": json.dumps(fields),
    }


def _to_arrow_table(rows: list, schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in (column.split() for column in schema.split(","))
    ]
    records = [
        row if isinstance(row, dict) else dict(zip(dict(fields), row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_history_df(spark: SparkSession, rows: list) -> DataFrame:
    return make_df(spark, rows, HISTORY_SCHEMA)


def make_dictionary(
    spark: SparkSession, keywords: list = KEYWORDS, **options: int
) -> Dictionary:
    return Dictionary(make_df(spark, keywords, schemas.KEYWORDS_SCHEMA), **options)


def land(landing: LandingZone, feed: Feed, *rows: dict) -> None:
    landing.land(feed, make_df(landing.spark, list(rows), response_schema(feed)))


def write_dataset(directory: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*")))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def read_parquet_bytes(directory: str | Path) -> dict[str, bytes]:
    """Return the bytes of every Parquet part file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("part-*.parquet")
    }
