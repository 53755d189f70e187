"""Parse stored JSON payloads into typed columns, using the column names shared by all feeds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    raise_error,
    when,
)

from demandlens.feeds import FEEDS, Feed
from demandlens.functions import values
from demandlens.functions.binding import pushdown_barrier
from demandlens.functions.dates import from_iso
from demandlens.functions.documents import variant_field, parse_strict_json
from demandlens.functions.numbers import pay
from demandlens.functions.text import clean_tags
from demandlens.schemas import STAGED_FIELD_TYPES

SIGHTING_KEY = ("feed", "source_job_id", "snapshot_date")

_ARRAY_COLUMNS = (
    "categories",
    "parent_categories",
    "seniority",
    "location_restrictions",
    "timezone_restrictions",
)
_SALARY_COLUMNS = ("min_salary", "max_salary")
_TIMESTAMP_COLUMNS = ("pub_date", "expiry_date")
_DERIVED_COLUMN_SOURCES = {"tags": ("categories",), "pay": _SALARY_COLUMNS}


def _parse_payloads(
    df: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    keep: Sequence[str],
    salary_type: str,
) -> DataFrame:
    """Parse each payload once, reading only the keys needed for `columns`. Columns missing from the feed are null.

    Salaries are parsed as 'double', or left as 'variant' for the caller to validate; dates remain strings.
    """
    types = {
        name: "array<string>" if name in _ARRAY_COLUMNS else "string"
        for name in columns
    }
    types |= {name: salary_type for name in columns if name in _SALARY_COLUMNS}
    keys = {
        name: feed.payload_keys[name] for name in columns if name in feed.payload_keys
    }
    record_schema = (
        "struct<"
        + ", ".join(
            {key: f"`{key}`: {types[name]}" for name, key in keys.items()}.values()
        )
        + ">"
    )

    def cast_payload(payload: Column) -> Column:
        # A plain cast would also coerce booleans and strings such as '1e3' to numbers.
        record = payload.try_cast(record_schema)
        for key in (key for name, key in keys.items() if types[name] == "double"):
            record = record.withField(key, values.number(variant_field(payload, key)))
        return record

    if keys:
        df = df.select(
            *keep,
            pushdown_barrier(
                parse_strict_json(F.col("payload"), record_schema, cast_payload)
            ).alias("record"),
        )
    exprs = {
        name: (
            F.col(f"record.{keys[name]}")
            if name in keys
            else lit(None).cast(types[name])
        )
        for name in types
    }
    return df.select(*keep, *(expr.alias(name) for name, expr in exprs.items()))


def _derive_column(column: str) -> Column:
    if column == "tags":
        return clean_tags("categories")
    return (
        pay(F.col("min_salary"), F.col("max_salary"))
        if column == "pay"
        else F.col(column)
    )


def _cast_or_fail(column: str) -> Column:
    raw_value = F.col(column)
    if column in _SALARY_COLUMNS:
        is_present = values.is_present(raw_value)
        typed_value = values.number(raw_value, "decimal(38,9)")
    elif column in _TIMESTAMP_COLUMNS:
        is_present = raw_value.isNotNull()
        typed_value = from_iso(raw_value)
    else:
        return raw_value
    row_label = concat_ws(" on ", "source_job_id", "snapshot_date")
    error_message = format_string(
        f"Unreadable {column} '%s' in posting %s", raw_value.cast("string"), row_label
    )
    return when(is_present, coalesce(typed_value, raise_error(error_message)))


def stage_snapshots(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's staging model: one typed row per snapshot, with exact decimal salaries.

    Missing and null fields become null. An unparseable salary or date fails the job with an error identifying it.
    """
    metadata_cols = ("source_job_id", "snapshot_date", "loaded_at")
    parsed = _parse_payloads(
        snapshots, feed, feed.staging_columns, metadata_cols, "variant"
    )
    return parsed.select(
        *metadata_cols,
        *(_cast_or_fail(name).alias(name) for name in feed.staging_columns),
    )


def sightings(
    history: DataFrame, *columns: str, keep: Sequence[str] = SIGHTING_KEY
) -> DataFrame:
    """Select staged columns for every row of all feeds. Unlike in `stage_snapshots`, unparseable values become null.

    Two derived columns are also available: `tags` (the cleaned categories) and `pay` (the salary range midpoint).
    Selecting only the required columns keeps descriptions and other long text out of downstream shuffles. A `history`
    with no `payload` column, such as a warehouse's `staged_history`, is treated as already staged and is not parsed.
    """
    if "payload" not in history.columns:
        return history.select(
            *keep, *(_derive_column(name).alias(name) for name in columns)
        )
    source_cols = list(
        dict.fromkeys(
            col
            for name in columns
            for col in _DERIVED_COLUMN_SOURCES.get(name, (name,))
        )
    )
    unknown_cols = [
        name
        for name in source_cols
        if not any(name in feed.payload_keys for feed in FEEDS)
    ]
    if unknown_cols:
        raise ValueError(f"No feed has the columns {unknown_cols}")
    payload_format = F.col("format" if "format" in history.columns else "feed")
    feed_dfs = (
        _parse_payloads(
            history.filter(payload_format == feed.name),
            feed,
            source_cols,
            keep,
            "double",
        )
        for feed in FEEDS
    )
    staged = reduce(DataFrame.unionByName, feed_dfs)
    staged = staged.withColumns(
        {
            name: from_iso(F.col(name))
            for name in source_cols
            if name in _TIMESTAMP_COLUMNS
        }
    )
    return staged.select(*keep, *(_derive_column(name).alias(name) for name in columns))


def stage_history(history: DataFrame) -> DataFrame:
    """Return the history of all feeds with payloads replaced by the typed columns used for analysis."""
    return sightings(
        history,
        *STAGED_FIELD_TYPES,
        keep=[*SIGHTING_KEY, "source", "loaded_at", "run_id"],
    )
