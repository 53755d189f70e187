"""Normalize and validate feed records against the feed's field definitions."""

from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    getbit,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from demandlens.feeds import Feed, Field, Presence
from demandlens.functions import values
from demandlens.functions.binding import let, pushdown_barrier
from demandlens.functions.documents import variant_field, variant_text
from demandlens.schemas import RESPONSE_KEY

NON_OBJECT_ERROR_FIELD = "record"


def _error_field_names(feed: Feed) -> list[str]:
    """Return the field names that can fail validation, in the bit order of the `faults` bitmask."""
    return sorted([*feed.field_names, NON_OBJECT_ERROR_FIELD])


def _parse_field(field: Field, sent: Column) -> Column:
    """Parse the raw value `sent` into a struct with a typed `value`, or null if it is invalid."""
    parsed = let(
        field.read(sent),
        lambda value: when(value.isNotNull(), struct(value.alias("value"))),
    )
    if field.presence is Presence.REQUIRED:
        return parsed
    if field.presence is Presence.NULLABLE:
        is_missing = ~values.is_present(sent)
        default = lit(None)
    else:
        is_missing = sent.isNull()
        default = lit("") if field.presence is Presence.EMPTY_TEXT else array()
    if field.unknown_if:
        is_missing |= field.unknown_if(sent)
    return when(is_missing, struct(default.alias("value"))).otherwise(parsed)


def _parse_fields(feed: Feed) -> tuple[Column, dict[str, str]]:
    """Return a struct of the fields parsed from a record's `members`, and each field's path within that struct.

    Fields with the same parsing rules are processed as one array to keep the expression tree small.
    """
    fields_by_rules = defaultdict(list)
    for field in feed.fields:
        fields_by_rules[replace(field, name="", sent_as=())].append(field)
    arrays, field_paths = [], {}
    for group_id, (rules, fields) in enumerate(fields_by_rules.items()):
        raw_values = (
            coalesce(*(f"members.`{key}`" for key in field.keys)) for field in fields
        )
        arrays.append(
            transform(array(*raw_values), partial(_parse_field, rules)).alias(
                f"kind_{group_id}"
            )
        )
        field_paths |= {
            field.name: f"kind_{group_id}[{index}]"
            for index, field in enumerate(fields)
        }
    return struct(*arrays), field_paths


def normalize(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed fields and a `faults` bitmask with one bit set per invalid field (0 for a valid record).

    Unknown keys are dropped. Placeholder rows for responses without records get null `faults`.
    """
    bits = {name: 1 << index for index, name in enumerate(_error_field_names(feed))}
    parsed_fields, field_paths = _parse_fields(feed)
    error_mask_sql = " | ".join(
        f"nvl2(readings.{path}, 0L, {bits[name]}L)"
        for name, path in field_paths.items()
    )
    return (
        records.withColumn(
            "members", pushdown_barrier(col("record").try_cast("map<string, variant>"))
        )
        .withColumn(
            "readings", pushdown_barrier(when(isnotnull("members"), parsed_fields))
        )
        .selectExpr(
            *records.columns,
            *(
                f"readings.{field_paths[name]}.value AS `{name}`"
                for name in feed.field_names
            ),
            f"nvl2(record_position, nvl2(readings, {error_mask_sql}, {bits[NON_OBJECT_ERROR_FIELD]}L), NULL) AS faults",
        )
    )


def is_valid() -> Column:
    """Return whether a normalized record has no validation errors."""
    return col("faults") == 0


def bad_fields(error_mask: Column, feed: Feed) -> Column:
    """Decode a `faults` bitmask into sorted field names. A record that is not a JSON object is reported as 'record'."""
    return F.filter(
        lit(_error_field_names(feed)), lambda _, index: getbit(error_mask, index) == 1
    )


def get_validation_results(normalized: DataFrame, feed: Feed) -> DataFrame:
    """Return each record's raw ID, `accepted` flag, invalid field names and JSON."""
    id_key = next(field.keys[0] for field in feed.fields if field.name == "guid")
    return normalized.filter(col("faults").isNotNull()).select(
        *RESPONSE_KEY,
        "record_position",
        "snapshot_date",
        variant_field(col("record"), id_key).try_cast("string").alias("raw_id"),
        is_valid().alias("accepted"),
        bad_fields(col("faults"), feed).alias("bad_fields"),
        variant_text("record").alias("record"),
    )


def filter_valid_records(normalized: DataFrame) -> DataFrame:
    """Return the valid records with their typed fields."""
    return normalized.filter(is_valid()).drop("record", "faults")


def rejected(normalized: DataFrame, feed: Feed) -> DataFrame:
    """Return the deduplicated invalid records with their raw ID, invalid field names and JSON."""
    return (
        get_validation_results(normalized.filter(~is_valid()), feed)
        .drop("accepted")
        .distinct()
    )


def summarize_responses(normalized: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per distinct response, with its `invalid_records` count and combined `faults` bitmask."""
    offset = ["page_offset"] if feed.paginated else []
    by_response = normalized.groupBy(
        *RESPONSE_KEY,
        "snapshot_date",
        *offset,
        "attempt",
        "total_count",
        "record_count",
    )
    invalid_positions = collect_set(when(~is_valid(), col("record_position")))
    return by_response.agg(
        size(invalid_positions).cast("bigint").alias("invalid_records"),
        bit_or("faults").alias("faults"),
    )
