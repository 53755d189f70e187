"""Field-level reconciliation of the stored history against the landed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    max_by,
    sha2,
    size,
    struct,
    when,
)

from demandlens.feeds import Feed, Field
from demandlens.functions import values
from demandlens.functions.binding import let, pushdown_barrier
from demandlens.functions.dates import from_iso
from demandlens.functions.documents import parse_strict_json
from demandlens.plans.ingest import select_loadable_records, validate_responses
from demandlens.schemas import SNAPSHOT_KEY
from demandlens.scratch import materialize, working_table
from demandlens.sources.day_table import distinct_days


def _to_comparable(field: Field, value: Column) -> Column:
    """Hash text fields for comparison to avoid shuffling full descriptions."""
    return (sha2(value, 256) if field.read is values.text else value).alias(field.name)


def _build_expected_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return, per id and day, the fields and response_id of the record that ingesting all `responses` would store."""
    comparison_columns = {
        field.name: _to_comparable(field, col(field.name)) for field in feed.fields
    }
    records = validate_responses(responses, feed).withColumns(
        {"source_job_id": col("guid"), **comparison_columns}
    )
    with working_table(records) as validated:
        _, loadable = select_loadable_records(validated, feed)
        record = struct(struct(*feed.field_names).alias("expected"), "response_id")
        latest_record = max_by(
            record, struct("fetched_at", "response_id", "record_position")
        )
        return materialize(
            loadable.groupBy(*SNAPSHOT_KEY)
            .agg(latest_record.alias("last"))
            .select(*SNAPSHOT_KEY, "last.*")
        )


def _parse_stored_field(field: Field) -> Column:
    """Parse a payload field into a struct of `has` (a value is present) and `value` (null on a type mismatch)."""
    raw_value = col("fields")[field.name]
    is_timestamp = field.read in (values.unix_time, values.iso_time)
    typed_value = (
        let(values.text(raw_value), from_iso) if is_timestamp else field.read(raw_value)
    )
    return struct(
        values.is_present(raw_value).alias("has"),
        _to_comparable(field, typed_value).alias("value"),
    ).alias(field.name)


def _field_name_if_changed(name: str) -> Column:
    expected = col("expected")[name]
    stored = col("stored")[name]
    return when(
        when(expected.isNull(), stored["has"]).otherwise(
            ~expected.eqNullSafe(stored["value"])
        ),
        name,
    )


def reconcile(responses: DataFrame, snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Return a `status` for each expected or stored id, on days where the responses contain a loadable record.

    The status is 'not_stored', 'not_landed', 'same' or 'different' (with `changed_fields`). Numbers are compared as
    doubles and dates as timestamps. A missing stored field counts as null, and a type mismatch always differs.
    """
    expected = _build_expected_records(responses, feed)
    payload_schema = (
        "struct<" + ", ".join(f"`{name}`: variant" for name in feed.field_names) + ">"
    )
    stored = (
        snapshots.filter(col("snapshot_date").isin(distinct_days(expected)))
        .select(
            *SNAPSHOT_KEY,
            pushdown_barrier(parse_strict_json(col("payload"), payload_schema)).alias(
                "fields"
            ),
        )
        .select(
            *SNAPSHOT_KEY,
            struct(*map(_parse_stored_field, feed.fields)).alias("stored"),
        )
    )
    is_expected = isnotnull("expected")
    is_stored = isnotnull("stored")
    changed_fields = array_compact(
        array(*map(_field_name_if_changed, sorted(feed.field_names)))
    )
    status = when(~is_stored, "not_stored").when(~is_expected, "not_landed")
    status = status.when(size("changed_fields") > 0, "different").otherwise("same")
    return (
        expected.join(stored, SNAPSHOT_KEY, "full")
        .withColumn(
            "changed_fields",
            when(is_expected & is_stored, changed_fields).otherwise(array()),
        )
        .select(*SNAPSHOT_KEY, status.alias("status"), "changed_fields", "response_id")
    )
