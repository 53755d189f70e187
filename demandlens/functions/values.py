"""Typed readers for JSON values. Each takes a variant and returns null unless the value has the expected type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    is_variant_null,
    isnotnull,
    schema_of_variant,
    transform,
    when,
)

from demandlens.functions.binding import let
from demandlens.functions.dates import from_iso, from_unix_seconds

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")


def _null_if_any_null(elements: Column) -> Column:
    """Return the array, or null if it contains a null element."""
    return let(elements, lambda array: when(forall(array, isnotnull), array))


def is_present(value: Column) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_zero(value: Column) -> Column:
    """Check whether the value is the JSON number 0. The string "0" does not match."""
    return _is_number(value) & (value.try_cast("double") == 0)


def text(value: Column) -> Column:
    """Read a JSON string unchanged."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number(value: Column, data_type: str = "double") -> Column:
    """Read a JSON number, or a string of ASCII digits with an optional sign and fraction, as `data_type`."""
    return when(
        _is_number(value) | value.try_cast("string").rlike(_DECIMAL_PATTERN),
        value.try_cast(data_type),
    )


def text_list(value: Column) -> Column:
    """Read an array that contains only strings."""
    is_string_or_null_array = schema_of_variant(value).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    return when(
        is_string_or_null_array, _null_if_any_null(value.try_cast("array<string>"))
    )


def number_list(value: Column) -> Column:
    """Read an array that contains only numbers or decimal strings as an array of doubles."""
    return _null_if_any_null(
        transform(value.try_cast("array<variant>"), lambda element: number(element))
    )


def unix_time(value: Column) -> Column:
    """Read a JSON number of epoch seconds as a timestamp."""
    return when(
        _is_number(value), let(value.try_cast("decimal(18,6)"), from_unix_seconds)
    )


def iso_time(value: Column) -> Column:
    """Read an ISO 8601 string as a timestamp, assuming UTC if it has no offset."""
    return let(
        value.try_cast("string"), lambda iso_text: from_iso(iso_text, assume_utc=True)
    )
