"""Date and timestamp functions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    when,
)

_ISO_MINUTE = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_INSTANT = _ISO_MINUTE + r":\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"

# Unix seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def from_iso(text: Column, assume_utc: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. An offset is required unless `assume_utc` is set."""

    def parse_timestamp(iso_text: Column) -> Column:
        return regexp_substr(iso_text, lit(_ISO_INSTANT)).try_cast("timestamp")

    # Spark parses only the full format, so normalize the seconds, decimal separator and offset of less common ones.
    normalized = translate(
        regexp_replace(text, _ISO_MINUTE + "(?!:)", "$0:00"), ",", "."
    )
    attempts = [
        when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp")),
        parse_timestamp(normalized),
    ]
    if assume_utc:
        attempts.append(parse_timestamp(concat(normalized, lit("Z"))))
    return coalesce(*attempts)


def from_unix_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, preserving fractions. Return null outside the years 1 to 9999."""
    return when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _END_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def _floored_micros(timestamp: Column, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_floored_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floored_micros(timestamp, _MICROS_PER_HOUR))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")
