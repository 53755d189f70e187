"""Numeric functions for pay, percentages and small samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    get,
    lit,
    shiftright,
    try_divide,
    when,
)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def pay(min_salary: Column, max_salary: Column) -> Column:
    """Average the positive salary bounds, or return null if there are none. Currency and period are not converted."""
    low = when(min_salary > 0, min_salary)
    high = when(max_salary > 0, max_salary)
    return coalesce((low + high) / 2, low, high)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0."""
    return null_to_zero(try_divide(part * 100, total))


def change_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return try_divide((current - previous) * 100, previous)


def array_median(numbers: Column) -> Column:
    """Return the median of a small array, or null if it is empty. For an even size, average the two middle values."""
    sorted_numbers = array_sort(numbers)
    size = F.size(numbers)
    return (
        get(sorted_numbers, shiftright(size - 1, 1))
        + get(sorted_numbers, shiftright(size, 1))
    ) / 2
