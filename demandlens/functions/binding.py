"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through `value`, so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a plain projection by inlining the projected expression, which would reparse
    a document for every reference. Filters on the output of the generator used here are not pushed down.
    """
    return explode(array(value))
