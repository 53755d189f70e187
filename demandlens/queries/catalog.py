"""Catalog of built-in queries, indexed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandlens.queries import (
    curation,
    feeds,
    history,
    learning,
    market,
    models,
    postings,
    salaries,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feeds,
    history,
    models,
    market,
    postings,
    salaries,
    curation,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
