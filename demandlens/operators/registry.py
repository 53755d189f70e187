"""Attribute postings to their registered sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, raise_error, when

from demandlens.functions.text import attribution_text
from demandlens.operators.joins import broadcast_if_small


def attach_registry(
    df: DataFrame, registry: DataFrame, strict: bool = False
) -> DataFrame:
    """Join the registry on `source` to add `source_name`, `homepage`, `attribution_required` and `attribution`.

    Unregistered sources never get defaults: these columns stay null, or the job fails if `strict` is set.
    """
    lookup = registry.select(
        "source",
        col("name").alias("source_name"),
        "homepage",
        "attribution_required",
        attribution_text(col("name"), col("homepage")).alias("attribution"),
    )
    enriched = df.join(broadcast_if_small(lookup), "source", "left").select(
        *df.columns, *lookup.columns[1:]
    )
    if not strict:
        return enriched
    # Validate in a filter, because Spark would prune an unused validation column and never evaluate it.
    error = raise_error(format_string("Unregistered source '%s'", "source"))
    return enriched.filter(when(col("source_name").isNull(), error).otherwise(True))


def find_unregistered_sources(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each feed's unregistered sources, with their row count and first and last snapshot dates."""
    source_stats = history.groupBy("feed", "source").agg(
        count("*").alias("row_count"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    return source_stats.join(registry, "source", "left_anti")
