"""The core fact table: distinct posting counts per technology and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, unix_date

from demandlens.operators.dictionary import Dictionary
from demandlens.operators.ordering import with_running_total
from demandlens.operators.staging import sightings
from demandlens.schemas import DEMAND_KEY, SERIES_KEY, SNAPSHOT_KEY


def count_demand(df: DataFrame, dictionary: Dictionary, **subsets: Column) -> DataFrame:
    """Count distinct source_job_id values with a matching tag per day, technology and group, as `job_count`.

    IDs are not scoped by feed, so an ID on two job boards counts once. Each condition in `subsets` adds a column with
    the same count restricted to the rows that satisfy it.
    """
    mentions = dictionary.mentions(df, SNAPSHOT_KEY, **subsets)
    return mentions.groupBy(*DEMAND_KEY).agg(
        F.count("*").alias("job_count"),
        *(count_if(name).alias(name) for name in subsets)
    )


def daily_demand(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute daily demand from the raw history of all feeds. IDs with an unmatched tag also count under 'other'."""
    return count_demand(sightings(history, "categories"), dictionary)


def compare_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combine two demand tables into `count_before` and `count_after` per key, using 0 for missing rows."""
    count, zero = col("job_count"), lit(0)
    combined = before.withColumns(
        {"count_before": count, "count_after": zero}
    ).unionByName(after.withColumns({"count_before": zero, "count_after": count}))
    return combined.groupBy(*DEMAND_KEY).agg(
        *(F.sum(name).alias(name) for name in ("count_before", "count_after"))
    )


def sort_demand(demand: DataFrame) -> DataFrame:
    """Sort demand by date and then count, both descending, adding 1-based `position` and `day_position` columns."""
    order = [desc("job_count"), *SERIES_KEY]
    date_desc = -unix_date("snapshot_date")
    ranked = with_running_total(
        demand, "position", lit(1), band=date_desc, order=order, local="day_position"
    )
    return ranked.select(
        *demand.columns, "position", col("day_position").cast("int")
    ).orderBy("position")
