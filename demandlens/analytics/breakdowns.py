"""Demand breakdowns by week, feed, freshness and job segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    datediff,
    explode,
    inline,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from demandlens.feeds import ARRAY, PAGED
from demandlens.functions.dates import utc_date, week_start
from demandlens.functions.text import distinct_non_empty
from demandlens.operators.demand import count_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import with_group_aggregates
from demandlens.operators.postings import get_classified_postings, explode_technologies
from demandlens.operators.staging import sightings
from demandlens.operators.upsert import filter_known_feeds
from demandlens.scratch import materialize

ALL = "all"
UNSPECIFIED = "unspecified"
FRESH_DAYS = 7
UTC_OFFSETS = range(-12, 15)


def compute_weekly_rollup(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count distinct ids per week by technology, by group and in total. Daily distinct counts are not additive."""
    snapshots = sightings(history, "categories").withColumn(
        "week_start", week_start("snapshot_date")
    )
    weekly_key = ["week_start", "source_job_id"]
    per_id = dictionary.mentions(snapshots, weekly_key).groupBy(*weekly_key)
    labelled = per_id.agg(
        collect_list(struct("tech_group", "technology")).alias("labels")
    )

    def build_key(level: str, group: Column, technology: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            group.alias("tech_group"),
            technology.alias("technology"),
        )

    rollup_keys = concat(
        transform(
            "labels",
            lambda label: build_key(
                "technology", label["tech_group"], label["technology"]
            ),
        ),
        transform(
            array_distinct("labels.tech_group"),
            lambda group: build_key("group", group, lit(ALL)),
        ),
        array(build_key("total", lit(ALL), lit(ALL))),
    )
    exploded = labelled.select("week_start", inline(rollup_keys))
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("job_count"))


def demand_by_feed(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute demand across both feeds, with per-feed id counts and the number counted in both (`shared_ids`)."""
    feed_filters = {
        f"{feed.name}_count": col("feed") == feed.name for feed in (PAGED, ARRAY)
    }
    demand = count_demand(
        sightings(filter_known_feeds(history), "categories"), dictionary, **feed_filters
    )
    return demand.withColumn(
        "shared_ids", col("paged_count") + col("array_count") - col("job_count")
    )


def unexpired_demand(
    history: DataFrame, dictionary: Dictionary, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Compute demand with extra counts for unexpired postings and those published in the last `fresh_days` days."""
    day = col("snapshot_date")
    return count_demand(
        sightings(history, "categories", "pub_date", "expiry_date"),
        dictionary,
        unexpired_count=coalesce(utc_date(col("expiry_date")) >= day, lit(True)),
        fresh_count=datediff(day, utc_date(col("pub_date"))).between(0, fresh_days - 1),
    )


def _build_segments(dimension: str, values: Column) -> Column:
    labels = coalesce(
        nullif(distinct_non_empty(values), array()), array(lit(UNSPECIFIED))
    )
    return transform(
        labels,
        lambda value: struct(lit(dimension).alias("dimension"), value.alias("segment")),
    )


def demand_by_segment(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count postings per technology by seniority, allowed location and employment type, which only the paged feed has.

    A posting can belong to several segments of a dimension, so shares may sum to more than 1.
    """
    paged = history.filter(col("feed") == PAGED.name)
    postings = get_classified_postings(
        paged, dictionary, "seniority", "location_restrictions", "employment_type"
    )
    segments = concat(
        _build_segments("seniority", col("seniority")),
        _build_segments("location", col("location_restrictions")),
        _build_segments("employment_type", array("employment_type")),
    )
    counts = (
        explode_technologies(postings.select("technologies", inline(segments)))
        .groupBy("technology", "dimension", "segment")
        .agg(count("*").alias("postings"))
    )
    # Every posting has exactly one employment segment, so those counts sum to the technology's total.
    total_postings = F.sum(when(col("dimension") == "employment_type", col("postings")))
    with_totals = with_group_aggregates(
        counts, ["technology"], ["dimension", "segment"], total=total_postings
    )
    return with_totals.select(
        *counts.columns, (col("postings") / col("total")).alias("share")
    )


def timezone_coverage(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute the count and share of paged-feed postings open to candidates at each UTC offset, per technology.

    Covers all whole-hour offsets, plus any quarter-hour offsets between them that a posting lists, such as 5.5. A
    posting matches only the offsets it lists, or all offsets if it lists none.
    """
    postings = get_classified_postings(
        history.filter(col("feed") == PAGED.name), dictionary, "timezone_restrictions"
    )
    parsed_offsets = transform(
        "timezone_restrictions", lambda offset: offset.try_cast("double")
    )
    allowed = col("allowed")
    offset = col("utc_offset")
    with_offsets = postings.withColumn(
        "allowed", coalesce(array_compact(parsed_offsets), array())
    )
    counts = materialize(
        explode_technologies(with_offsets).groupBy("technology", allowed).count()
    )
    is_fractional = (
        offset.between(UTC_OFFSETS[0], UTC_OFFSETS[-1])
        & (offset % 0.25 == 0)
        & (offset % 1 != 0)
    )
    fractional = (
        counts.select(explode(allowed).alias("utc_offset"))
        .filter(is_fractional)
        .agg(collect_set(offset))
    )
    offsets = concat(lit([float(hour) for hour in UTC_OFFSETS]), fractional.scalar())
    is_open = (size(allowed) == 0) | array_contains(allowed, offset)
    open_postings = F.sum(when(is_open, col("count")).otherwise(0))
    return (
        counts.withColumn("offsets", offsets)
        .withColumn("utc_offset", explode("offsets"))
        .groupBy("technology", offset)
        .agg(
            open_postings.alias("postings"),
            (open_postings / F.sum("count")).alias("share"),
        )
    )
