"""Demand trends over time. An observed day has at least one demand row; other days are treated as missing, not zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    regr_slope,
    row_number,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from demandlens.functions.numbers import change_percent, null_to_zero
from demandlens.operators.dictionary import (
    Dictionary,
    is_classified,
    estimate_mention_partitions,
)
from demandlens.operators.staging import sightings
from demandlens.schemas import DEMAND_KEY, POSTING_KEY, SERIES_KEY, SNAPSHOT_KEY

TREND_CORRELATION_THRESHOLD = 0.5


def densify_demand_series(demand: DataFrame) -> DataFrame:
    """Return `job_count` for every technology and observed day, filling missing rows with 0 and excluding 'other'."""
    observed_days = demand.agg(collect_set("snapshot_date")).scalar()
    series = (
        demand.filter(is_classified())
        .select(*SERIES_KEY)
        .distinct()
        .withColumn("days", observed_days)
    )
    grid = series.select(explode("days").alias("snapshot_date"), *SERIES_KEY)
    return grid.join(demand, DEMAND_KEY, "left").withColumn(
        "job_count", null_to_zero("job_count")
    )


def demand_trend(demand: DataFrame) -> DataFrame:
    """Compute the moving average over seven calendar days and the week-over-week change for each daily series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("snapshot_date"))
    return (
        densify_demand_series(demand)
        .withColumn(
            "average_7d", avg("job_count").over(series_window.rangeBetween(-6, 0))
        )
        .withColumn(
            "count_week_ago",
            F.max("job_count").over(series_window.rangeBetween(-7, -7)),
        )
        .withColumn(
            "change_percent", change_percent(col("job_count"), col("count_week_ago"))
        )
    )


def demand_movers(
    demand: DataFrame,
    history: DataFrame,
    threshold: float = TREND_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Fit a least-squares trend to each technology's daily share of listed job IDs and classify its `direction`.

    Using shares rather than counts prevents changes in a board's overall volume from being mistaken for a trend.
    """
    daily_totals = history.groupBy("snapshot_date").agg(
        count_distinct("source_job_id").alias("listed")
    )
    share = col("job_count") / col("listed")
    day = unix_date("snapshot_date")
    pearson = try_divide(covar_pop(share, day), stddev_pop(share) * stddev_pop(day))
    trends = (
        densify_demand_series(demand)
        .join(daily_totals, "snapshot_date")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("days"),
            avg(share).alias("mean_share"),
            regr_slope(share, day).alias("slope"),
            when(F.min(share) < F.max(share), pearson).alias("correlation"),
        )
    )
    correlation = col("correlation")
    direction = (
        when(correlation >= threshold, "rising")
        .when(correlation <= -threshold, "falling")
        .otherwise("flat")
    )
    return trends.withColumn("direction", direction)


def compute_group_history(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Rank each day's technology groups by mentions, with their distinct job count and share of mentions."""
    snapshots = sightings(history, "categories")
    mentions = dictionary.mentions(
        snapshots, SNAPSHOT_KEY, estimate_mention_partitions(history)
    ).filter(is_classified())
    mentions_per_job = mentions.groupBy(*SNAPSHOT_KEY, "tech_group").agg(
        count("*").alias("mentions")
    )
    day_window = Window.partitionBy("snapshot_date")
    return (
        mentions_per_job.groupBy("snapshot_date", "tech_group")
        .agg(F.sum("mentions").alias("mentions"), count("*").alias("jobs"))
        .withColumn("share", col("mentions") / F.sum("mentions").over(day_window))
        .withColumn(
            "position",
            row_number().over(day_window.orderBy(desc("mentions"), "tech_group")),
        )
    )


def _build_events(event_type: str, date_column: str, labels: Column) -> Column:
    def build_event(label: Column) -> Column:
        return struct(
            col(date_column).alias("snapshot_date"),
            label.alias("label"),
            lit(event_type).alias("kind"),
        )

    return coalesce(transform(labels, build_event), array())


def _build_load_calendar(history: DataFrame) -> DataFrame:
    """Return each feed's load days with the previous and next load day, both for that feed and across all feeds.

    With one row per feed and date, the calendar is small enough for both the window functions and the broadcast.
    """
    day = col("snapshot_date")
    feed_window = Window.partitionBy("feed").orderBy(day)
    global_window = Window.orderBy(unix_date(day))
    adjacent_days = {
        "day_before": F.max(day).over(
            global_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "day_after": F.min(day).over(
            global_window.rangeBetween(1, Window.unboundedFollowing)
        ),
        "feed_day_before": lag(day).over(feed_window),
        "feed_day_after": lead(day).over(feed_window),
    }
    return broadcast(history.select("feed", day).distinct().withColumns(adjacent_days))


def compute_change_breakdown(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Break down the change in each demand count since the previous load day by cause.

    A job ID is `kept` if it is counted on both days, and `tagged` or `untagged` if it is listed on both but its tags
    changed. A removed ID is `feed_missing` if a feed that listed it was not loaded at all, otherwise `delisted`.
    An added ID is `feed_resumed` if its feed resumed after a gap and listed it in its last load, otherwise `listed`.
    """
    previous_seen_date = lag("snapshot_date").over(
        Window.partitionBy(*POSTING_KEY).orderBy("snapshot_date")
    )
    snapshots = history.select("feed", *SNAPSHOT_KEY).join(
        _build_load_calendar(history), ["feed", "snapshot_date"]
    )
    daily_jobs = (
        snapshots.withColumn("resumes", previous_seen_date == col("feed_day_before"))
        .groupBy(*SNAPSHOT_KEY, "day_before", "day_after")
        .agg(
            (count_if("resumes") > 0).alias("resumes"),
            F.max(~col("feed_day_after").eqNullSafe(col("day_after"))).alias("pauses"),
        )
    )
    mentions = dictionary.mentions(sightings(history, "categories"), SNAPSHOT_KEY)
    job_labels = mentions.groupBy(*SNAPSHOT_KEY).agg(
        collect_list(struct(*SERIES_KEY)).alias("labels")
    )

    job_window = Window.partitionBy("source_job_id").orderBy("snapshot_date")
    current_labels = coalesce("labels", array())
    previous_labels = col("labels_before")
    was_listed = lag("snapshot_date").over(job_window) == col("day_before")
    transitions = daily_jobs.join(job_labels, SNAPSHOT_KEY, "left").withColumns(
        {
            "labels_before": when(was_listed, lag(current_labels).over(job_window)),
            "leaves": ~lead("snapshot_date")
            .over(job_window)
            .eqNullSafe(col("day_after")),
        }
    )
    changes = {
        "kept": ("snapshot_date", array_intersect(current_labels, previous_labels)),
        "listed": (
            "snapshot_date",
            when(previous_labels.isNull() & ~col("resumes"), current_labels),
        ),
        "tagged": ("snapshot_date", array_except(current_labels, previous_labels)),
        "delisted": ("day_after", when(col("leaves") & ~col("pauses"), current_labels)),
        "untagged": ("snapshot_date", array_except(previous_labels, current_labels)),
        "feed_missing": (
            "day_after",
            when(col("leaves") & col("pauses"), current_labels),
        ),
        "feed_resumed": (
            "snapshot_date",
            when(previous_labels.isNull() & col("resumes"), current_labels),
        ),
    }
    events = transitions.select(
        inline(
            concat(
                *(
                    _build_events(event_type, *change)
                    for event_type, change in changes.items()
                )
            )
        )
    )
    event_type = col("kind")
    return events.groupBy(
        "snapshot_date", *(col(f"label.{name}").alias(name) for name in SERIES_KEY)
    ).agg(
        count_if(event_type.isin("kept", "delisted", "untagged", "feed_missing")).alias(
            "previous_count"
        ),
        count_if(event_type.isin("kept", "listed", "tagged", "feed_resumed")).alias(
            "job_count"
        ),
        *(count_if(event_type == name).alias(name) for name in changes),
    )
