"""Posting lifecycle analytics. A feed's load days are the dates on which it has at least one row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    lead,
    product,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from demandlens.functions.numbers import null_to_zero
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.postings import (
    get_classified_postings,
    get_latest_values,
    explode_technologies,
)
from demandlens.operators.staging import sightings
from demandlens.schemas import POSTING_KEY

VERSIONED_COLUMNS = ["title", "min_salary", "max_salary", "tags"]


def _build_load_calendar(history: DataFrame) -> DataFrame:
    """Number each feed's load days in order. With one row per feed and date, the result is safe to broadcast."""
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    load_days = history.select("feed", "snapshot_date").distinct()
    return broadcast(
        load_days.withColumn("day_number", row_number().over(feed_window)).withColumn(
            "is_latest", lead("snapshot_date").over(feed_window).isNull()
        )
    )


def build_posting_dimension(history: DataFrame) -> DataFrame:
    """Build one row per posting with its latest attributes, days seen, spell count and current listing status.

    A spell is a run of consecutive load days, so a day on which the feed was not loaded does not end a spell.
    """
    attribute_columns = ["title", "company_name", "pub_date"]
    snapshots = sightings(history, *attribute_columns).join(
        _build_load_calendar(history), ["feed", "snapshot_date"]
    )
    day_numbers = collect_set("day_number")
    return get_latest_values(
        snapshots,
        POSTING_KEY,
        attribute_columns,
        days_seen=count("*").cast("int"),
        spells=size(
            array_except(
                day_numbers, transform(day_numbers, lambda day_number: day_number + 1)
            )
        ),
        listed=F.max("is_latest"),
    )


def posting_versions(history: DataFrame) -> DataFrame:
    """Collapse daily snapshots into SCD Type 2 versions, tracking changes to title, salary and the set of tags."""
    posting_window = Window.partitionBy(*POSTING_KEY)
    date_window = posting_window.orderBy("snapshot_date")
    tracked_values = struct(*VERSIONED_COLUMNS)
    version_starts = (
        sightings(history, *VERSIONED_COLUMNS)
        .withColumn("tags", sort_array("tags"))
        .withColumns(
            {
                "is_change": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(date_window)
                ),
                "seen_before": row_number().over(date_window) - 1,
                "seen_in_all": count("*").over(posting_window),
            }
        )
        .filter("is_change")
    )
    snapshot_count = coalesce(
        lead("seen_before").over(date_window), "seen_in_all"
    ) - col("seen_before")
    return version_starts.select(
        *POSTING_KEY,
        row_number().over(date_window).alias("version"),
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(date_window).alias("valid_to"),
        snapshot_count.cast("int").alias("sightings"),
        *VERSIONED_COLUMNS,
    )


def compute_daily_flow(history: DataFrame) -> DataFrame:
    """Count postings added, continued, returned or removed since the previous load day, per feed and load day."""
    previous_seen_date = lag("snapshot_date").over(
        Window.partitionBy(*POSTING_KEY).orderBy("snapshot_date")
    )
    transitions = (
        history.select("feed", "snapshot_date", previous_seen_date.alias("seen_last"))
        .groupBy("feed", "snapshot_date", "seen_last")
        .agg(count("*").alias("postings"))
    )
    daily_counts = transitions.groupBy("feed", "snapshot_date").agg(
        F.sum("postings").alias("listed"),
        null_to_zero(F.sum(when(isnull("seen_last"), col("postings")))).alias("added"),
        F.max(struct("seen_last", "postings")).alias("most_recent"),
    )
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    previous_date = lag("snapshot_date").over(feed_window)
    continued = when(
        col("most_recent.seen_last") == previous_date, col("most_recent.postings")
    ).otherwise(0)
    return daily_counts.select(
        "feed",
        "snapshot_date",
        previous_date.alias("previous_date"),
        "listed",
        "added",
        continued.alias("continued"),
        (col("listed") - col("added") - continued).alias("returned"),
        (lag("listed", default=0).over(feed_window) - continued).alias("removed"),
    )


def compute_survival_curves(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute Kaplan-Meier survival curves of listing duration per technology.

    A posting last seen on its feed's latest load day is right-censored: it counts as at risk, but never as closed.
    """
    load_calendar = _build_load_calendar(history).withColumnRenamed(
        "snapshot_date", "last_seen"
    )
    postings = get_classified_postings(history, dictionary).join(
        load_calendar, ["feed", "last_seen"]
    )
    duration_counts = (
        explode_technologies(postings)
        .groupBy(
            "technology",
            (datediff("last_seen", "first_seen") + 1).alias("duration_days"),
        )
        .agg(
            count_if(~col("is_latest")).alias("closed"),
            count_if("is_latest").alias("still_open"),
        )
    )
    tech_window = Window.partitionBy("technology")
    at_risk = F.sum(col("closed") + col("still_open")).over(
        tech_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("closed") / col("at_risk")).over(
        tech_window.orderBy("duration_days")
    )
    return duration_counts.select(
        "technology", "duration_days", at_risk.alias("at_risk"), "closed", "still_open"
    ).withColumn("survival", survival)
