"""Approximate aggregations using fixed-size, mergeable sketches, which avoid buffering or sorting a group's values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from demandlens.analytics.salaries import PAY_UNIT_COLUMNS, fill_missing_pay_units
from demandlens.functions.dates import week_start
from demandlens.functions.text import lower_tags
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.staging import sightings
from demandlens.operators.tags import explode_categories
from demandlens.schemas import DEMAND_KEY, SERIES_KEY

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
HLL_LOG_BUCKETS = 14
ROLLING_DAYS = 28

PERCENTILES = (10, 25, 50, 75, 90)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# This many counters keep the error in a tag's count below 0.03 percent of all occurrences.
MAX_TRACKED_TAGS = 10_000


def build_daily_sketches(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Build a HyperLogLog `sketch` of job IDs per demand row. Sketches ignore duplicates, so no IDs are shuffled."""
    mentions = dictionary.classify(
        explode_categories(sightings(history, "categories")), "category"
    )
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("source_job_id"), HLL_LOG_BUCKETS)
    return mentions.groupBy(*DEMAND_KEY).agg(sketch.alias("sketch"))


def estimate_jobs(sketches: DataFrame, *group_keys: str) -> DataFrame:
    """Merge daily sketches into `approx_jobs`, the distinct job count per technology, without reading the history."""
    approx_distinct = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*group_keys, *SERIES_KEY).agg(
        approx_distinct.alias("approx_jobs")
    )


def estimate_rolling_demand(
    sketches: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Apply `estimate_jobs` to the trailing window ending on each observed day."""
    day = col("snapshot_date")
    sketches_with_dates = sketches.withColumn(
        "observed", sketches.agg(collect_set(day)).scalar()
    )
    window_ends = F.filter(
        "observed", lambda end_date: datediff(end_date, day).between(0, window_days - 1)
    )
    return estimate_jobs(
        sketches_with_dates.withColumn("snapshot_date", explode(window_ends)),
        "snapshot_date",
    )


def estimate_pay_quantiles(
    history: DataFrame, dictionary: Dictionary, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate pay percentiles per technology group and pay unit, counting each posting once per day listed."""
    snapshots_with_pay = fill_missing_pay_units(
        sightings(history, "tags", "pay", *PAY_UNIT_COLUMNS).dropna(subset="pay")
    )
    group_pay = dictionary.with_groups(snapshots_with_pay).select(
        explode("groups").alias("tech_group"), *PAY_UNIT_COLUMNS, "pay"
    )
    group_stats = group_pay.groupBy("tech_group", *PAY_UNIT_COLUMNS).agg(
        count("*").alias("sightings"),
        percentile_approx(
            "pay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        ).alias("pays"),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "pays")).alias(
        "percentile", "approx_pay"
    )
    return group_stats.select("*", estimates).select(
        "tech_group", *PAY_UNIT_COLUMNS, "percentile", "sightings", "approx_pay"
    )


def find_frequent_tags(history: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find lowercased tags with at least `min_percent` of each week's tag occurrences, using a frequent-items sketch.

    The threshold is set to 90 percent of that share, so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_percent / 100
    max_items_tracked = max(MAX_TRACKED_TAGS, int(MAX_TRACKED_TAGS / min_percent))
    occurrences = sightings(history, "tags").select(
        week_start("snapshot_date").alias("week_start"),
        explode(lower_tags("tags")).alias("tag"),
    )
    weekly_top_tags = occurrences.groupBy("week_start").agg(
        count("*").alias("week_total"),
        expr(f"approx_top_k(tag, {int(2 / threshold)}, {max_items_tracked})").alias(
            "leaders"
        ),
    )
    return (
        weekly_top_tags.select("*", inline("leaders").alias("tag", "approx_count"))
        .filter(col("approx_count") >= col("week_total") * threshold)
        .select("week_start", "tag", "week_total", "approx_count")
    )
