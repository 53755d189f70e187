"""Queries for market demand and its trends."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.analytics import breakdowns, centrality, sketches, stacks, trends
from demandlens.plans.marts import record_alerts, store_sketches
from demandlens.queries.inputs import (
    materialize_demand,
    load_history_and_dictionary,
    create_empty_warehouse,
)
from demandlens.sources.dataset import Dataset


def group_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technology groups by mentions for each day, including their distinct posting counts."""
    return trends.compute_group_history(*load_history_and_dictionary(spark, data_dir))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand per technology with its seven-day moving average and week-over-week change."""
    return trends.demand_trend(materialize_demand(spark, data_dir))


def demand_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each technology's market share is rising or falling over the full history."""
    return trends.demand_movers(
        materialize_demand(spark, data_dir), Dataset(spark, data_dir).history()
    )


def demand_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily demand changes into added or removed postings, tag edits and feed gaps."""
    return trends.compute_change_breakdown(
        *load_history_and_dictionary(spark, data_dir)
    )


def weekly_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings per week by technology, by group and overall."""
    return breakdowns.compute_weekly_rollup(
        *load_history_and_dictionary(spark, data_dir)
    )


def demand_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile demand counts with the two feeds, showing each feed's contribution and any ID collisions."""
    return breakdowns.demand_by_feed(*load_history_and_dictionary(spark, data_dir))


def demand_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each technology's postings by seniority, allowed location and employment type."""
    return breakdowns.demand_by_segment(*load_history_and_dictionary(spark, data_dir))


def timezone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings per technology that are open to candidates in each time zone."""
    return breakdowns.timezone_coverage(*load_history_and_dictionary(spark, data_dir))


def unexpired_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with counts of unexpired and newly published postings."""
    return breakdowns.unexpired_demand(*load_history_and_dictionary(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log of technologies whose demand or typical salary moved past a threshold within a week."""
    return record_alerts(
        create_empty_warehouse(spark), *load_history_and_dictionary(spark, data_dir)
    )


def tech_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for technologies that appear in the same posting."""
    return stacks.compute_cooccurrence(*load_history_and_dictionary(spark, data_dir))


def frequent_tech_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five technologies across postings."""
    return stacks.find_frequent_stacks(*load_history_and_dictionary(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by centrality in the tag co-occurrence graph."""
    return centrality.compute_tag_centrality(Dataset(spark, data_dir).history())


def approx_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings per technology over a trailing 28-day window from stored daily sketches."""
    return sketches.estimate_rolling_demand(
        store_sketches(
            create_empty_warehouse(spark), *load_history_and_dictionary(spark, data_dir)
        )
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most frequent raw tags without counting the entire long tail."""
    return sketches.find_frequent_tags(Dataset(spark, data_dir).history())
