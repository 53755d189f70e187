"""Queries for job postings and hiring companies."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.analytics import companies, duplicates, lifecycle
from demandlens.plans.marts import publish_companies, publish_postings
from demandlens.queries.inputs import (
    load_history_and_dictionary,
    create_empty_warehouse,
)
from demandlens.sources.dataset import Dataset


def posting_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the posting dimension: one row per posting with its latest attributes and lifecycle."""
    return publish_postings(
        create_empty_warehouse(spark), Dataset(spark, data_dir).history()
    )


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each posting's title, salary and tags."""
    return lifecycle.posting_versions(Dataset(spark, data_dir).history())


def daily_posting_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and removed postings per day."""
    return lifecycle.compute_daily_flow(Dataset(spark, data_dir).history())


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting survival curves per technology, treating open postings as right-censored."""
    return lifecycle.compute_survival_curves(
        *load_history_and_dictionary(spark, data_dir)
    )


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the company dimension: one row per company with its posting volume and top technology."""
    return publish_companies(
        create_empty_warehouse(spark), *load_history_and_dictionary(spark, data_dir)
    )


def top_companies_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hiring companies for each technology and their share of its postings."""
    return companies.rank_top_companies(*load_history_and_dictionary(spark, data_dir))


def technology_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hiring companies and first-time adopters per technology and week."""
    return companies.technology_adoption(*load_history_and_dictionary(spark, data_dir))


def duplicate_posting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate postings of the same job, reposted or cross-posted under different IDs."""
    return duplicates.find_duplicate_clusters(Dataset(spark, data_dir).history())


def deduplicated_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of deduplicated jobs and posting IDs to show inflation from reposts and cross-posts."""
    return duplicates.deduplicated_demand(*load_history_and_dictionary(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds' deduplicated job coverage and timeliness per technology, and estimate jobs both miss."""
    return duplicates.feed_overlap(*load_history_and_dictionary(spark, data_dir))


def reposting_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that repost the same job under new IDs, and how long they keep reposting it."""
    return duplicates.reposting_companies(Dataset(spark, data_dir).history())
