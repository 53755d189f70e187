"""Queries for keeping the keyword dictionary in sync with posting tags."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.analytics import curation
from demandlens.learning import suggestions
from demandlens.operators.dictionary import Dictionary
from demandlens.queries.inputs import load_history_and_dictionary
from demandlens.sources.dataset import Dataset


def unmatched_tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags with no dictionary match by posting count."""
    return curation.rank_unmatched_tags(*load_history_and_dictionary(spark, data_dir))


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that match nothing, or that inflate demand by matching mostly inside other words."""
    return curation.audit_keywords(*load_history_and_dictionary(spark, data_dir))


def near_miss_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched tags that use a known technology's display name or differ only by a separator or typo."""
    history, dictionary = load_history_and_dictionary(spark, data_dir)
    unmatched = curation.find_unmatched_tags(history, dictionary).select(
        "tag", "postings"
    )
    return curation.find_near_misses(unmatched, dictionary).select(
        "tag", "technology", "reason", "postings"
    )


def untagged_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each technology appears in posting text without a tag. Demand counts miss these mentions."""
    return curation.text_mentions(*load_history_and_dictionary(spark, data_dir))


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the full demand history would change under the draft dictionary."""
    data = Dataset(spark, data_dir)
    return curation.compute_dictionary_change_impact(
        data.history(), Dictionary(data.keywords()), Dictionary(data.draft_keywords())
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dictionary entries for unmatched tags whose usage resembles that of known technologies."""
    return suggestions.suggest_keywords(*load_history_and_dictionary(spark, data_dir))
