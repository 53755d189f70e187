"""Queries for advertised salaries."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.analytics import salaries, sketches
from demandlens.queries.inputs import load_history_and_dictionary
from demandlens.sources.dataset import Dataset


def salary_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize salary distribution and disclosure per technology, currency and pay period."""
    return salaries.salary_by_technology(*load_history_and_dictionary(spark, data_dir))


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly trend in each technology's median advertised salary."""
    return salaries.salary_trend(*load_history_and_dictionary(spark, data_dir))


def salary_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether salaries differ significantly between postings with and without each technology."""
    return salaries.salary_significance(*load_history_and_dictionary(spark, data_dir))


def salary_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings with zero salaries, inverted ranges or extreme outliers, which skew the other salary metrics."""
    return salaries.detect_salary_issues(Dataset(spark, data_dir).history())


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per technology group, weighting postings by days listed."""
    return sketches.estimate_pay_quantiles(
        *load_history_and_dictionary(spark, data_dir)
    )
