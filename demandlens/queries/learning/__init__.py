"""Queries backed by ML models trained on the posting history."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.learning import classifiers, forecast, premiums, roles, salary
from demandlens.queries.inputs import materialize_demand, load_history_and_dictionary
from demandlens.sources.dataset import Dataset


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual salary of every posting with a model trained on postings that disclose one."""
    return salary.estimate_salaries(*load_history_and_dictionary(spark, data_dir))


def salary_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each technology's annual salary premium, controlling for seniority, employment type and location."""
    return premiums.estimate_salary_premiums(
        *load_history_and_dictionary(spark, data_dir)
    )


def infer_tech_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict technology group probabilities from each posting's text, so that untagged postings can be counted."""
    return classifiers.infer_groups(*load_history_and_dictionary(spark, data_dir))


def infer_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer seniority for every posting, training on the paged feed because the array feed has no labels."""
    return classifiers.infer_seniority(Dataset(spark, data_dir).history())


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each technology's daily demand one week ahead, with a backtest on the last week."""
    return forecast.forecast_demand(materialize_demand(spark, data_dir))


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into eight role profiles by their required technologies."""
    return roles.cluster_roles(*load_history_and_dictionary(spark, data_dir))
