"""Queries for the data models, from staging to the demand fact table and its report."""

from pyspark.sql import DataFrame, SparkSession

from demandlens.feeds import ARRAY, PAGED
from demandlens.operators import tags
from demandlens.operators.audits import audit_models
from demandlens.operators.demand import daily_demand, sort_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.report import compute_summary_metrics, rank_demand
from demandlens.operators.staging import stage_snapshots
from demandlens.plans.daily import daily_run
from demandlens.plans.models import (
    backfill,
    build_models,
    get_models_to_check,
    latest_demand,
    latest_report,
    stage_model_inputs,
    rebuild_demand,
)
from demandlens.plans.star import StarSchema
from demandlens.queries.inputs import (
    create_warehouse_with_demand,
    load_history_and_dictionary,
    create_empty_warehouse,
    prepare_ingest,
)
from demandlens.scratch import materialize, scratch_path
from demandlens.sources.dataset import Dataset
from demandlens.sources.keywords import read_keywords_csv, write_keywords_csv
from demandlens.sources.warehouse import Warehouse


def _build_demand_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    rebuild_demand(warehouse, *load_history_and_dictionary(spark, data_dir))
    return warehouse


def stage_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the paged feed's stored payloads into 17 typed columns."""
    return stage_snapshots(Dataset(spark, data_dir).snapshots(PAGED), PAGED)


def stage_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the array feed's stored payloads into 12 typed columns, using the names shared by both feeds."""
    return stage_snapshots(Dataset(spark, data_dir).snapshots(ARRAY), ARRAY)


def job_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the posting-to-tag bridge table, with one row per ID, day and tag."""
    return tags.job_categories(Dataset(spark, data_dir).history())


def classify_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tags to technologies, including the matched keyword so that any demand count can be traced."""
    history, dictionary = load_history_and_dictionary(spark, data_dir)
    return dictionary.classify(tags.job_categories(history), "category")


def tech_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the demand fact table of distinct postings per technology and day."""
    return _build_demand_warehouse(spark, data_dir).demand().read()


def latest_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's dashboard data: summary metrics, top technologies, groups and coverage."""
    return latest_report(_build_demand_warehouse(spark, data_dir)).combined()


def rank_latest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's full ranking, including 'other'; the report shows only the top technologies."""
    return rank_demand(
        latest_demand(*load_history_and_dictionary(spark, data_dir))
    ).orderBy("position")


def sort_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the demand history by date, then by count, both descending."""
    return sort_demand(daily_demand(*load_history_and_dictionary(spark, data_dir)))


def dictionary_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary metrics to track growth in the unclassified share."""
    return compute_summary_metrics(
        daily_demand(*load_history_and_dictionary(spark, data_dir)), "snapshot_date"
    )


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 not-null checks on the staging, bridge and demand models."""
    history, dictionary = load_history_and_dictionary(spark, data_dir)
    with stage_model_inputs(history) as staged_df:
        return materialize(
            audit_models(
                get_models_to_check(staged_df, daily_demand(staged_df, dictionary))
            )
        )


def build_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and validate all models from a CSV seed of the dictionary. Return one row per model."""
    dataset = Dataset(spark, data_dir)
    seed_path = scratch_path(spark, "keywords")
    write_keywords_csv(dataset.keywords(), seed_path)
    return build_models(
        create_empty_warehouse(spark),
        dataset.history(),
        read_keywords_csv(spark, seed_path),
    )


def daily_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on both feeds' landed responses and return the demand table."""
    dataset = Dataset(spark, data_dir)
    warehouse, landing = prepare_ingest(dataset)
    daily_run(warehouse, landing, dataset.keywords())
    return warehouse.demand().read()


def backfill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending loads and return the before and after demand counts for the affected days."""
    dataset = Dataset(spark, data_dir)
    dictionary = Dictionary(dataset.keywords())
    return backfill(
        create_warehouse_with_demand(dataset, dictionary), dataset.loads(), dictionary
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the star schema, and return the sightings fact table joined to its dimensions."""
    star = StarSchema(create_empty_warehouse(spark))
    star.update(
        *load_history_and_dictionary(spark, data_dir),
        Dataset(spark, data_dir).registry()
    )
    return star.joined()
