"""Building the models from the history: dictionary, staging views, tag bridge, demand table and report."""

from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from demandlens import schemas
from demandlens.feeds import FEEDS, Feed
from demandlens.operators.audits import audit_models
from demandlens.operators.demand import compare_demand, daily_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.report import DemandReport
from demandlens.operators.staging import sightings, stage_snapshots
from demandlens.operators.tags import job_categories
from demandlens.plans.loading import apply_loads, filter_by_feed
from demandlens.plans.notices import logger, log_problems
from demandlens.scratch import materialize, working_table
from demandlens.sources.day_table import distinct_days
from demandlens.sources.warehouse import Warehouse

KEYWORDS_TABLE = "tech_keywords"
CHECKS_TABLE = "model_checks"
REPORT_TABLE = "latest_report"

STORED_MODELS = ("keywords", "tech_demand")


def build_view_models(
    history: DataFrame, feeds: Iterable[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """The models that are views of the history: a staging view per feed, and the tag bridge."""
    staging = {
        f"{feed.identifier}_staging": stage_snapshots(
            filter_by_feed(history, feed), feed
        )
        for feed in feeds
    }
    return {**staging, "job_categories": job_categories(history)}


def stage_model_inputs(history: DataFrame) -> AbstractContextManager[DataFrame]:
    """A working table with the only fields that the demand table and the checks need, so payloads are parsed once."""
    return working_table(sightings(history, "title", "categories"))


def get_models_to_check(parsed: DataFrame, demand: DataFrame) -> dict[str, DataFrame]:
    """The rows of all models that have checks, with at least their checked columns."""
    staging = {f"{feed.name}_staging": filter_by_feed(parsed, feed) for feed in FEEDS}
    return {**staging, "job_categories": job_categories(parsed), "tech_demand": demand}


def read_published_keywords(warehouse: Warehouse) -> DataFrame | None:
    """The dictionary that the stored demand table was built with, or None before the first full build."""
    return warehouse.published(KEYWORDS_TABLE, schemas.KEYWORDS_SCHEMA)


def register_models(models: Mapping[str, DataFrame]) -> None:
    """Make the models queryable by name in their session."""
    for name, rows in models.items():
        rows.createOrReplaceTempView(name)


def rebuild_demand(
    warehouse: Warehouse, history: DataFrame, dictionary: Dictionary
) -> None:
    """Build the demand table from the whole history, in place of the previous build."""
    warehouse.demand().overwrite(daily_demand(history, dictionary))


def refresh_demand(
    warehouse: Warehouse, dictionary: Dictionary, days: Collection[date]
) -> None:
    """Recount only the given days. Days are independent, so the table then equals a full rebuild."""
    warehouse.demand().refresh(days, daily_demand(warehouse.history(days), dictionary))


def check_models(warehouse: Warehouse, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the not-null checks, store their results and report failures. A failed check stops nothing."""
    checks = warehouse.publish(CHECKS_TABLE, audit_models(models))
    log_problems(checks.filter(~col("passed")).drop("passed"), "Failed not-null checks")
    return checks


def build_models(
    warehouse: Warehouse, history: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Publish and check all five models. Returns a row for each: kind, row_count, checks and failed_checks."""
    keywords = materialize(keywords)
    with stage_model_inputs(history) as parsed:
        rebuild_demand(warehouse, parsed, Dictionary(keywords))
        models = {
            "keywords": warehouse.publish(KEYWORDS_TABLE, keywords),
            **build_view_models(history, warehouse.feeds()),
            "tech_demand": warehouse.demand().read(),
        }
        register_models(models)
        checks = check_models(
            warehouse, get_models_to_check(parsed, models["tech_demand"])
        )
    unchecked = models["keywords"].agg(
        lit("keywords").alias("model"), count("*").alias("rows_checked")
    )
    return (
        checks.unionByName(unchecked, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            when(col("model").isin(*STORED_MODELS), "table")
            .otherwise("view")
            .alias("kind"),
            F.max("rows_checked").alias("row_count"),
            count("passed").cast("int").alias("checks"),
            count_if(~col("passed")).cast("int").alias("failed_checks"),
        )
    )


def backfill(
    warehouse: Warehouse, loads: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Apply late or corrected loads and refresh their days. Returns those days' counts before and after."""
    days = apply_loads(warehouse, loads)
    demand = warehouse.demand()
    demand.recover()
    before = materialize(demand.read(days))
    refresh_demand(warehouse, dictionary, days)
    return compare_demand(before, demand.read(days))


def latest_demand(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """The demand of the newest day that has any, counted from that day's payloads alone."""
    for day in reversed(distinct_days(history)):
        demand = materialize(
            daily_demand(history.filter(col("snapshot_date") == day), dictionary)
        )
        if not demand.isEmpty():
            return demand
    return daily_demand(history.limit(0), dictionary)


def latest_report(warehouse: Warehouse) -> DemandReport:
    """The report on the newest day of the stored demand table. No older day is read."""
    demand = warehouse.demand()
    for day in reversed(demand.days()):
        rows = demand.read([day])
        if not rows.isEmpty():
            return DemandReport.of(rows)
    logger.warning("There is no demand yet: ingest postings and build the models first")
    return DemandReport.of(demand.read([]))


def publish_report(warehouse: Warehouse) -> None:
    warehouse.publish(REPORT_TABLE, latest_report(warehouse).combined())
