"""Mart tables other than the demand fact: staged history, dimensions, alert log and sketches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from demandlens import schemas
from demandlens.analytics.alerts import (
    ALERT_KEY,
    AlertThresholds,
    detect_threshold_alerts,
)
from demandlens.analytics.companies import build_company_dimension
from demandlens.analytics.lifecycle import build_posting_dimension
from demandlens.analytics.sketches import build_daily_sketches
from demandlens.feeds import Feed
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.staging import stage_history
from demandlens.plans import models
from demandlens.plans.onboarding import REGISTRY_TABLE
from demandlens.plans.star import StarSchema
from demandlens.scratch import materialize
from demandlens.sources.day_table import Days, distinct_days
from demandlens.sources.warehouse import Warehouse


def publish_postings(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Rebuild the posting dimension and return the published table."""
    return warehouse.publish("postings", build_posting_dimension(history))


def publish_companies(
    warehouse: Warehouse, history: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Rebuild the company dimension and return the published table."""
    return warehouse.publish("companies", build_company_dimension(history, dictionary))


def record_alerts(
    warehouse: Warehouse,
    history: DataFrame,
    dictionary: Dictionary,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Insert new alerts into the alert log and return the full log. Does not send notifications."""
    alert_log = warehouse.alerts()
    alerts = materialize(detect_threshold_alerts(history, dictionary, thresholds))
    alert_log.rewrite(
        distinct_days(alerts),
        lambda existing: existing.unionByName(
            alerts.join(existing, ALERT_KEY, "left_anti")
        ),
    )
    return alert_log.read()


def store_sketches(
    warehouse: Warehouse, history: DataFrame, dictionary: Dictionary, days: Days = None
) -> DataFrame:
    """Refresh the sketches for the given days of `history` (all days if None) and return all stored sketches."""
    sketches = warehouse.demand_sketches()
    sketches.refresh(
        days, build_daily_sketches(_filter_by_days(history, days), dictionary)
    )
    return sketches.read()


def update_marts(
    warehouse: Warehouse, dictionary: Dictionary, days: Days = None
) -> None:
    """Refresh all marts for the changed days, or run a full refresh if `days` is None.

    Only those days' payloads are parsed. The dimensions span the whole history, but read it from the staged table.
    The star schema is also updated if it has already been built.
    """
    staged = warehouse.staged_history()
    thresholds = AlertThresholds()
    days = (
        sorted(days)
        if days is not None
        and staged.is_built()
        and warehouse.demand_sketches().is_built()
        else None
    )
    staged.refresh(days, stage_history(warehouse.history(days)))
    history = staged.read()
    comparison_days = (
        None
        if days is None
        else days + [day - timedelta(days=thresholds.days_apart) for day in days]
    )
    publish_postings(warehouse, history)
    publish_companies(warehouse, history, dictionary)
    record_alerts(
        warehouse, _filter_by_days(history, comparison_days), dictionary, thresholds
    )
    store_sketches(warehouse, history, dictionary, days)
    if StarSchema(warehouse).is_built():
        update_star(warehouse, history, dictionary, days)


def update_star(
    warehouse: Warehouse, history: DataFrame, dictionary: Dictionary, days: Days = None
) -> None:
    """Build the star schema or refresh the given days, using source names from the stored registry."""
    StarSchema(warehouse).update(
        history,
        dictionary,
        warehouse.table(REGISTRY_TABLE, schemas.REGISTRY_SCHEMA),
        days,
    )


def delete_day(
    warehouse: Warehouse, feed: Feed, day: date, dictionary: Dictionary
) -> None:
    """Delete a day from a feed's history and all downstream tables, including alerts derived from it."""
    warehouse.snapshots(feed).clear_day(day)
    if warehouse.demand().is_built():
        models.refresh_demand(warehouse, dictionary, [day])
        models.publish_report(warehouse)
    if warehouse.staged_history().is_built():
        affected_days = [day, day + timedelta(days=AlertThresholds().days_apart)]
        for alert_day in affected_days:
            warehouse.alerts().clear_day(alert_day)
        update_marts(warehouse, dictionary, affected_days)
    elif StarSchema(warehouse).is_built():
        update_star(warehouse, warehouse.history(), dictionary, [day])


def _filter_by_days(history: DataFrame, days: Days) -> DataFrame:
    return (
        history
        if days is None
        else history.filter(history["snapshot_date"].isin(list(days)))
    )
