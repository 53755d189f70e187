"""Daily pipeline: ingest landed responses, update the history and demand table, run checks and publish the report."""

import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from demandlens.feeds import Feed
from demandlens.operators.demand import daily_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.plans import models
from demandlens.plans.ingest import ingest
from demandlens.plans.notices import logger
from demandlens.scratch import materialize
from demandlens.session import run_concurrently
from demandlens.sources.day_table import Days
from demandlens.sources.files import Location
from demandlens.sources.landing import LandingZone
from demandlens.sources.warehouse import Warehouse


def _run_stage_once(
    checkpoint: Location, input_files: list[str], run_stage: Callable[[], None]
) -> None:
    """Run a stage unless `checkpoint` shows that an interrupted run already completed it for the same input files."""
    fingerprint = hashlib.sha256(json.dumps(sorted(input_files)).encode()).hexdigest()
    if checkpoint.read_text() == fingerprint:
        logger.info("Resuming after %s", checkpoint.path)
        return
    run_stage()
    checkpoint.write_text(fingerprint)


def _has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return left.subtract(right).union(right.subtract(left)).isEmpty()


def _update_models(warehouse: Warehouse, keywords: DataFrame, days: Days) -> None:
    """Recompute and check only `days` if demand was built with the same keywords; otherwise run a full refresh."""
    keywords = materialize(keywords)
    demand = warehouse.demand()
    published = models.read_published_keywords(warehouse)
    if days is not None and not (
        demand.is_built()
        and published is not None
        and _has_same_rows(published, keywords)
    ):
        days = None
    with models.stage_model_inputs(warehouse.history(days)) as staged:
        if days is None:
            models.rebuild_demand(warehouse, staged, Dictionary(keywords))
            warehouse.publish(models.KEYWORDS_TABLE, keywords)
        else:
            demand.refresh(days, daily_demand(staged, Dictionary(keywords)))
        run_concurrently(
            warehouse.spark,
            lambda: models.check_models(
                warehouse, models.get_models_to_check(staged, demand.read(days))
            ),
            lambda: models.publish_report(warehouse),
        )


def daily_run(
    warehouse: Warehouse, landing: LandingZone, keywords: DataFrame, days: Days = None
) -> None:
    """Ingest all feeds, update and check the models, and write the report for the latest day.

    If `days` is given, only those days are ingested, recomputed and checked. A run that fails validation does not
    block other runs or feeds. Call again to resume after an interruption: completed ingests are skipped, which
    preserves their counts in the run log, and the remaining stages are idempotent.
    """
    checkpoints = {
        feed: warehouse.state("daily_run") / f"ingest_{feed.identifier}"
        for feed in warehouse.feeds()
    }

    def ingest_once(feed: Feed) -> None:
        _run_stage_once(
            checkpoints[feed],
            landing.read(feed, days).inputFiles(),
            partial(ingest, warehouse, landing, feed, days),
        )

    run_concurrently(
        warehouse.spark, *(partial(ingest_once, feed) for feed in checkpoints)
    )
    _update_models(warehouse, keywords, days)
    for checkpoint in checkpoints.values():
        checkpoint.write_text("")
