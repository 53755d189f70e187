"""Onboard new sources: each gets its own snapshot table and attribution, and is included in demand counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from demandlens import schemas
from demandlens.feeds import PAGED
from demandlens.operators.demand import daily_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.registry import attach_registry
from demandlens.operators.upsert import count_changes, incoming_from_loads
from demandlens.plans.loading import upsert_feeds
from demandlens.plans.models import stage_model_inputs
from demandlens.scratch import materialize
from demandlens.sources.day_table import distinct_days
from demandlens.sources.warehouse import Warehouse

REGISTRY_TABLE = "feed_sources"

_FEED_DAY_KEY = ["feed", "snapshot_date"]


def register_sources(warehouse: Warehouse, registry: DataFrame) -> None:
    """Publish the registry and add a paged-format feed, named after the source, for each source without a feed."""
    published_registry = warehouse.publish(REGISTRY_TABLE, materialize(registry))
    sources = {row.source for row in published_registry.select("source").collect()}
    existing_feed_names = {feed.name for feed in warehouse.feeds()}
    warehouse.add_feeds(
        *(PAGED.named(source) for source in sources - existing_feed_names)
    )


def load_with_attribution(
    warehouse: Warehouse, loads: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Upsert loads into their sources' feeds and refresh the demand table.

    Returns one row per feed and loaded day with the `inserted` and `updated` counts, the day's mention counts for that
    feed and across all feeds, and the `attribution` of the registered source matching the feed name.
    """
    feeds = warehouse.feeds()
    demand = warehouse.demand()
    for feed in feeds:
        warehouse.snapshots(feed).recover()
    incoming = incoming_from_loads(loads, feeds)
    days = distinct_days(incoming)
    changes = materialize(count_changes(warehouse.history(days), incoming, "feed"))
    upsert_feeds(warehouse, incoming)

    stale_days = days if demand.is_built() else None
    with stage_model_inputs(warehouse.history(stale_days)) as parsed:
        demand.refresh(stale_days, daily_demand(parsed, dictionary))
        mentions = dictionary.mentions(
            parsed.filter(col("snapshot_date").isin(days)),
            [*_FEED_DAY_KEY, "source_job_id"],
        )
        feed_mentions = materialize(
            mentions.groupBy(*_FEED_DAY_KEY).agg(count("*").alias("feed_mentions"))
        )

    change_counts = changes.groupBy(*_FEED_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("inserted", "updated"))
    )
    total_mentions = (
        demand.read(days)
        .groupBy("snapshot_date")
        .agg(F.sum("job_count").alias("mentions"))
    )
    feed_names = lit([feed.name for feed in feeds])
    daily_totals = (
        changes.select("snapshot_date")
        .distinct()
        .join(total_mentions, "snapshot_date", "left")
    )
    metrics = (
        daily_totals.withColumn("feed", explode(feed_names))
        .join(change_counts, _FEED_DAY_KEY, "left")
        .join(feed_mentions, _FEED_DAY_KEY, "left")
    )
    registry = warehouse.table(REGISTRY_TABLE, schemas.REGISTRY_SCHEMA)
    with_attribution = attach_registry(
        metrics.fillna(0).withColumn("source", col("feed")), registry
    )
    return with_attribution.select(
        *_FEED_DAY_KEY,
        "inserted",
        "updated",
        "feed_mentions",
        "mentions",
        "attribution"
    )
