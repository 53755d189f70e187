"""Incremental updates to the demand table from a stream of loads."""

from pyspark.sql import DataFrame

from demandlens import schemas
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.upsert import incoming_from_loads, compact_updated_keys
from demandlens.plans.loading import upsert_feeds
from demandlens.plans.models import rebuild_demand, refresh_demand
from demandlens.scratch import working_table
from demandlens.sources.day_table import DayTable, distinct_days
from demandlens.sources.warehouse import Warehouse
from demandlens.streaming.runner import run_stream

_LOAD_LOG_SCHEMA = f"feed string, {schemas.SNAPSHOTS_SCHEMA}, arrival struct<received_at: timestamp, record_id: bigint>"


def demand_stream(
    warehouse: Warehouse,
    loads: DataFrame,
    dictionary: Dictionary,
    interval: str | None = None,
) -> None:
    """Upsert a stream of loads into the history and recompute demand for the days in each micro-batch.

    Recomputing retracts the counts of replaced postings. All load rows are logged by day, so a late-arriving row
    cannot overwrite one with a later `received_at`.
    """
    state_dir = warehouse.state("demand")
    load_log = DayTable(state_dir / "loads", _LOAD_LOG_SCHEMA)
    if not warehouse.demand().is_built():
        rebuild_demand(warehouse, warehouse.history(), dictionary)

    def process_batch(batch: DataFrame) -> None:
        incoming = incoming_from_loads(batch, warehouse.feeds())
        days = distinct_days(incoming)
        load_log.append(incoming)
        with working_table(
            compact_updated_keys(load_log.read(days), incoming, "feed")
        ) as latest_records:
            upsert_feeds(warehouse, latest_records)
        refresh_demand(warehouse, dictionary, days)

    run_stream(loads, state_dir, process_batch, interval)
