"""Volume monitoring for incoming loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if

from demandlens import schemas
from demandlens.functions.dates import utc_date, utc_hour
from demandlens.operators.upsert import filter_known_feeds
from demandlens.sources.day_table import DayTable, distinct_days
from demandlens.sources.warehouse import Warehouse
from demandlens.streaming.runner import run_stream

_LOAD_EVENTS_SCHEMA = "feed string, hour_start timestamp, source_job_id string, record_id bigint, is_backfill boolean, received_date date"


def _to_load_events(loads: DataFrame) -> DataFrame:
    received_at = col("received_at")
    return filter_known_feeds(loads).select(
        "feed",
        utc_hour(received_at).alias("hour_start"),
        "source_job_id",
        "record_id",
        (col("snapshot_date") < utc_date(received_at)).alias("is_backfill"),
        utc_date(received_at).alias("received_date"),
    )


def _aggregate_hourly_metrics(events: DataFrame) -> DataFrame:
    hourly_groups = events.distinct().groupBy("feed", "hour_start", "received_date")
    return hourly_groups.agg(
        count("*").alias("records"),
        count_distinct("source_job_id").alias("postings"),
        count_if("is_backfill").alias("backfill_records"),
    )


def load_volume_stream(
    warehouse: Warehouse, loads: DataFrame, interval: str | None = None
) -> DayTable:
    """Maintain counts of records, distinct postings and backfilled records per feed and UTC hour.

    Redelivered records are deduplicated however late they arrive. Duplicates share the same hour, so logging one small
    event per record, partitioned by date, is enough to recompute affected hours exactly without growing executor state.
    """
    state_dir = warehouse.state("load_volume")
    log = DayTable(state_dir / "receipts", _LOAD_EVENTS_SCHEMA, "received_date")
    table = warehouse.day_table(
        "load_volume", schemas.LOAD_VOLUME_SCHEMA, "received_date"
    )
    keys = ["feed", "hour_start"]

    def process_batch(batch: DataFrame) -> None:
        days = distinct_days(batch, "received_date")
        log.append(batch)
        # Safe to broadcast: at most 24 rows per feed and day.
        batch_hours = broadcast(batch.select(*keys).distinct())
        table.replace_rows(
            _aggregate_hourly_metrics(
                log.read(days).join(batch_hours, keys, "left_semi")
            ),
            keys,
            days,
        )

    run_stream(_to_load_events(loads), state_dir, process_batch, interval)
    return table
