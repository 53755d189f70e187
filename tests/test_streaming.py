"""Tests for streaming queries, fed in multiple batches with a restart before each."""

from pathlib import Path
from random import Random

import pytest

from demandlens.feeds import PAGED
from demandlens.plans.loading import import_history
from demandlens.queries import streams
from demandlens.queries.inputs import read_snapshots_with_title
from demandlens.queries.plain_sql import plain_sql
from demandlens.sources.dataset import Dataset
from demandlens.streaming import demand, ingest
from tests.support.comparison import assert_matches_sql
from tests.support.rows import (
    TABLE_SCHEMAS,
    day,
    collect_dicts,
    make_df,
    make_history_df,
    land,
    make_paged_response,
    make_paged_record,
    make_snapshot_row,
    collect_sorted_tuples,
)


def make_batches_with_duplicates(df):
    """Randomly split the rows into two batches, repeating a few rows from the first in the second."""
    rows = collect_dicts(df)
    Random(1).shuffle(rows)
    midpoint = len(rows) // 2
    return rows[:midpoint], rows[midpoint:] + rows[:3]


def deliver_batch(spark, input_dir, table_name, rows):
    make_df(spark, rows, TABLE_SCHEMAS[table_name]).write.parquet(
        str(input_dir / f"{table_name}.parquet"), mode="append"
    )
    return Dataset(spark, input_dir, streaming=True)


def assert_matches_batch_result(result_df, query, data_dir):
    assert_matches_sql(result_df.toArrow(), plain_sql(query), data_dir, query.__name__)


def test_late_arriving_earlier_attempt_rolls_back_loaded_run(spark, warehouse, landing):
    def ingest_and_get_state(*pages):
        land(landing, PAGED, *pages)
        ingest.ingest_stream(warehouse, PAGED, landing.stream(PAGED))
        status = dict(
            collect_sorted_tuples(warehouse.run_log(PAGED).read(), "run_id", "status")
        )["main"]
        return status, dict(
            collect_sorted_tuples(
                read_snapshots_with_title(warehouse, PAGED), "source_job_id", "title"
            )
        )

    import_history(
        warehouse,
        make_history_df(
            spark, [make_snapshot_row("paged", "stored", 0, title="Stored")]
        ),
    )
    stored_record, shared_record, new_record = (
        make_paged_record(guid, title="Main") for guid in ("stored", "shared", "new")
    )
    other_run_response = make_paged_response(
        "rival", 0, [make_paged_record("shared", title="Rival")], 1, hour=1
    )
    titles_without_main = {"stored": "Stored", "shared": "Rival"}

    assert ingest_and_get_state(
        other_run_response,
        make_paged_response("main", 0, [stored_record, shared_record], 3),
    ) == ("incomplete", titles_without_main)
    assert ingest_and_get_state(
        make_paged_response("main", 2, [new_record], 3, attempt=2)
    ) == ("passed", dict.fromkeys(["stored", "shared", "new"], "Main"))
    assert ingest_and_get_state(
        make_paged_response("main", 2, [None], 3, attempt=1)
    ) == ("invalid", titles_without_main)


def test_stream_started_on_empty_landing_zone_picks_up_new_files(
    spark, landing, tmp_path
):
    writer = (
        landing.stream(PAGED).writeStream.format("memory").queryName("landed_later")
    )
    query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
    try:
        query.processAllAvailable()
        land(landing, PAGED, make_paged_response("run", 0, [], 0, on=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        spark.table("landed_later"), "run_id", "snapshot_date"
    ) == [("run", day(2))]


def corrupt_day_partition(warehouse, day_offset, *tables):
    """Overwrite a date partition's files with invalid bytes so that any job reading them fails."""
    for table in tables:
        files = list(
            Path(warehouse.root.path, table).glob(f"*={day(day_offset)}/part-*")
        )
        assert files
        for file in files:
            file.write_bytes(b"spoilt")


def test_paged_micro_batch_skips_unrelated_partitions(warehouse, landing):
    land(
        landing,
        PAGED,
        make_paged_response("old", 0, [make_paged_record("a")], 1),
        make_paged_response("open", 0, [make_paged_record("b")], 2, on=1),
    )
    ingest.ingest_stream(warehouse, PAGED, landing.stream(PAGED))
    corrupt_day_partition(
        warehouse,
        0,
        "paged_snapshots.parquet",
        *(f"state/ingest_paged/{log}" for log in ("answers", "records")),
    )
    land(
        landing,
        PAGED,
        make_paged_response("open", 1, [make_paged_record("c")], 2, on=2),
    )
    ingest.ingest_stream(warehouse, PAGED, landing.stream(PAGED))
    assert collect_sorted_tuples(
        warehouse.history([day(1), day(2)]), "source_job_id"
    ) == [("b",), ("c",)]
