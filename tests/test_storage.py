"""Tests for date-partitioned tables, the loader and backups."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from demandlens import schemas
from demandlens.feeds import ARRAY, PAGED
from demandlens.operators.upsert import RunMetadata
from demandlens.plans.backups import back_up_history, restore_history
from demandlens.plans.loading import apply_loads, import_history, load_records
from demandlens.sources.backup import (
    BackupError,
    read_backup,
    verify_restore,
    write_backup,
)
from demandlens.sources.day_table import DayTable
from demandlens.sources.files import Location
from demandlens.sources.warehouse import Warehouse
from tests.support.rows import (
    read_parquet_bytes,
    day,
    collect_dicts,
    make_df,
    make_history_df,
    make_timestamp,
    make_load_record,
    make_snapshot_row,
    collect_sorted_tuples,
)

# Dummy encryption key for tests only.
KEY = b"0123456789abcdef0123456789abcdef"


@pytest.fixture
def stored(spark, warehouse):
    rows = [
        make_snapshot_row("paged", job_id, day_offset, title="Stored")
        for job_id in "ab"
        for day_offset in (0, 1)
    ]
    import_history(warehouse, make_history_df(spark, rows))
    return warehouse.snapshots(PAGED)


def test_loading_twice_inserts_and_then_updates(spark, warehouse):
    records_df = make_df(
        spark, [("p1", "One"), ("p2", None)], "guid string, title string"
    )
    load_results = [
        load_records(
            warehouse, PAGED, records_df, RunMetadata(run_id, snapshot_date=day(0))
        )
        for run_id in ("run-1", "run-2")
    ]
    counts = [
        collect_sorted_tuples(changes_df, "inserted", "updated", "total")
        for changes_df in load_results
    ]
    assert counts == [[(2, 0, 2)], [(0, 2, 2)]]
    assert collect_sorted_tuples(
        warehouse.history(),
        "source",
        "source_job_id",
        "snapshot_date",
        "run_id",
        "payload",
    ) == [
        ("paged", "p1", day(0), "run-2", '{"guid":"p1","title":"One"}'),
        ("paged", "p2", day(0), "run-2", '{"guid":"p2","title":null}'),
    ]


def test_load_defaults_to_current_date_and_single_run_id_and_accepts_integer_ids(
    spark, warehouse
):
    rows = [(7, "First", 1), (7, "Last", 3), (7, "Middle", 2), (8, "", 4)]
    records_df = make_df(spark, rows, "guid int, title string, n int")
    changes_df = load_records(warehouse, ARRAY, records_df, order_column="n")
    assert collect_sorted_tuples(changes_df, "inserted", "updated") == [(2, 2)]
    job_7, job_8 = collect_dicts(warehouse.history().orderBy("source_job_id"))
    assert (job_7["source_job_id"], job_7["payload"]) == (
        "7",
        '{"guid":7,"title":"Last"}',
    )
    assert job_7["run_id"] and job_7["run_id"] == job_8["run_id"]
    assert (
        job_7["snapshot_date"]
        == job_7["loaded_at"].astimezone(UTC).date()
        <= datetime.now(UTC).date()
    )


def test_empty_load_writes_nothing(spark, warehouse):
    changes_df = load_records(
        warehouse,
        PAGED,
        make_df(spark, [], "guid string"),
        RunMetadata("run", snapshot_date=day(0)),
    )
    assert collect_sorted_tuples(changes_df) == [("run", day(0), 0, 0, 0)]
    assert (
        apply_loads(
            warehouse,
            make_df(
                spark,
                [make_load_record("forum", "a", 0, make_timestamp(0))],
                schemas.LOADS_SCHEMA,
            ),
        )
        == []
    )
    assert (
        warehouse.snapshots(PAGED).location.names()
        == warehouse.snapshots(ARRAY).location.names()
        == []
    )


def test_upsert_preserves_source_and_files_in_other_partitions(
    spark, warehouse, stored
):
    other_partition_path = f"{stored.location.path}/snapshot_date={day(0)}"
    files_before = read_parquet_bytes(other_partition_path)
    loads_df = make_df(
        spark,
        [
            make_load_record("paged", "a", 1, make_timestamp(-9), title="New")
            | {"source": "mirror"}
        ],
        schemas.LOADS_SCHEMA,
    )
    assert apply_loads(warehouse, loads_df) == [day(1)]
    assert files_before and read_parquet_bytes(other_partition_path) == files_before
    assert collect_sorted_tuples(stored.read([day(1)]), "source", "payload") == [
        ("paged", '{"title": "New"}'),
        ("paged", '{"title": "Stored"}'),
    ]


def test_failed_rewrite_preserves_existing_rows(stored):
    rows_before = collect_sorted_tuples(stored.read())
    with pytest.raises(SparkRuntimeException, match="broken"):
        stored.rewrite(
            [day(0)],
            lambda df: df.withColumn("payload", raise_error("broken").cast("string")),
        )
    assert collect_sorted_tuples(stored.read()) == rows_before


def test_next_write_recovers_interrupted_publish(spark, warehouse, stored, monkeypatch):
    def clear_partition_and_interrupt(table, df):
        table._empty_partition(day(1))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayTable, "_overwrite_partitions", clear_partition_and_interrupt)
        stored.rewrite([day(1)], lambda df: df)
    apply_loads(
        warehouse,
        make_df(
            spark,
            [make_load_record("paged", "c", 1, make_timestamp(1))],
            schemas.LOADS_SCHEMA,
        ),
    )
    assert collect_sorted_tuples(stored.read([day(1)]), "source_job_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_recovery_publishes_staged_files_unchanged_after_partial_publish(
    stored, monkeypatch
):
    original_move_into = Location.move_into
    rows_before = collect_sorted_tuples(stored.read())

    def interrupt_on_second_partition(file, folder):
        if folder.name.endswith(str(day(1))):
            raise KeyboardInterrupt
        original_move_into(file, folder)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_into", interrupt_on_second_partition)
        stored.rewrite([day(0), day(1)], lambda df: df)
    staged_files = {
        path.partition("/")[2]: content
        for path, content in read_parquet_bytes(
            f"{stored.location.path}/_staged"
        ).items()
    }
    stored.recover()
    assert collect_sorted_tuples(stored.read()) == rows_before
    assert (
        staged_files
        and staged_files.items() <= read_parquet_bytes(stored.location.path).items()
    )


def test_cleared_partition_is_deleted_and_can_be_reloaded(spark, warehouse, stored):
    for snapshot_date in (day(1), day(1), day(9)):
        stored.clear_day(snapshot_date)
    assert (
        collect_sorted_tuples(spark.read.parquet(stored.location.path), "snapshot_date")
        == [(day(0),)] * 2
    )
    apply_loads(
        warehouse,
        make_df(
            spark,
            [make_load_record("paged", "c", 1, make_timestamp(1))],
            schemas.LOADS_SCHEMA,
        ),
    )
    assert collect_sorted_tuples(stored.read([day(1), day(9)]), "source_job_id") == [
        ("c",)
    ]


def test_read_scans_only_requested_partition(stored):
    assert {path.split("/")[-2] for path in stored.read([day(1)]).inputFiles()} == {
        f"snapshot_date={day(1)}"
    }


def test_rejects_non_warehouse_directory_and_import_into_non_empty_history(
    spark, warehouse, stored, tmp_path
):
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="not empty"):
        import_history(warehouse, make_history_df(spark, []))


def test_backup_round_trips_without_leaking_plaintext_or_key(
    spark, warehouse, tmp_path
):
    rows = [
        make_snapshot_row("paged", "a", 0, "confidential \0 \U0001f680"),
        make_snapshot_row("array", "", 1, "") | {"run_id": ""},
    ]
    history_df = make_history_df(spark, rows)
    back_up_history(history_df, tmp_path / "backup", KEY)
    restore_history(warehouse, tmp_path / "backup", KEY)
    assert collect_sorted_tuples(warehouse.history()) == collect_sorted_tuples(
        history_df
    )
    backup_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "backup").iterdir()
    )
    assert b"confidential" not in backup_bytes and KEY not in backup_bytes
    plan = (
        read_backup(spark, tmp_path / "backup", KEY)
        ._jdf.queryExecution()
        .toString()
        .lower()
    )
    assert KEY.hex() not in plan and KEY.decode() not in plan


def test_read_backup_fails_on_wrong_key_or_incomplete_backup(spark, tmp_path):
    write_backup(spark.range(3), tmp_path / "backup", KEY)
    with pytest.raises(SparkRuntimeException, match="AES_CRYPTO_ERROR"):
        read_backup(spark, tmp_path / "backup", KEY[::-1]).collect()
    with pytest.raises(BackupError, match="no finished backup"):
        read_backup(spark, tmp_path / "elsewhere", KEY)


@pytest.mark.parametrize(
    "restored", [[("ab", "")] * 2, [("a", "b")] * 2, [("ab", None)], [("ab", None)] * 3]
)
def test_verify_restore_detects_value_and_row_count_mismatches(spark, restored):
    schema = "left string, right string"
    with pytest.raises(BackupError):
        verify_restore(
            make_df(spark, [("ab", None)] * 2, schema), make_df(spark, restored, schema)
        )
