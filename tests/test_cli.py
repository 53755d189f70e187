"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from demandlens.cli import main
from demandlens.feeds import ARRAY
from demandlens.sources.warehouse import Warehouse
from tests.support.rows import (
    make_response,
    make_array_record,
    day,
    land,
    collect_sorted_tuples,
)


def run(*args):
    main([str(arg) for arg in args])


def test_daily_run_report_backup_restore_and_delete_end_to_end(
    spark, warehouse, landing, tmp_path, capsys
):
    root = warehouse.root.path
    land(
        landing,
        ARRAY,
        *(
            make_response(
                [make_array_record("a", tags=["kafka"])],
                f"run {day_offset}",
                day_offset,
            )
            for day_offset in range(3)
        ),
    )
    run(
        "daily",
        "--landing",
        landing.root.path,
        "--warehouse",
        root,
        "--days",
        f"{day(0)}..{day(1)}",
    )
    run("report", "--warehouse", root, "--section", "top")
    assert "Kafka" in capsys.readouterr().out

    # Dummy encryption key for testing only.
    (tmp_path / "key").write_text("00112233445566778899aabbccddeeff\n")
    backup_args = ["--backup", tmp_path / "backup", "--key-file", tmp_path / "key"]
    run("backup", "--warehouse", root, *backup_args)
    run("restore", "--warehouse", tmp_path / "restored", *backup_args)
    assert collect_sorted_tuples(
        Warehouse(spark, tmp_path / "restored").history()
    ) == collect_sorted_tuples(warehouse.history())

    run("delete-day", "--warehouse", root, "--feed", "array", "--day", day(1))
    run(
        "sql",
        "SELECT * FROM tech_demand",
        "--warehouse",
        root,
        "--output",
        tmp_path / "stored",
    )
    run("query", "tech_demand", "--data", root, "--output", tmp_path / "recounted")
    for output in ("stored", "recounted"):
        assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / output))) == [
            (day(0), "Kafka", "data_eng", 1)
        ]


@pytest.mark.parametrize(
    "options",
    [["--feed", "forum"], ["--feed", "array", "--days", "2026-04-07..2026-04-06"]],
)
def test_invalid_arguments_exit_before_running_any_job(options):
    with pytest.raises(SystemExit):
        run("ingest", "--landing", "unused", "--warehouse", "unused", *options)
