"""Tests for the batch jobs: ingest, models, backfill, daily run and marts."""

import json

import pytest

from demandlens import schemas
from demandlens.analytics import breakdowns, curation, salaries
from demandlens.analytics.alerts import AlertThresholds
from demandlens.feeds import ARRAY, PAGED
from demandlens.operators.demand import daily_demand
from demandlens.operators.staging import stage_snapshots, stage_history
from demandlens.plans import daily, models
from demandlens.plans.ingest import ingest
from demandlens.plans.loading import apply_loads, import_history
from demandlens.plans.marts import record_alerts, update_marts
from demandlens.queries.inputs import load_history_and_dictionary
from tests.support.comparison import assert_tables_equal
from tests.support.rows import (
    KEYWORDS,
    make_response,
    make_array_record,
    read_parquet_bytes,
    day,
    make_dictionary,
    collect_dicts,
    make_df,
    make_history_df,
    make_timestamp,
    land,
    make_load_record,
    make_paged_response,
    make_paged_record,
    make_snapshot_row,
    collect_sorted_tuples,
)


def test_paged_ingest_loads_complete_valid_runs_and_logs_failed_runs(
    spark, warehouse, landing, caplog
):
    import_history(
        warehouse, make_history_df(spark, [make_snapshot_row("paged", "a", 0)])
    )
    land(
        landing,
        PAGED,
        make_paged_response(
            "good",
            0,
            [
                make_paged_record("a"),
                make_paged_record("b"),
                make_paged_record("b", pubDate=1.5, minSalary=1e7),
            ],
            2,
        ),
        make_paged_response("invalid", 0, [make_paged_record("c")], 2),
        make_paged_response("invalid", 1, [make_paged_record("d", title=None)], 2),
        make_paged_response("cut", 0, [make_paged_record("e")], 2),
    )
    ingest(warehouse, landing, PAGED)

    columns = [
        "run_id",
        "status",
        "advertised_total",
        "bad_fields",
        "missing_offset",
        "inserted",
        "updated",
    ]
    assert collect_sorted_tuples(warehouse.run_log(PAGED).read(), *columns) == [
        ("cut", "incomplete", 2, [], 1, 0, 0),
        ("good", "passed", 2, [], None, 1, 2),
        ("invalid", "invalid", 2, ["title"], None, 0, 0),
    ]
    assert "run_id=cut" in caplog.text and "bad_fields=['title']" in caplog.text
    payloads = dict(
        collect_sorted_tuples(warehouse.history(), "source_job_id", "payload")
    )
    payload = json.loads(payloads["b"])
    assert payloads.keys() == {"a", "b"} and list(payload) == PAGED.field_names
    assert (payload["pub_date"], payload["expiry_date"]) == (
        "1970-01-01T00:00:01.500000Z",
        None,
    )
    assert collect_sorted_tuples(
        stage_snapshots(warehouse.history(), PAGED), "min_salary"
    ) == [(None,), (10_000_000,)]


def test_array_ingest_by_day_quarantines_invalid_records_and_is_idempotent(
    warehouse, landing
):
    invalid_record = make_array_record(12, tags=None)
    duplicate_response = make_response(
        [{"notice": ""}, make_array_record("a"), invalid_record]
    )
    land(
        landing,
        ARRAY,
        duplicate_response,
        duplicate_response,
        make_response([make_array_record("b")], "next", on=1),
    )
    ingest(warehouse, landing, ARRAY, [day(0)])
    assert collect_sorted_tuples(warehouse.history(), "source_job_id") == [("a",)]
    assert collect_sorted_tuples(
        warehouse.run_log(ARRAY).read(), "records", "invalid_records", "inserted"
    ) == [(2, 1, 1)]

    initial_rows = collect_dicts(warehouse.history([day(0)]))
    ingest(warehouse, landing, ARRAY)
    assert (
        collect_dicts(warehouse.history([day(0)])) == initial_rows
        and warehouse.history().count() == 2
    )
    ((raw_id, bad_fields, record),) = collect_sorted_tuples(
        warehouse.rejected(ARRAY).read(), "raw_id", "bad_fields", "record"
    )
    assert (raw_id, bad_fields, json.loads(record)) == (
        "12",
        ["guid", "tags"],
        invalid_record,
    )


@pytest.mark.parametrize("step", ["upsert", "record_runs"])
def test_interrupted_ingest_resumes_with_correct_counts(
    warehouse, landing, monkeypatch, step
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    land(
        landing,
        ARRAY,
        make_response([make_array_record("a"), make_array_record("b")]),
        make_response([make_array_record("a")], "next", on=1),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(f"demandlens.plans.ingest.{step}", raise_interrupt)
        ingest(warehouse, landing, ARRAY, [day(0)])
    ingest(warehouse, landing, ARRAY)
    assert collect_sorted_tuples(
        warehouse.run_log(ARRAY).read(), "run_id", "inserted", "updated"
    ) == [("next", 1, 0), ("run", 2, 0)]
    assert warehouse.history().count() == 3


def test_run_spanning_two_days_is_loaded_on_second_day(warehouse, landing):
    land(
        landing,
        PAGED,
        make_paged_response(
            "night", 0, [make_paged_record("a"), make_paged_record("b")], 3, hour=22
        ),
        make_paged_response("later", 0, [make_paged_record("b")], 1, hour=23),
        make_paged_response("night", 2, [make_paged_record("c")], 3, on=1),
    )
    for day_offset in (0, 1):
        ingest(warehouse, landing, PAGED, [day(day_offset)])
    history_rows = collect_sorted_tuples(
        warehouse.history(), "source_job_id", "snapshot_date", "run_id"
    )
    assert history_rows == [
        ("a", day(0), "night"),
        ("b", day(0), "later"),
        ("c", day(1), "night"),
    ]
    assert (
        collect_sorted_tuples(warehouse.run_log(PAGED).read(), "status", "inserted")
        == [("passed", 1)] * 3
    )


def test_ingest_without_records_leaves_history_unchanged(spark, warehouse, landing):
    import_history(
        warehouse, make_history_df(spark, [make_snapshot_row("array", "a", 0)])
    )
    files_before = read_parquet_bytes(warehouse.snapshots(ARRAY).location.path)
    land(landing, ARRAY, make_response([{"notice": ""}]))
    ingest(warehouse, landing, ARRAY)
    assert read_parquet_bytes(warehouse.snapshots(ARRAY).location.path) == files_before


def test_models_are_queryable_by_name_and_replaced_on_rebuild(spark, warehouse, caplog):
    keywords_df = make_df(spark, KEYWORDS, schemas.KEYWORDS_SCHEMA)
    models.build_models(
        warehouse,
        make_history_df(
            spark, [make_snapshot_row("paged", "a", 0, categories=["Java"])]
        ),
        keywords_df,
    )
    assert "model=paged_staging, column_name=title" in caplog.text
    history_df = make_history_df(
        spark, [make_snapshot_row("array", "b", 1, position="Analyst", tags=["SQL"])]
    )
    models.build_models(
        warehouse, history_df, models.read_published_keywords(warehouse)
    )
    joined_df = spark.sql(
        """SELECT title, technology FROM array_staging JOIN job_categories USING (source_job_id)
           JOIN keywords ON keyword = category RIGHT JOIN tech_demand USING (technology)"""
    )
    assert collect_sorted_tuples(joined_df) == [("Analyst", "SQL")]


def test_backfill_rewrites_only_affected_partitions_and_removes_zero_counts(
    spark, warehouse
):
    import_history(
        warehouse,
        make_history_df(
            spark,
            [
                make_snapshot_row("paged", "a", day_offset, categories=["Java"])
                for day_offset in range(3)
            ],
        ),
    )
    dictionary = make_dictionary(spark)
    demand_table = warehouse.demand()
    models.rebuild_demand(warehouse, warehouse.history(), dictionary)
    unaffected_partition = f"{demand_table.location.path}/snapshot_date={day(0)}"
    files_before = read_parquet_bytes(unaffected_partition)

    rows = [
        make_load_record("paged", "a", 1, make_timestamp(5), categories=[]),
        make_load_record("paged", "a", 2, make_timestamp(5), categories=["SQL"]),
    ]
    changes_df = models.backfill(
        warehouse, make_df(spark, rows, schemas.LOADS_SCHEMA), dictionary
    ).drop("tech_group")
    assert collect_sorted_tuples(changes_df) == [
        (day(1), "Java", 1, 0),
        (day(2), "Java", 1, 0),
        (day(2), "SQL", 0, 1),
    ]
    assert collect_sorted_tuples(demand_table.read()) == collect_sorted_tuples(
        daily_demand(warehouse.history(), dictionary)
    )
    assert read_parquet_bytes(unaffected_partition) == files_before


def test_daily_run_resumes_after_interrupt_and_fully_recomputes_on_dictionary_change(
    spark, warehouse, landing, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    keywords_df = make_df(spark, KEYWORDS, schemas.KEYWORDS_SCHEMA)
    land(landing, ARRAY, make_response([make_array_record("a", tags=["Java", "hr"])]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(models, "rebuild_demand", raise_interrupt)
        daily.daily_run(warehouse, landing, keywords_df, [day(0)])
    daily.daily_run(warehouse, landing, keywords_df, [day(0)])
    assert collect_sorted_tuples(
        warehouse.run_log(ARRAY).read(), "inserted", "updated"
    ) == [(1, 0)]
    assert (
        collect_sorted_tuples(
            warehouse.published(models.CHECKS_TABLE, "passed boolean")
        )
        == [(True,)] * 13
    )

    first_partition = f"{warehouse.demand().location.path}/snapshot_date={day(0)}"
    files_before = read_parquet_bytes(first_partition)
    land(
        landing,
        ARRAY,
        make_response([make_array_record("b", tags=["SQL"])], "next", on=1),
    )
    daily.daily_run(warehouse, landing, keywords_df, [day(1)])
    assert read_parquet_bytes(first_partition) == files_before
    assert ("top", "SQL") in collect_sorted_tuples(
        warehouse.published(models.REPORT_TABLE, "section string, label string")
    )

    daily.daily_run(
        warehouse,
        landing,
        make_df(spark, [("People", "hr", "perk")], schemas.KEYWORDS_SCHEMA),
        [day(2)],
    )
    demand_rows = collect_sorted_tuples(
        warehouse.demand().read(), "snapshot_date", "technology"
    )
    assert demand_rows == [(day(0), "People"), (day(0), "other"), (day(1), "other")]


def test_alerts_are_deduplicated_and_thresholds_are_configurable(spark, warehouse):
    rows = [
        make_snapshot_row("paged", str(n), 0, categories=["Java", "SQL"])
        for n in range(8)
    ]
    rows += [
        make_snapshot_row(
            "paged", str(n), 7, categories=["Java", "SQL"][: 2 if n else 1]
        )
        for n in range(7)
    ]
    history_df = make_history_df(spark, rows)
    dictionary = make_dictionary(spark)
    assert collect_sorted_tuples(record_alerts(warehouse, history_df, dictionary)) == [
        (day(7), "SQL", "demand", 8, 6, "down")
    ]
    low_threshold_alerts_df = record_alerts(
        warehouse, history_df, dictionary, AlertThresholds(demand_percent=10)
    )
    assert collect_sorted_tuples(low_threshold_alerts_df, "technology") == [
        ("Java",),
        ("SQL",),
    ]


def test_marts_update_incrementally_without_restaging_existing_partitions(
    spark, warehouse
):
    import_history(
        warehouse,
        make_history_df(
            spark,
            [
                make_snapshot_row("paged", str(n), 0, categories=["Java"])
                for n in range(5)
            ],
        ),
    )
    update_marts(warehouse, make_dictionary(spark), [day(3)])
    first_partition = (
        f"{warehouse.staged_history().location.path}/snapshot_date={day(0)}"
    )
    files_before = read_parquet_bytes(first_partition)

    new_record = make_load_record(
        "paged", "0", 7, make_timestamp(7), categories=["Java"], company_name="Acme"
    )
    update_marts(
        warehouse,
        make_dictionary(spark),
        apply_loads(warehouse, make_df(spark, [new_record], schemas.LOADS_SCHEMA)),
    )
    assert files_before and read_parquet_bytes(first_partition) == files_before
    assert collect_sorted_tuples(warehouse.alerts().read()) == [
        (day(7), "Java", "demand", 5, 1, "down")
    ]
    assert collect_sorted_tuples(
        warehouse.demand_sketches().read(), "snapshot_date"
    ) == [(day(0),), (day(7),)]
    assert collect_sorted_tuples(
        warehouse.published("companies", "company string, first_seen date")
    ) == [("acme", day(0))]


@pytest.mark.parametrize(
    "analysis",
    [
        breakdowns.unexpired_demand,
        breakdowns.demand_by_segment,
        salaries.salary_trend,
        curation.text_mentions,
    ],
)
def test_staged_and_raw_history_produce_identical_results(spark, odd_dir, analysis):
    history_df, dictionary = load_history_and_dictionary(spark, odd_dir)
    assert_tables_equal(
        analysis(stage_history(history_df), dictionary).toArrow(),
        analysis(history_df, dictionary).toArrow(),
    )
