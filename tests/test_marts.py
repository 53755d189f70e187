"""Tests for additional feeds, the star schema and reconciliation across the warehouse lifecycle."""

import json
from dataclasses import replace

import pytest

from demandlens import schemas
from demandlens.cli import main
from demandlens.feeds import ARRAY, PAGED
from demandlens.operators.upsert import RunMetadata
from demandlens.plans import marts, models
from demandlens.plans.backups import back_up_history, restore_history
from demandlens.plans.ingest import ingest
from demandlens.plans.loading import import_history, load_records
from demandlens.plans.onboarding import load_with_attribution, register_sources
from demandlens.plans.reconciliation import reconcile
from demandlens.plans.star import (
    COMPANY_KEY_TABLE,
    StarSchemaIntegrityError,
    StarSchema,
)
from demandlens.queries.history import attach_source_registry
from demandlens.queries.models import tech_demand
from demandlens.sources.warehouse import Warehouse
from tests.support.rows import (
    make_response,
    make_array_record,
    read_parquet_bytes,
    day,
    make_dictionary,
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


def test_additional_feeds_are_loaded_counted_attributed_and_restored(
    spark, warehouse, landing, tmp_path
):
    root = warehouse.root.path
    records = spark.sql("SELECT 'a' AS guid, array('SQL') AS categories")
    load_records(
        warehouse, PAGED.named("forum"), records, RunMetadata(snapshot_date=day(0))
    )
    land(
        landing,
        ARRAY.named("list"),
        make_response([make_array_record("b", tags=["SQL"])]),
    )
    ingest(warehouse, landing, ARRAY.named("list"))
    (tmp_path / "sources.csv").write_text(
        "source,name,homepage,attribution_required\nlist,List,https://list.example,true"
    )
    main(["register", "--warehouse", root, "--registry", str(tmp_path / "sources.csv")])

    warehouse.publish(models.KEYWORDS_TABLE, make_dictionary(spark).entries)
    assert collect_sorted_tuples(
        tech_demand(spark, root), "technology", "job_count"
    ) == [("SQL", 2)]
    attributions = collect_sorted_tuples(
        attach_source_registry(spark, root), "feed", "attribution"
    )
    assert attributions == [
        ("forum", None),
        ("list", "Data from List (https://list.example)"),
    ]

    # Use a dummy encryption key for the test.
    restored = Warehouse(spark, tmp_path / "restored")
    backup_args = (tmp_path / "backup", bytes(32))
    back_up_history(warehouse.history(), *backup_args)
    restore_history(restored, *backup_args)
    assert collect_sorted_tuples(restored.history()) == collect_sorted_tuples(
        warehouse.history()
    )


def test_rejects_feed_incompatible_with_models(spark, warehouse):
    records = make_df(spark, [("a",)], "guid string")
    with pytest.raises(ValueError, match="cannot read the payloads"):
        load_records(
            warehouse,
            replace(PAGED, name="odd", payload_keys={"title": "headline"}),
            records,
        )
    with pytest.raises(ValueError, match="is in the paged format"):
        load_records(warehouse, ARRAY.named("paged"), records)


def test_onboarding_is_idempotent(spark, warehouse):
    loads = make_df(
        spark,
        [
            make_load_record("paged", "a", 0, make_timestamp(0), categories=["SQL"])
            | {"source": "forum"}
        ],
        schemas.LOADS_SCHEMA,
    )
    outcomes = []
    for _ in range(2):
        register_sources(
            warehouse,
            make_df(
                spark,
                [("forum", "Forum", "https://forum.example", True)],
                schemas.REGISTRY_SCHEMA,
            ),
        )
        report = load_with_attribution(warehouse, loads, make_dictionary(spark)).filter(
            "feed = 'forum'"
        )
        outcomes.append(
            (
                collect_sorted_tuples(report, "inserted", "updated", "mentions"),
                collect_sorted_tuples(warehouse.history()),
            )
        )
    assert [counts for counts, _ in outcomes] == [[(1, 0, 1)], [(0, 1, 1)]]
    assert outcomes[0][1] == outcomes[1][1] and outcomes[0][1][0][:2] == (
        "forum",
        "forum",
    )


def test_surrogate_keys_are_stable_across_added_reloaded_and_deleted_partitions(
    spark, warehouse
):
    star = StarSchema(warehouse)
    registry = make_df(spark, [], schemas.REGISTRY_SCHEMA)
    posting_keys, company_keys = set(), set()

    def update_and_collect(day_offsets, *postings):
        rows = [
            make_snapshot_row(
                feed, job_id, offset, company_name=company, categories=["SQL"]
            )
            for feed, job_id, offset, company in postings
        ]
        star.update(
            make_history_df(spark, rows),
            make_dictionary(spark),
            registry,
            [day(offset) for offset in day_offsets],
        )
        joined = collect_sorted_tuples(
            star.joined(),
            "feed",
            "source_job_id",
            "snapshot_date",
            "company",
            "company_key",
            "posting_key",
        )
        posting_keys.update((row[:2], row[5]) for row in joined)
        company_keys.update(row[3:5] for row in joined)
        return [row[:4] for row in joined]

    update_and_collect(
        [],
        ("paged", "m", 0, "Acme"),
        ("array", "m", 1, None),
        ("paged", "z", 2, "Zeta"),
    )
    first_partition_path = f"{star.fact.location.path}/snapshot_date={day(0)}"
    original_bytes = read_parquet_bytes(first_partition_path)
    assert update_and_collect(
        [1, 2, 3], ("paged", "a", 1, " "), ("paged", "z", 3, "ACME")
    ) == [
        ("paged", "a", day(1), None),
        ("paged", "m", day(0), "acme"),
        ("paged", "z", day(3), "acme"),
    ]
    assert original_bytes and read_parquet_bytes(first_partition_path) == original_bytes
    for keys, expected_count in [(posting_keys, 4), (company_keys, 3)]:
        assert (
            len(keys)
            == len(dict(keys))
            == len({key for _, key in keys})
            == expected_count
        )

    warehouse.publish(
        COMPANY_KEY_TABLE.table,
        make_df(spark, [(-1, "one"), (-1, "another")], COMPANY_KEY_TABLE.schema),
    )
    assert collect_sorted_tuples(star.checks().filter("failures > 0")) == [
        ("company_key is unique", 1),
        ("company_key resolves", 2),
    ]
    with pytest.raises(StarSchemaIntegrityError, match="company_key is unique"):
        update_and_collect([])


def test_delete_day_propagates_to_all_marts(spark, warehouse):
    rows = [
        make_snapshot_row("paged", str(n), 0, categories=["Java"]) for n in range(5)
    ]
    import_history(
        warehouse,
        make_history_df(
            spark,
            [*rows, make_snapshot_row("paged", "bad", 7, categories=["Java", "SQL"])],
        ),
    )
    dictionary = make_dictionary(spark)
    star = StarSchema(warehouse)
    models.rebuild_demand(warehouse, warehouse.history(), dictionary)
    marts.update_marts(warehouse, dictionary)
    marts.update_star(warehouse, warehouse.history(), dictionary)
    assert warehouse.alerts().read().count() == 1

    marts.delete_day(warehouse, PAGED, day(7), dictionary)
    for table in (
        warehouse.demand(),
        warehouse.staged_history(),
        warehouse.demand_sketches(),
        star.fact,
        star.bridge,
    ):
        assert set(collect_sorted_tuples(table.read(), "snapshot_date")) == {(day(0),)}
    assert collect_sorted_tuples(warehouse.alerts().read()) == []
    assert ("bad",) not in collect_sorted_tuples(
        warehouse.table("postings", "source_job_id string")
    )
    assert ("SQL",) not in collect_sorted_tuples(
        warehouse.table(models.REPORT_TABLE, "label string")
    )


def test_reconciliation_compares_parsed_values_ignoring_formatting(
    spark, warehouse, landing
):
    raw_fields = {
        "minSalary": 100,
        "categories": ["1", "b"],
        "timezoneRestrictions": [5.5],
        "pubDate": 3600.000001,
    }
    edits = {
        "respelt": {
            "min_salary": "100.0",
            "timezone_restrictions": ["5.5"],
            "pub_date": "1970-01-01T03:00:00.000001+02:00",
        },
        "edited": {
            "title": "engineer",
            "categories": ["b", "1"],
            "pub_date": "1970-01-01T01:00:00Z",
            "extra": 1,
        },
        "mistyped": {"categories": [1, "b"], "max_salary": "much", "seniority": None},
    }
    land(
        landing,
        PAGED,
        make_paged_response(
            "run",
            0,
            [make_paged_record(guid, **raw_fields) for guid in [*edits, "lost"]],
            4,
        ),
    )
    land(
        landing,
        PAGED,
        make_paged_response("cut", 0, [make_paged_record("never")], 2, on=1),
    )
    ingest(warehouse, landing, PAGED)
    payloads = dict(
        collect_sorted_tuples(warehouse.history(), "source_job_id", "payload")
    )
    stored_rows = [
        make_snapshot_row("paged", guid, 0, json.loads(payloads[guid]) | edit)
        for guid, edit in edits.items()
    ]
    stored_rows += [
        make_snapshot_row("paged", "stray", 0, "broken"),
        make_snapshot_row("paged", "on another day", 1),
    ]
    reconciliation_df = reconcile(
        landing.read(PAGED), make_history_df(spark, stored_rows), PAGED
    )
    assert collect_sorted_tuples(
        reconciliation_df, "source_job_id", "status", "changed_fields"
    ) == [
        ("edited", "different", ["categories", "pub_date", "title"]),
        ("lost", "not_stored", []),
        ("mistyped", "different", ["categories", "max_salary", "seniority"]),
        ("respelt", "same", []),
        ("stray", "not_landed", []),
    ]
