"""Tests for the demand fact table and report, using hand-computed expected values."""

import pytest
from pyspark.errors import SparkRuntimeException

from demandlens import schemas
from demandlens.operators.demand import daily_demand, sort_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.registry import attach_registry
from demandlens.operators.report import DemandReport, filter_latest_day
from demandlens.plans.models import latest_report
from demandlens.sources.keywords import starter_keywords
from tests.support.rows import (
    day,
    collect_dicts,
    make_df,
    make_history_df,
    make_snapshot_row,
    collect_sorted_tuples,
)


def lines(section_df):
    return [
        row[1:]
        for row in collect_sorted_tuples(section_df, "position", "label", "value")
    ]


def test_builds_report_from_tagged_postings_end_to_end(spark):
    rows = [
        make_snapshot_row("paged", "1", 0, categories=["Feedback-Lead", "AI-Trainer"]),
        make_snapshot_row("paged", "2", 0, categories=["Manual-QA", "QA-Lead"]),
        make_snapshot_row("array", "3", 0, tags=["typing", "support"]),
        make_snapshot_row("array", "4", 0, tags=["hr", "blockchain", "python", "aws"]),
    ]
    report = DemandReport.of(
        daily_demand(make_history_df(spark, rows), Dictionary(starter_keywords(spark)))
    )
    single_mentions = [
        (name, 1) for name in ("AWS", "Blockchain", "Python", "QA/Testing")
    ]
    assert lines(report.top) == [("Artificial Intelligence", 2), *single_mentions]
    assert lines(report.kpi) == [
        ("technologies", 5),
        ("mentions", 9),
        ("other_percent", 33),
    ]
    assert lines(report.coverage) == [("classified", 6), ("unclassified", 3)]
    assert lines(report.group) == [
        ("ml", 2),
        ("cloud", 1),
        ("domain", 1),
        ("language", 1),
        ("role_discipline", 1),
    ]


@pytest.mark.parametrize("unclassified, shown", [(1, 12), (3, 38)])
def test_percentage_rounds_half_to_even(spark, unclassified, shown):
    demand = [
        (day(0), "other", "other", unclassified),
        (day(0), "Python", "language", 8 - unclassified),
    ]
    assert lines(DemandReport.of(make_df(spark, demand, schemas.DEMAND_SCHEMA)).kpi)[
        2
    ] == ("other_percent", shown)


def test_top_n_excludes_other_before_limit_and_breaks_ties_by_name(spark):
    demand = [(day(1), f"T{n:02}", "g", 1) for n in range(25)]
    demand += [(day(1), "other", "other", 9), (day(0), "Old", "g", 9)]
    report = DemandReport.of(
        filter_latest_day(make_df(spark, demand, schemas.DEMAND_SCHEMA))
    )
    assert lines(report.top) == [(f"T{n:02}", 1) for n in range(20)]


def test_demand_history_is_sorted_by_position(spark):
    demand = [(day(n % 5), f"T{n}", "g", n % 3) for n in range(40)]
    rows = collect_dicts(
        sort_demand(make_df(spark, demand, schemas.DEMAND_SCHEMA).repartition(5))
    )
    assert [row["position"] for row in rows] == list(range(1, 41))


def test_report_skips_cleared_partition_and_warns_when_demand_is_empty(
    spark, warehouse, caplog
):
    warehouse.demand().overwrite(
        make_df(
            spark, [(day(0), "A", "g", 2), (day(1), "B", "g", 3)], schemas.DEMAND_SCHEMA
        )
    )
    warehouse.demand().clear_day(day(1))
    assert lines(latest_report(warehouse).top) == [("A", 2)]
    assert not caplog.text
    warehouse.demand().clear_day(day(0))
    assert (
        collect_sorted_tuples(latest_report(warehouse).combined(), "value")
        == [(0,)] * 5
    )
    assert "no demand yet" in caplog.text


def test_strict_attribution_fails_on_an_unregistered_source(spark):
    registry = make_df(
        spark,
        [("paged", "Board", "https://board.example", True)],
        schemas.REGISTRY_SCHEMA,
    )
    registered_df = attach_registry(
        make_df(spark, [("paged",)], "source string"), registry, strict=True
    )
    assert collect_sorted_tuples(registered_df, "attribution") == [
        ("Data from Board (https://board.example)",)
    ]
    with pytest.raises(SparkRuntimeException, match="Unregistered source 'Paged'"):
        attach_registry(
            make_df(spark, [("Paged",)], "source string"), registry, strict=True
        ).count()
