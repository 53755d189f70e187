"""Tests for the distributed operators and the physical plans of the main queries."""

import re
from itertools import pairwise
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id

from demandlens import schemas
from demandlens.analytics.curation import compute_dictionary_change_impact
from demandlens.analytics.duplicates import find_duplicate_clusters
from demandlens.analytics.trends import compute_group_history
from demandlens.feeds import PAGED
from demandlens.operators import joins
from demandlens.operators.components import connected_components
from demandlens.operators.demand import daily_demand
from demandlens.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    with_group_aggregates,
)
from demandlens.operators.ordering import exact_quantiles, with_global_row_number
from demandlens.operators.responses import MAX_INLINE_IDS, deduplicate_responses
from demandlens.plans.ingest import of_runs
from demandlens.plans.loading import apply_loads, import_history
from demandlens.queries import feeds, history, market, models, postings
from demandlens.queries.inputs import load_history_and_dictionary
from demandlens.scratch import get_checkpoint_dir
from demandlens.sources.dataset import Dataset
from tests.support.comparison import assert_tables_equal
from tests.support.rows import (
    make_dictionary,
    make_df,
    make_history_df,
    make_timestamp,
    make_load_record,
    make_snapshot_row,
    collect_sorted_tuples,
)


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_data_shortcuts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def no_broadcasts(no_small_data_shortcuts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Capture the DataFrames that are written to Parquet or checkpointed."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def record_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def record_checkpoint(rows):
        captured_dfs.append(rows.select("*"))
        return original_checkpoint(rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return captured_dfs


def find_shuffle_subplans(rows, column):
    """Return the physical subplans rooted at a shuffle exchange whose output includes `column`."""
    plan = rows._jdf.queryExecution().executedPlan()
    stack = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    subplans = []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            subplans.append(node.toString())
    return subplans


@pytest.mark.parametrize(
    "query, tables",
    [
        (models.audit_not_null, 2),
        (models.build_demand_models, 2),
        (feeds.scan_paginated_source, 1),
        (feeds.limit_feed_prefix, 1),
        (feeds.normalize_paged_feed, 1),
    ],
)
def test_each_table_is_parsed_once_across_all_steps(
    spark, odd_dir, stored_steps, query, tables
):
    stored_steps.append(query(spark, odd_dir))
    assert (
        sum(physical_plan(step).count("from_json(") for step in stored_steps) == tables
    )


def test_latest_ranking_parses_only_the_latest_day(spark, sample_dir, stored_steps):
    stored_steps.append(models.rank_latest_demand(spark, sample_dir))
    scans = re.findall(
        r"FileScan.*payload.*", "\n".join(map(physical_plan, stored_steps))
    )
    assert len(scans) == 2 and all("EqualTo(snapshot_date," in scan for scan in scans)


@pytest.mark.parametrize(
    "inline_limit, selection", [(MAX_INLINE_IDS, "In(response_id"), (0, "LeftSemi")]
)
def test_deduplication_shuffles_only_duplicate_response_bodies(
    spark, sample_dir, inline_limit, selection
):
    responses = Dataset(spark, sample_dir).responses(PAGED)
    deduplicated_df = deduplicate_responses(responses, inline_limit)
    (shuffle,) = find_shuffle_subplans(deduplicated_df, "first")
    assert selection in shuffle
    assert collect_sorted_tuples(deduplicated_df, "response_id") == sorted(
        set(collect_sorted_tuples(responses, "response_id"))
    )


def test_small_load_writes_partitions_once_without_shuffling_stored_payloads(
    spark, warehouse, stored_steps
):
    import_history(
        warehouse,
        make_history_df(
            spark,
            [
                make_snapshot_row("paged", job_id, offset)
                for job_id in "ab"
                for offset in (0, 1)
            ],
        ),
    )
    stored_steps.clear()
    apply_loads(
        warehouse,
        make_df(
            spark,
            [
                make_load_record("paged", "a", offset, make_timestamp(5))
                for offset in (0, 1)
            ],
            schemas.LOADS_SCHEMA,
        ),
    )
    (written_df,) = [step for step in stored_steps if "FileScan" in physical_plan(step)]
    shuffles = find_shuffle_subplans(written_df, "payload")
    assert shuffles and not any(
        re.search("FileScan.*payload", shuffle) for shuffle in shuffles
    )


def test_demand_parses_each_payload_once_without_joins(spark, sample_dir):
    plan = physical_plan(daily_demand(*load_history_and_dictionary(spark, sample_dir)))
    assert (
        plan.count("FileScan"),
        plan.count("from_json("),
        plan.count("Exchange "),
    ) == (2, 2, 2)
    assert not re.search(r"Join\b|CartesianProduct|EvalPython", plan)
    assert (
        "ReadSchema: struct<source_job_id:string,snapshot_date:date,payload:string>"
        in plan
    )


@pytest.mark.parametrize("inline_limit", [500, 0], ids=["inline", "joined"])
def test_mention_partition_count_scales_with_history_size(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr("demandlens.operators.dictionary.SIGHTINGS_PER_TASK", 2)
    num_ids = spark.sparkContext.defaultParallelism + 9
    rows = [
        make_snapshot_row("paged", str(n), 0, categories=["old"])
        for n in range(num_ids)
    ]
    rows += [
        make_snapshot_row("array", str(n), 0, tags=["new"]) for n in range(num_ids)
    ]
    current = make_dictionary(spark, [("T", "old", "g")])
    draft = make_dictionary(
        spark, [("T", "new", "g"), ("U", "old", "g")], inline_limit=inline_limit
    )
    impact = compute_dictionary_change_impact(
        make_history_df(spark, rows), current, draft
    )
    groups = compute_group_history(make_history_df(spark, rows), draft)
    for result in (impact, groups):
        job_id_shuffles = re.findall(
            r"hashpartitioning\(source_job_id.*, (\d+)\), (\w+)", physical_plan(result)
        )
        assert set(job_id_shuffles) == {(str(len(rows) // 2), "REPARTITION_BY_NUM")}
    changes = collect_sorted_tuples(
        impact, "technology", "count_before", "count_after", "gained", "lost"
    )
    assert changes == [("U", 0, num_ids, num_ids, 0), ("other", num_ids, 0, 0, num_ids)]
    assert collect_sorted_tuples(groups, "tech_group", "mentions", "jobs") == [
        ("g", 2 * num_ids, num_ids)
    ]


@pytest.mark.parametrize(
    "query, scans",
    [
        (models.stage_paged_feed, 1),
        (market.unexpired_demand, 2),
        (postings.posting_versions, 2),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, query, scans):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("from_json(") == scans


@pytest.mark.parametrize(
    "query",
    [history.snapshot_row_counts, history.load_accounting, postings.daily_posting_flow],
)
def test_unused_payload_column_is_pruned(spark, sample_dir, query):
    assert "payload" not in physical_plan(query(spark, sample_dir))


def test_partial_top_n_is_applied_before_shuffle(spark, odd_dir):
    assert "row_number(), 5, Partial" in physical_plan(
        postings.top_companies_by_technology(spark, odd_dir)
    )


def test_table_is_broadcast_only_when_measured_size_is_within_limit(
    spark, no_small_data_shortcuts
):
    lookup_df = spark.range(100)
    assert "Broadcast" in physical_plan(
        spark.range(9).join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in physical_plan(
        spark.range(9).join(broadcast_if_small(lookup_df, limit=100), "id")
    )


def test_skewed_group_is_distributed_across_all_partitions(
    spark, no_small_data_shortcuts
):
    rows = spark.range(20_000).withColumn("key", greatest("id", lit(18_000)))
    with_size_df = with_group_aggregates(rows, ["key"], ["id"], size=F.count("*"))
    assert collect_sorted_tuples(with_size_df.groupBy("size").count()) == [
        (1, 1_999),
        (18_001, 18_001),
    ]
    partition_sizes = collect_sorted_tuples(
        with_size_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 8 and max(partition_sizes)[0] < 4_000


@pytest.mark.parametrize(
    "how, expected",
    [("inner", 18_002), ("left", 20_000), ("left_semi", 18_002), ("of_runs", 18_002)],
)
def test_join_on_skewed_key_produces_balanced_partitions(
    spark, no_broadcasts, how, expected
):
    rows = (
        spark.range(20_000)
        .toDF("response_id")
        .withColumn("run_id", greatest("response_id", lit(18_000)))
    )
    runs = spark.range(17_999, 18_002).toDF("run_id")
    joined = (
        of_runs(rows, runs)
        if how == "of_runs"
        else broadcast_or_salted_join(rows, runs, ["run_id"], ["response_id"], how)
    )
    partition_sizes = [
        count
        for (count,) in collect_sorted_tuples(
            joined.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, expected) and max(
        partition_sizes
    ) < 4_000


@pytest.mark.parametrize(
    "query", [market.tag_centrality, postings.duplicate_posting_clusters]
)
def test_salted_joins_match_broadcast_joins(spark, odd_dir, monkeypatch, query):
    expected = query(spark, odd_dir).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert_tables_equal(query(spark, odd_dir).toArrow(), expected)


def test_global_row_numbers_are_consecutive_across_partitions(
    spark, no_small_data_shortcuts
):
    numbered_df = with_global_row_number(
        spark.range(5_000).withColumn("tie", col("id") % 2), [desc("tie"), "id"]
    )
    expected = [*range(1, 5_000, 2), *range(0, 5_000, 2)]
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(expected, start=1)
    )


def test_quantiles_are_exact(spark, no_small_data_shortcuts):
    rng = Random(2)
    probabilities = {"min": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99, "max": 1.0}
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "signed": [rng.gauss(0, 1e4) for _ in range(999)] + [0.0],
        "tied": [rng.choice([50_000.0, 50_000.0, 50_000.5, 1e12]) for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    result = collect_sorted_tuples(
        exact_quantiles(
            make_df(spark, rows, "name string, value double"),
            ["name"],
            "value",
            probabilities,
        )
    )
    assert [row[:2] for row in result] == sorted(
        (name, len(values)) for name, values in groups.items()
    )
    for name, _, *quantiles in result:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), rel=1e-12
        )


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = Random(4).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(10_000, 20_000)),
        *pairwise(shuffled_nodes),
        *((3_000, n) for n in range(2_000, 3_000)),
    ]
    components = connected_components(
        make_df(spark, [*edges, (5_000, 5_000), (10_001, 10_000)], "a int, b int")
    )
    node_ranges = [(1_000, 1_300), (2_000, 3_001), (10_000, 20_000)]
    expected = [
        (node, start) for start, end in node_ranges for node in range(start + 1, end)
    ]
    assert collect_sorted_tuples(components) == expected


def test_duplicates_cluster_transitively_across_link_and_name_matches(spark):
    payloads = [
        {
            "application_link": f"link {n // 2}",
            "company_name": "A",
            "title": f"{(n + 1) // 2}",
        }
        for n in range(12)
    ]
    rows = [
        make_snapshot_row("paged", f"{n:02}", 0 if n == 7 else 1, payload)
        for n, payload in enumerate(payloads)
    ]
    rows += [
        make_snapshot_row("array", job_id, 0, apply_url="", company="A", position=" ")
        for job_id in ("00", "01")
    ]
    clusters = collect_sorted_tuples(
        find_duplicate_clusters(make_history_df(spark, rows)),
        "feed",
        "cluster_job_id",
        "cluster_size",
    )
    assert (
        clusters
        == [("array", "00", 1), ("array", "01", 1)] + [("paged", "07", 12)] * 12
    )


def test_rejects_cluster_without_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
