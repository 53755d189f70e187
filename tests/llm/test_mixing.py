"""Tests for source mixing: target sizes (against hand-computed and reference values) and document resampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from demandlens.llm.mixing import (
    mix_sources,
    build_mixing_plan,
    compute_source_sizes,
    with_cyclic_weights,
    with_weights,
)
from demandlens.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import collect_dicts, make_df, collect_sorted_tuples

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def reference_target_sizes(sizes, weights):
    capped = set()
    while True:
        remaining_budget, remaining_weight = sum(sizes) - sum(
            3 * sizes[n] for n in capped
        ), sum(weights) - sum(weights[n] for n in capped)
        targets = [
            (
                3 * size
                if n in capped
                else remaining_budget * weights[n] / remaining_weight
            )
            for n, size in enumerate(sizes)
        ]
        over_cap = {n for n, size in enumerate(sizes) if targets[n] > 3 * size}
        if not over_cap:
            return targets
        capped |= over_cap


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rng = Random(1)
    sizes = [int(rng.lognormvariate(3, 3)) for _ in range(300)]
    weights = [1.0 + n % 3 for n in range(300)]
    sources_df = make_df(
        spark,
        [
            (f"{n:03}", *size_and_weight)
            for n, size_and_weight in enumerate(zip(sizes, weights))
        ],
        SOURCES_SCHEMA,
    )
    assert [
        target
        for _, target in collect_sorted_tuples(
            build_mixing_plan(sources_df), "source", "target"
        )
    ] == pytest.approx(reference_target_sizes(sizes, weights))


def test_explicit_weights_with_infeasible_budget(spark):
    sources_df = make_df(
        spark,
        [("a", 10), (None, 20), ("empty", 0), ("unnamed", 70)],
        "source string, source_size bigint",
    )
    plan_df = build_mixing_plan(with_weights(sources_df, {"a": 1, None: 1, "empty": 5}))
    assert collect_sorted_tuples(plan_df, "source", "target", "rate") == [
        (None, 60, 3),
        ("a", 30, 3),
        ("empty", 0, 0),
        ("unnamed", 0, 0),
    ]


def test_sizes_are_word_counts_and_weights_cycle_in_code_point_order_nulls_last(spark):
    source_names = ["", "B", "a", "\uffff", "\U0001f680", None]
    docs = create_documents_df(
        spark,
        [
            (None, text, name)
            for name in source_names
            for text in [*EDGE_CASE_TEXTS, "long " * 50_000]
        ],
    )
    expected_size = 50_000 + sum(len(split_words(text)) for text in EDGE_CASE_TEXTS)
    weighted_sources = collect_sorted_tuples(
        with_cyclic_weights(compute_source_sizes(docs)),
        "source",
        "source_size",
        "weight",
    )
    assert set(weighted_sources) == {
        (name, expected_size, 1 + n % 3) for n, name in enumerate(source_names)
    }


def test_resampling_depends_on_rate_and_seed_but_not_partitioning(spark):
    rows = [(n, "one word", "large" if n % 5 else None) for n in range(5_000)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    plan_df = build_mixing_plan(with_weights(compute_source_sizes(docs), {}, others=1))
    mixed_df = mix_sources(docs, plan_df)
    copy_counts = Counter(collect_sorted_tuples(mixed_df, "source", "doc_id"))
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("large", 1),
        (None, 2),
        (None, 3),
    }
    assert list(
        Counter(source for source, _ in copy_counts.elements()).values()
    ) == pytest.approx([2_500] * 2, rel=0.04)
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        collect_dicts(mixed_df)[0]
    )
    assert (
        Counter(
            collect_sorted_tuples(
                mix_sources(docs.repartition(7), plan_df), "source", "doc_id"
            )
        )
        == copy_counts
    )
    assert (
        Counter(
            collect_sorted_tuples(
                mix_sources(docs, plan_df, seed=1), "source", "doc_id"
            )
        )
        != copy_counts
    )
    assert (
        Counter(
            collect_sorted_tuples(
                mix_sources(docs.union(docs), plan_df), "source", "doc_id"
            )
        )
        == copy_counts + copy_counts
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_sorted_tuples(
            mix_sources(
                docs, build_mixing_plan(with_cyclic_weights(compute_source_sizes(docs)))
            )
        )
        == []
    )


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, sample_dir):
    report_df = source_mix(spark, sample_dir)
    assert report_df.filter(
        "taken > 3 * size OR taken % greatest(size, 1) > 0"
    ).isEmpty()
    max_stddev_expr = sqrt(F.sum(col("size") ** 2)) / 2
    source_stats = collect_sorted_tuples(
        report_df.groupBy("source", "source_size", "target").agg(
            F.sum("size"), F.sum("taken"), max_stddev_expr
        )
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        sum(row[2] for row in source_stats)
    )
    for _, source_size, target, total_size, sampled_size, max_stddev in source_stats:
        assert (
            source_size == total_size and abs(sampled_size - target) <= 3 * max_stddev
        )
