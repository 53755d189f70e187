"""Tests comparing approximate and iterative queries with exact or brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, format_string, lit, when

from demandlens.analytics import sketches
from demandlens.analytics.centrality import compute_tag_centrality
from demandlens.functions.distributions import student_t_p_value
from demandlens.queries import market, salaries
from tests.support.comparison import fetch_sql_rows
from tests.support.rows import (
    day,
    make_dictionary,
    collect_dicts,
    make_df,
    make_history_df,
    make_snapshot_row,
    collect_sorted_tuples,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches_pagerank(result_df, tag_lists):
    edge_weights = Counter(
        pair
        for tags in tag_lists
        for pair in permutations({tag.lower() for tag in tags}, 2)
    )
    tags = sorted({tag for tag, _ in edge_weights})
    tag_to_index = {tag: index for index, tag in enumerate(tags)}
    adjacency = np.zeros((len(tags), len(tags)))
    for (left, right), weight in edge_weights.items():
        adjacency[tag_to_index[left], tag_to_index[right]] = weight
    weighted_degrees = adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(len(tags)) - 0.85 * adjacency / weighted_degrees,
        np.full(len(tags), 0.15 / len(tags)),
    )

    rows = collect_sorted_tuples(result_df)
    assert [row[:3] for row in rows] == list(
        zip(tags, (adjacency > 0).sum(axis=0), weighted_degrees)
    )
    assert [row[3] for row in rows] == pytest.approx(expected_scores, rel=1e-3)


def test_centrality_matches_exact_pagerank(spark, data_dir):
    tag_lists = [
        tags for (tags,) in fetch_sql_rows("SELECT tags FROM postings", data_dir)
    ]
    assert_matches_pagerank(market.tag_centrality(spark, data_dir), tag_lists)


def test_centrality_on_star_path_and_large_clique_graphs(spark):
    tag_lists = [["hub", f"spoke {n}"] for n in range(9)] + [
        [f"step {n}", f"step {n + 1}"] for n in range(4)
    ]
    tag_lists += [[f"tag {n}" for n in range(300)], ["alone"], ["Same", "same"]]
    history_df = make_history_df(
        spark,
        [
            make_snapshot_row("paged", str(n), 0, categories=tags)
            for n, tags in enumerate(tag_lists)
        ],
    )
    assert_matches_pagerank(compute_tag_centrality(history_df), tag_lists)


def test_rolling_demand_is_close_to_the_exact_count(spark, data_dir):
    exact_counts = fetch_sql_rows(
        """SELECT o.snapshot_date, technology, tech_group, count(DISTINCT source_job_id)
           FROM observed o JOIN labelled l ON o.snapshot_date - l.snapshot_date BETWEEN 0 AND 27 GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_sorted_tuples(market.approx_rolling_demand(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in sorted(exact_counts)]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in sorted(exact_counts)], rel=0.05, abs=2
    )
    assert min(row[3] for row in estimates) >= 1


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    """Use 200,000 distinct ids and tags, far more than either sketch can count exactly."""
    id_col = col("id")
    repeated_tag = (
        when(id_col % 50 == 0, "just enough")
        .when(id_col % 70 == 1, "too rare")
        .otherwise("python")
    )
    history_df = spark.range(200_000).select(
        lit("paged").alias("feed"),
        id_col.cast("string").alias("source_job_id"),
        date_add(lit(day(0)), (id_col % 3).cast("int")).alias("snapshot_date"),
        format_string('{"categories": ["%s", "rare %d"]}', repeated_tag, id_col).alias(
            "payload"
        ),
    )
    frequent_tags = dict(
        collect_sorted_tuples(
            sketches.find_frequent_tags(history_df), "tag", "approx_count"
        )
    )
    assert frequent_tags == pytest.approx(
        {"just enough": 4_000, "python": 193_142}, abs=400
    )
    job_counts_df = sketches.estimate_jobs(
        sketches.build_daily_sketches(history_df, make_dictionary(spark))
    )
    estimates = dict(collect_sorted_tuples(job_counts_df, "technology", "approx_jobs"))
    assert estimates == pytest.approx({"Python": 193_142, "other": 200_000}, rel=0.05)


def test_salary_quantile_rank_error_is_within_one_percent(spark, data_dir):
    group_rows = fetch_sql_rows(
        """SELECT tech_group, currency, salary_period, list(pay ORDER BY pay)
           FROM (SELECT DISTINCT feed, source_job_id, snapshot_date, tech_group FROM labelled WHERE keyword IS NOT NULL)
           JOIN sightings USING (feed, source_job_id, snapshot_date) WHERE pay IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    salaries_by_key = {row[:3]: row[3] for row in group_rows}
    estimates = defaultdict(list)
    for *key, percentile, sample_size, estimate in collect_sorted_tuples(
        salaries.approx_salary_quantiles(spark, data_dir)
    ):
        values = salaries_by_key[tuple(key)]
        assert sample_size == len(values)
        assert 100 * bisect_right(values, estimate) >= (percentile - 1) * sample_size
        assert 100 * bisect_left(values, estimate) <= (percentile + 1) * sample_size
        estimates[tuple(key)].append(estimate)
    assert estimates.keys() == salaries_by_key.keys()
    assert all(
        len(values) == 5 and values == sorted(values) for values in estimates.values()
    )


def test_frequent_tags_include_all_common_tags_and_exclude_rare_tags(spark, data_dir):
    count_rows = fetch_sql_rows(
        "SELECT week_start, lower(tag), count(DISTINCT (feed, source_job_id, snapshot_date)) FROM tags GROUP BY ALL",
        data_dir,
    )
    exact_counts = {row[:2]: row[2] for row in count_rows}
    weekly_totals = Counter()
    for week, _, count in count_rows:
        weekly_totals[week] += count
    frequent_tags = collect_sorted_tuples(market.approx_frequent_tags(spark, data_dir))
    assert {row[:2] for row in frequent_tags} >= {
        key
        for key, count in exact_counts.items()
        if 100 * count >= weekly_totals[key[0]]
    }
    for week, tag, total, estimate in frequent_tags:
        assert total == weekly_totals[week]
        assert exact_counts[week, tag] >= 0.008 * total
        assert abs(estimate - exact_counts[week, tag]) <= 0.001 * total


def integrated_p_value(t, dof):
    """Compute the two-sided p-value by integrating the t density beyond |t| with Simpson's rule on a log scale."""
    if t == 0:
        return 1.0
    log_grid, step = np.linspace(math.log(abs(t)), 40, 400_001, retstep=True)
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    integrand = np.exp(
        log_normalizer + log_grid - (dof + 1) / 2 * np.log1p(np.exp(2 * log_grid) / dof)
    )
    return (
        2
        * step
        / 3
        * (
            integrand[0]
            + integrand[-1]
            + 4 * integrand[1::2].sum()
            + 2 * integrand[2:-1:2].sum()
        )
    )


def test_t_distribution_from_one_to_a_million_degrees_of_freedom(spark):
    cases = list(
        product((0.0, 0.01, -0.7, 1.7, 1.75, 2.5, -7.0), (1.0, 4.37, 30.0, 2500.5, 1e6))
    )
    df = make_df(spark, cases, "t double, freedom double")
    for t, dof, p_value in collect_sorted_tuples(
        df.withColumn("p", student_t_p_value(col("t"), col("freedom")))
    ):
        assert p_value == pytest.approx(integrated_p_value(t, dof), rel=1e-8, abs=0)


def test_significance_p_values_and_benjamini_hochberg_adjustment(spark, data_dir):
    results = sorted(
        collect_dicts(salaries.salary_significance(spark, data_dir)),
        key=lambda row: row["p_value"],
    )
    assert results
    scaled_p_values = [
        row["p_value"] * len(results) / rank
        for rank, row in enumerate(results, start=1)
    ]
    for index, row in enumerate(results):
        expected = max(
            integrated_p_value(row["t_statistic"], row["degrees_of_freedom"]), 1e-12
        )
        assert row["p_value"] == pytest.approx(expected, rel=1e-8, abs=0)
        assert row["adjusted_p"] == pytest.approx(
            min(1, *scaled_p_values[index:]), rel=1e-12, abs=0
        )
        assert row["significant"] == (row["adjusted_p"] < 0.05)
