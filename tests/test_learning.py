"""Tests for the ML models: holdout accuracy, label leakage, and valid output on edge-case rows."""

import math
from random import Random

import pytest

from demandlens import schemas
from demandlens.learning.classifiers import infer_groups, infer_seniority
from demandlens.learning.forecast import forecast_demand
from demandlens.learning.premiums import estimate_salary_premiums
from demandlens.learning.roles import cluster_roles
from demandlens.learning.salary import estimate_salaries
from demandlens.learning.suggestions import suggest_keywords
from demandlens.queries import learning
from tests.support import scores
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

HOLDOUT_PREDICATE = "first_seen > (SELECT max(snapshot_date) FROM history) - 14"


def test_salary_estimates_outperform_median_baseline(spark, sample_dir):
    assert (
        scores.salary_error_ratio(
            collect_dicts(learning.salary_estimates(spark, sample_dir))
        )
        <= 0.8
    )


def test_group_classifiers_meet_auc_threshold(spark, sample_dir):
    assert (
        min(
            scores.group_aucs(
                collect_dicts(learning.infer_tech_groups(spark, sample_dir))
            ).values()
        )
        >= 0.85
    )


def test_seniority_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    assert (
        scores.accuracy_gain(collect_dicts(learning.infer_seniority(spark, sample_dir)))
        >= 0.2
    )


def test_forecast_error_is_comparable_to_prior_week_mean_baseline(spark, sample_dir):
    rows = collect_dicts(learning.demand_forecast(spark, sample_dir))
    assert (
        scores.forecast_error_ratio(
            rows, fetch_sql_rows("SELECT * FROM demand", sample_dir)
        )
        <= 1.25
    )


def test_role_clusters_converge_and_explain_variance(spark, sample_dir):
    technology_rows = fetch_sql_rows(
        "SELECT feed, source_job_id, list(technology) FROM posting_technologies GROUP BY ALL",
        sample_dir,
    )
    technologies = {row[:2]: row[2] for row in technology_rows}
    rows = collect_dicts(learning.role_clusters(spark, sample_dir))
    counts = {(row["feed"], row["source_job_id"]): row["technologies"] for row in rows}
    assert counts == {key: len(names) for key, names in technologies.items()}
    converged_ratio, unexplained_variance = scores.cluster_quality(rows, technologies)
    assert converged_ratio >= 0.95 and unexplained_variance <= 0.8
    assert {row["cluster"] for row in rows} == set(range(8))


def test_single_technology_yields_one_role_cluster(spark):
    history = make_history_df(
        spark,
        [
            make_snapshot_row("paged", job_id, 0, categories=["python"])
            for job_id in "ab"
        ],
    )
    assert collect_sorted_tuples(
        cluster_roles(history, make_dictionary(spark)), "cluster"
    ) == [(0,), (0,)]


def test_salary_labels_and_predictions_on_edge_cases(spark, odd_dir):
    rows = collect_sorted_tuples(learning.salary_estimates(spark, odd_dir))
    label_expr = "if(currency = 'USD' AND salary_period = 'annual', pay, NULL)"
    expected = fetch_sql_rows(
        f"SELECT feed, source_job_id, {HOLDOUT_PREDICATE}, {label_expr} FROM postings ORDER BY ALL",
        odd_dir,
    )
    assert [row[:-1] for row in rows] == expected
    assert all(0 < row[-1] < math.inf for row in rows)


def test_group_labels_and_probabilities_on_edge_cases(spark, odd_dir):
    rows = collect_sorted_tuples(learning.infer_tech_groups(spark, odd_dir))
    expected = fetch_sql_rows(
        f"""SELECT feed, source_job_id, tech_group, {HOLDOUT_PREDICATE},
                   if(tags = [], NULL, (feed, source_job_id, snapshot_date, tech_group) IN (
                       SELECT (feed, source_job_id, snapshot_date, tech_group) FROM labelled))
            FROM postings, (SELECT DISTINCT tech_group FROM entries) ORDER BY ALL""",
        odd_dir,
    )
    assert [row[:-1] for row in rows] == expected
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_seniority_label_requires_exactly_one_named_level(spark):
    levels = [[" Mid"], ["Mid", "Mid"], [], [""], [None], [3], "Mid", None]
    rows = [
        make_snapshot_row("paged", str(n), 0, seniority=level)
        for n, level in enumerate(levels)
    ]
    predictions_df = infer_seniority(
        make_history_df(
            spark, [*rows, make_snapshot_row("array", "8", 14, seniority=["Mid"])]
        )
    )
    assert collect_sorted_tuples(predictions_df, "label", "predicted") == [
        (None, " Mid")
    ] * 8 + [(" Mid", " Mid")]


def make_junior_and_senior_postings(spark, swapped_field=None):
    """Build junior and senior postings. Holdout rows take the opposite level's value for `swapped_field`."""
    rows = []
    for n in range(60):
        junior = {
            "title": "Junior Python",
            "categories": ["Python"],
            "seniority": ["Entry"],
            "min_salary": 50_000 + n,
        }
        senior = {
            "title": "Senior AI",
            "categories": ["AI"],
            "seniority": ["Senior"],
            "min_salary": 100_000 + n,
        }
        base, opposite = (senior, junior) if n % 2 else (junior, senior)
        is_holdout = n >= 40
        fields = base | (
            {swapped_field: opposite[swapped_field]}
            if swapped_field and is_holdout
            else {}
        )
        rows.append(
            make_snapshot_row(
                "paged",
                str(n),
                14 * is_holdout,
                currency="USD",
                salary_period="annual",
                **fields,
            )
        )
    return make_history_df(spark, rows)


@pytest.mark.parametrize(
    "model, label_field",
    [(estimate_salaries, "min_salary"), (infer_groups, "categories")],
)
def test_holdout_labels_do_not_leak_into_estimates(spark, model, label_field):
    dictionary = make_dictionary(spark)
    baseline, swapped = (
        collect_sorted_tuples(
            model(make_junior_and_senior_postings(spark, f), dictionary)
        )
        for f in (None, label_field)
    )
    assert baseline != swapped and len({row[-1] for row in baseline}) > 1
    assert [row[-1] for row in swapped] == pytest.approx(
        [row[-1] for row in baseline], rel=1e-9
    )


def test_holdout_labels_do_not_leak_into_seniority_predictions(spark):
    baseline, swapped = (
        collect_sorted_tuples(
            infer_seniority(make_junior_and_senior_postings(spark, f))
        )
        for f in (None, "seniority")
    )
    assert baseline != swapped and {row[-1] for row in baseline} == {"Entry", "Senior"}
    assert [row[-1] for row in swapped] == [row[-1] for row in baseline]


def test_premiums_are_robust_to_seniority_confounding_and_outliers(spark):
    """Java correlates with seniority but has no salary premium, while Python has a 20 percent premium."""
    rng, rows = Random(8), []
    for n in range(600):
        is_senior, has_python = n % 2, rng.random() < 0.5
        has_java = rng.random() < (0.9 if is_senior else 0.1)
        salary = (
            50_000
            * 1.8**is_senior
            * 1.2**has_python
            * rng.lognormvariate(0, 0.05)
            / (1000 if n % 100 == 0 else 1)
        )
        tags = ["Python"] * has_python + ["Java"] * has_java + ["SQL"] * (n == 1)
        fields = {
            "categories": tags,
            "seniority": ["Senior" if is_senior else None],
            "max_salary": salary,
        }
        rows.append(
            make_snapshot_row(
                "paged", str(n), 0, currency="USD", salary_period="annual", **fields
            )
        )
    has_java, has_python, has_sql = collect_dicts(
        estimate_salary_premiums(
            make_history_df(spark, rows), make_dictionary(spark)
        ).orderBy("technology")
    )
    assert (
        has_java["premium_percent"],
        has_python["premium_percent"],
    ) == pytest.approx((0, 20), abs=2)
    assert (
        17
        < has_python["low_percent"]
        < has_python["premium_percent"]
        < has_python["high_percent"]
        < 23
    )
    assert (has_sql["postings"], has_sql["premium_percent"]) == (1, None)


def test_backtest_excludes_holdout_week_and_tolerates_gaps_and_spikes(spark):
    counts = (
        {offset: 10 for offset in range(21) if offset != 17}
        | {19: 500}
        | {offset: 40 for offset in (21, 22, 24, 25, 26, 27)}
    )
    demand = [
        (day(offset), "Python", "language", count) for offset, count in counts.items()
    ]
    demand += [
        (day(0), "Java", "language", 1),
        (day(27), "Newcomer", "language", 1),
        (day(27), "other", "other", 1),
    ]
    forecasts = forecast_demand(make_df(spark, demand, schemas.DEMAND_SCHEMA))
    assert collect_sorted_tuples(forecasts.groupBy("technology").count()) == [
        ("Java", 14),
        ("Python", 14),
    ]
    rows = collect_sorted_tuples(
        forecasts.filter("technology = 'Python'"),
        "forecast_date",
        "kind",
        "actual",
        "forecast",
    )
    expected = [
        (day(offset), "future" if offset > 27 else "backtest", counts.get(offset))
        for offset in range(21, 35)
    ]
    assert [row[:3] for row in rows] == expected
    assert [row[3] for row in rows[:7]] == pytest.approx([10] * 7, rel=0.05)
    assert all(25 < row[3] < 45 for row in rows[7:])


def test_suggestions_detect_new_technology_and_spelling_variants(spark):
    rng, rows = Random(6), []
    tag_groups = [["Python", "Java", "SQL"], ["AI", "Machine-Learning", "Vector-Forge"]]
    for n in range(300):
        first, second = rng.sample(tag_groups[n % 2], 2)
        tags = [f"{first}-Engineer" if n % 3 == 0 else first, second, "Teamwork"]
        rows.append(
            make_snapshot_row(
                "paged", str(n), 0, title=f"{first} Engineer", categories=tags
            )
        )
    rows += [
        make_snapshot_row(
            "paged", f"office {n}", 0, title="Payroll Officer", categories=["Payroll"]
        )
        for n in range(40)
    ]
    spellings = ["vector forge", "vectr-forge", *["machine learning"] * 5]
    rows += [
        make_snapshot_row("array", str(n), 0, tags=[tag, "ai"])
        for n, tag in enumerate(spellings)
    ]
    suggestions_df = suggest_keywords(
        make_history_df(spark, rows), make_dictionary(spark)
    )
    assert collect_sorted_tuples(
        suggestions_df, "technology", "keyword", "tech_group", "kind"
    ) == [
        ("Machine Learning", "machine learning", "ml", "spelling"),
        ("Vector-Forge", "vector forge", "ml", "new"),
        ("Vector-Forge", "vector-forge", "ml", "new"),
        ("Vector-Forge", "vectr-forge", "ml", "new"),
    ]


def test_group_inference_covers_all_groups_at_high_cardinality(spark):
    keywords = [(f"T{n}", f"k{n:02}", f"group {n:02}") for n in range(65)]
    rows = [
        make_snapshot_row(
            "paged", f"{n} {copy_index}", 0, title=f"word{n}", categories=[f"k{n:02}"]
        )
        for n in (0, 63, 64)
        for copy_index in range(9)
    ]
    predictions_df = infer_groups(
        make_history_df(
            spark, [*rows, make_snapshot_row("array", "new", 14, position="word64")]
        ),
        make_dictionary(spark, keywords),
    )
    ranked = collect_sorted_tuples(
        predictions_df.filter("held_out"), "probability", "tech_group"
    )
    assert len(ranked) == 65 and ranked[-1][1] == "group 64" and ranked[-1][0] > 0.5


def test_seniority_inference_predicts_all_labels_at_high_cardinality(spark):
    rows = [
        make_snapshot_row(
            "paged",
            f"{n} {offset}",
            offset,
            title=f"Engineer grade{n}",
            seniority=[f"Level {n}"],
        )
        for n in range(70)
        for offset in (0, 1, 2, 20)
    ]
    holdout_rows = collect_sorted_tuples(
        infer_seniority(make_history_df(spark, rows)).filter("held_out"),
        "label",
        "predicted",
    )
    assert len(holdout_rows) == 70 and all(
        label == predicted for label, predicted in holdout_rows
    )


def test_premiums_handle_many_frequent_locations_and_batched_fits(spark, monkeypatch):
    monkeypatch.setattr("demandlens.learning.premiums.TECHNOLOGIES_PER_FIT", 1)
    rng = Random(12)
    locations = [f"Place {n}" for n in range(1_100)]
    rows = []
    for n in range(200):
        has_python, has_java = n < 50, n % 3 == 0
        salary = 50_000 * 1.2**has_python * 1.1**has_java * rng.lognormvariate(0, 0.01)
        fields = {
            "categories": ["Python"] * has_python + ["Java"] * has_java,
            "location_restrictions": rng.sample(locations, 800),
        }
        rows.append(
            make_snapshot_row(
                "paged",
                str(n),
                0,
                currency="USD",
                salary_period="annual",
                max_salary=salary,
                **fields,
            )
        )
    premiums = dict(
        collect_sorted_tuples(
            estimate_salary_premiums(
                make_history_df(spark, rows), make_dictionary(spark)
            ),
            "technology",
            "premium_percent",
        )
    )
    assert premiums == pytest.approx({"Java": 10, "Python": 20}, abs=1)


def test_suggestions_use_all_tag_affixes_at_high_cardinality(spark):
    rows = [
        make_snapshot_row(
            "paged",
            str(n),
            0,
            title="Forge",
            categories=[
                f"{name}-frame{n}" for name in ("Python", "Java", "SQL", "Forge")
            ],
        )
        for n in range(1_200)
    ]
    history = make_history_df(
        spark,
        [
            *rows,
            make_snapshot_row(
                "paged", "plain", 0, title="Forge", categories=["Forge", "SQL"]
            ),
        ],
    )
    assert collect_sorted_tuples(
        suggest_keywords(history, make_dictionary(spark)), "technology", "postings"
    ) == [("Forge", 1_201)]
