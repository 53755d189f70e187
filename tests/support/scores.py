"""Evaluation metrics for ML model outputs."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np


def salary_error_ratio(rows: list[dict]) -> float:
    """Return the holdout median absolute log error, divided by that of a baseline predicting the median training pay."""
    labelled = [row for row in rows if row["actual_pay"] is not None]
    baseline_pay = median(row["actual_pay"] for row in labelled if not row["held_out"])
    holdout_rows = [row for row in labelled if row["held_out"]]
    error = median(
        abs(math.log(row["predicted_pay"] / row["actual_pay"])) for row in holdout_rows
    )
    return error / median(
        abs(math.log(baseline_pay / row["actual_pay"])) for row in holdout_rows
    )


def group_aucs(rows: list[dict], min_examples: int = 20) -> dict[str, float]:
    """Return the holdout ROC AUC for each group with at least `min_examples` rows in both classes."""
    scores = defaultdict(lambda: {True: [], False: []})
    for row in rows:
        if row["held_out"] and row["label"] is not None:
            scores[row["tech_group"]][row["label"]].append(row["probability"])
    return {
        group: float(
            (
                np.sign(
                    np.subtract.outer(scores_by_label[True], scores_by_label[False])
                ).mean()
                + 1
            )
            / 2
        )
        for group, scores_by_label in scores.items()
        if min(map(len, scores_by_label.values())) >= min_examples
    }


def accuracy_gain(rows: list[dict]) -> float:
    """Return the holdout accuracy minus that of a baseline predicting the majority training class."""
    labelled = [row for row in rows if row["label"] is not None]
    majority_label = Counter(
        row["label"] for row in labelled if not row["held_out"]
    ).most_common(1)[0][0]
    holdout_rows = [row for row in labelled if row["held_out"]]
    return sum(
        (row["predicted"] == row["label"]) - (majority_label == row["label"])
        for row in holdout_rows
    ) / len(holdout_rows)


def forecast_error_ratio(rows: list[dict], demand: list[tuple]) -> float:
    """Return the ratio of backtest to baseline absolute error.

    The baseline is each series' mean over the last seven observed days before the backtest.
    """
    days = sorted({row[0] for row in demand})
    baseline_days = [day for day in days if day <= days[-1] - timedelta(days=7)][-7:]
    baseline_means = Counter()
    for day, technology, group, count in demand:
        baseline_means[technology, group] += (
            count / len(baseline_days) if day in baseline_days else 0
        )
    backtest_rows = [row for row in rows if row["actual"] is not None]
    error = sum(abs(row["forecast"] - row["actual"]) for row in backtest_rows)
    return error / sum(
        abs(baseline_means[row["technology"], row["tech_group"]] - row["actual"])
        for row in backtest_rows
    )


def cluster_quality(
    rows: list[dict], technologies_by_posting: dict[tuple, list[str]]
) -> tuple[float, float]:
    """Return the fraction of postings assigned to their nearest centroid, and the ratio of within-cluster to total variance."""
    vocabulary = sorted(
        {
            name
            for technologies in technologies_by_posting.values()
            for name in technologies
        }
    )
    technology_lists = (
        technologies_by_posting[row["feed"], row["source_job_id"]] for row in rows
    )
    features = np.array(
        [
            [name in technologies for name in vocabulary]
            for technologies in technology_lists
        ],
        float,
    )
    clusters, assignments = np.unique(
        [row["cluster"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [features[assignments == index].mean(axis=0) for index in range(len(clusters))]
    )
    sq_distances = ((features[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
    nearest_fraction = (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean()
    return float(nearest_fraction), float(
        assigned_sq_distances.sum() / ((features - features.mean(axis=0)) ** 2).sum()
    )
