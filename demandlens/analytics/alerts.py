"""Alerts on large week-over-week changes in a technology's demand or median salary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from demandlens.functions.text import clean_tags
from demandlens.operators.demand import count_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.ordering import exact_quantiles
from demandlens.operators.postings import pay_in, explode_technologies
from demandlens.operators.staging import sightings
from demandlens.schemas import SNAPSHOT_KEY
from demandlens.scratch import materialize

ALERT_KEY = ["snapshot_date", "technology", "metric"]
_TECHNOLOGY_DAY_KEY = ["snapshot_date", "technology"]
_ANY_GROUP = "any"


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum change, as a percentage of the previous value, and minimum sample sizes required to trigger an alert."""

    days_apart: int = 7
    demand_percent: float = 25
    min_demand: int = 5
    salary_percent: float = 10
    min_salaries: int = 3
    currency: str = "USD"
    salary_period: str = "annual"


def _lag_metric(metric_df: DataFrame, days_apart: int) -> DataFrame:
    shifted_date = date_add("snapshot_date", days_apart).alias("snapshot_date")
    return metric_df.select(
        shifted_date, "technology", col("current_value").alias("previous_value")
    )


def _build_metric_alerts(
    pairs: DataFrame, metric: str, min_percent: float
) -> DataFrame:
    change = col("current_value") - col("previous_value")
    return pairs.filter(
        (change != 0) & (F.abs(change) * 100 >= col("previous_value") * min_percent)
    ).select(
        *_TECHNOLOGY_DAY_KEY,
        lit(metric).alias("metric"),
        "previous_value",
        "current_value",
        when(change > 0, "up").otherwise("down").alias("direction"),
    )


def detect_threshold_alerts(
    history: DataFrame,
    dictionary: Dictionary,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per day, technology and metric ('demand' or median 'salary') whose change meets its threshold.

    Both dates must have a snapshot. A technology missing on the later date has a demand of 0. Salary alerts require
    the minimum sample size on both dates.
    """
    staged = sightings(history, "categories", "pay", "currency", "salary_period")
    pay = pay_in(thresholds.currency, thresholds.salary_period).alias("pay")
    snapshots = materialize(staged.select(*SNAPSHOT_KEY, "categories", pay))

    # Put all entries in one group to avoid double-counting technologies that belong to multiple groups.
    ungrouped = Dictionary(
        dictionary.entries.withColumn("tech_group", lit(_ANY_GROUP)),
        dictionary.inline_limit,
    )
    counts = materialize(count_demand(snapshots, ungrouped))
    observed_dates = counts.select("snapshot_date").distinct()
    matched = counts.filter(col("tech_group") == _ANY_GROUP)
    demand = matched.select(
        *_TECHNOLOGY_DAY_KEY, col("job_count").cast("double").alias("current_value")
    )
    demand_pairs = (
        _lag_metric(
            demand.filter(col("current_value") >= thresholds.min_demand),
            thresholds.days_apart,
        )
        .join(observed_dates, "snapshot_date", "left_semi")
        .join(demand, _TECHNOLOGY_DAY_KEY, "left")
        .fillna(0, "current_value")
    )

    with_pay = dictionary.with_technologies(
        snapshots.dropna(subset="pay").withColumn("tags", clean_tags("categories"))
    )
    medians = exact_quantiles(
        explode_technologies(with_pay),
        _TECHNOLOGY_DAY_KEY,
        "pay",
        {"current_value": 0.5},
    )
    salary = materialize(medians.filter(col("size") >= thresholds.min_salaries))
    salary_pairs = _lag_metric(salary, thresholds.days_apart).join(
        salary, _TECHNOLOGY_DAY_KEY
    )

    demand_alerts = _build_metric_alerts(
        demand_pairs, "demand", thresholds.demand_percent
    )
    return demand_alerts.unionByName(
        _build_metric_alerts(salary_pairs, "salary", thresholds.salary_percent)
    )
