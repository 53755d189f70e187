"""Advertised salary analytics. Currencies and pay periods are analyzed separately and never converted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    size,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from demandlens.functions.dates import week_start
from demandlens.functions.distributions import student_t_p_value
from demandlens.functions.numbers import change_percent
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    with_group_aggregates,
)
from demandlens.operators.ordering import (
    exact_quantiles,
    with_running_minimum,
    with_running_total,
)
from demandlens.operators.postings import (
    get_classified_postings,
    get_current_postings,
    get_latest_values,
    explode_technologies,
)
from demandlens.operators.staging import sightings
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import materialize

PAY_UNIT_COLUMNS = ["currency", "salary_period"]
PAY_SERIES_KEY = ["technology", *PAY_UNIT_COLUMNS]
UNKNOWN = "unknown"

MIN_SAMPLE_SIZE = 5
SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-12

# Pay that differs from its pay unit's median by more than this factor was probably entered in the wrong unit.
SCALE_FACTOR = 10


def fill_missing_pay_units(df: DataFrame) -> DataFrame:
    """Replace a null currency or pay period with 'unknown'."""
    return df.fillna(UNKNOWN, PAY_UNIT_COLUMNS)


def salary_by_technology(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute posting count, pay disclosure count, mean pay and exact quartiles per technology and pay unit."""
    postings = fill_missing_pay_units(
        get_classified_postings(history, dictionary, "pay", *PAY_UNIT_COLUMNS)
    )
    tech_postings = explode_technologies(
        materialize(postings.select("technologies", "pay", *PAY_UNIT_COLUMNS))
    )
    summary = tech_postings.groupBy(*PAY_SERIES_KEY).agg(
        count("*").alias("postings"),
        count("pay").alias("with_pay"),
        avg("pay").alias("mean_pay"),
    )
    quartiles = exact_quantiles(
        tech_postings,
        PAY_SERIES_KEY,
        "pay",
        {"p25": 0.25, "median_pay": 0.5, "p75": 0.75},
    )
    return summary.join(quartiles.drop("size"), PAY_SERIES_KEY, "left")


def salary_trend(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute exact weekly median pay per technology and pay unit, using each posting's last snapshot of the week."""
    columns = ["tags", "pay", *PAY_UNIT_COLUMNS]
    snapshots = sightings(history, *columns).withColumn(
        "week_start", week_start("snapshot_date")
    )
    weekly_pay = fill_missing_pay_units(
        get_latest_values(snapshots, [*POSTING_KEY, "week_start"], columns).dropna(
            subset="pay"
        )
    )
    group_keys = ["week_start", *PAY_SERIES_KEY]
    medians = exact_quantiles(
        explode_technologies(dictionary.with_technologies(weekly_pay)),
        group_keys,
        "pay",
        {"median_pay": 0.5},
    )
    previous_week_window = (
        Window.partitionBy(*PAY_SERIES_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    change = change_percent(
        col("median_pay"), F.max("median_pay").over(previous_week_window)
    )
    return medians.withColumnRenamed("size", "postings").withColumn(
        "change_percent", change
    )


def detect_salary_issues(
    history: DataFrame, scale_factor: float = SCALE_FACTOR
) -> DataFrame:
    """Return postings whose current salary fails a quality check, with their `issues` and their pay unit's median."""
    bounds = ["min_salary", "max_salary"]
    current_postings = fill_missing_pay_units(
        get_current_postings(history, *bounds, "pay", *PAY_UNIT_COLUMNS)
    )
    postings_with_salary = materialize(
        current_postings.dropna(how="all", subset=bounds)
    )
    medians = materialize(
        exact_quantiles(
            postings_with_salary, PAY_UNIT_COLUMNS, "pay", {"median_pay": 0.5}
        )
    )
    min_salary, max_salary, pay, median = (
        col(name) for name in (*bounds, "pay", "median_pay")
    )
    checks = {
        "not_positive": least(min_salary, max_salary) <= 0,
        "swapped": (min_salary > max_salary) & (max_salary > 0),
        "too_high": pay > median * scale_factor,
        "too_low": pay * scale_factor < median,
    }
    issues = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        postings_with_salary.join(broadcast_if_small(medians), PAY_UNIT_COLUMNS, "left")
        .select(
            *POSTING_KEY, *PAY_UNIT_COLUMNS, *bounds, median, issues.alias("issues")
        )
        .filter(size("issues") > 0)
    )


def _compute_comparison_stats(postings: DataFrame, min_sample_size: int) -> DataFrame:
    """Compute sample size, mean and variance of pay for postings with and without each technology, per pay unit.

    Both groups need at least `min_sample_size` postings, and pay must vary in at least one. Postings are counted per
    pay value, and the "without" count is the total minus the "with" count. This avoids duplicating a posting for each
    technology it lacks, and loses no precision however much the two groups differ.
    """
    tech_counts = materialize(
        explode_technologies(postings)
        .groupBy(*PAY_SERIES_KEY, "pay")
        .agg(count("*").alias("with"))
    )
    eligible_series = (
        tech_counts.groupBy(*PAY_SERIES_KEY)
        .agg(F.sum("with").alias("size"))
        .filter(col("size") >= min_sample_size)
    )
    pay_counts = broadcast_or_salted_join(
        postings.groupBy(*PAY_UNIT_COLUMNS, "pay").count(),
        eligible_series.drop("size"),
        PAY_UNIT_COLUMNS,
        ["pay"],
    )
    pay_counts = pay_counts.join(tech_counts, [*PAY_SERIES_KEY, "pay"], "left").fillna(
        0, "with"
    )
    pay_counts = pay_counts.withColumn("without", col("count") - col("with"))

    pay, groups = col("pay"), ("with", "without")
    group_pay = {group: when(col(group) > 0, pay) for group in groups}
    means = {
        f"mean_{group}": try_divide(F.sum(group_pay[group] * col(group)), F.sum(group))
        for group in groups
    }
    sum_squares = {
        group: F.sum((group_pay[group] - col(f"mean_{group}")) ** 2 * col(group))
        for group in groups
    }
    return (
        with_group_aggregates(pay_counts, PAY_SERIES_KEY, ["pay"], **means)
        .groupBy(*PAY_SERIES_KEY)
        .agg(
            *(F.sum(group).alias(f"n_{group}") for group in groups),
            *(F.max(name).alias(name) for name in means),
            *(
                try_divide(sum_squares[group], F.sum(group) - 1).alias(
                    f"variance_{group}"
                )
                for group in groups
            ),
            greatest(
                *(F.min(group_pay[group]) < F.max(group_pay[group]) for group in groups)
            ).alias("varies"),
        )
        .filter(col("varies") & (col("n_without") >= min_sample_size))
        .drop("varies")
    )


def adjust_p_values(test_results: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """Add `adjusted_p`, the Benjamini-Hochberg correction of `p_value` over all rows. P-values must be positive."""
    test_results = materialize(test_results)
    bucket = floor(log2("p_value") * 64)
    ranked = with_running_total(
        test_results, "rank", lit(1), bucket, ["p_value", *tie_breakers]
    )
    scaled_p = least(col("p_value") * test_results.count() / col("rank"), lit(1.0))
    return with_running_minimum(
        ranked, "adjusted_p", scaled_p, -bucket, [desc("rank")]
    ).drop("rank")


def salary_significance(
    history: DataFrame,
    dictionary: Dictionary,
    min_sample_size: int = MIN_SAMPLE_SIZE,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch's t-test on pay with and without each technology, per pay unit, corrected for multiple testing."""
    postings = fill_missing_pay_units(
        get_current_postings(history, "tags", "pay", *PAY_UNIT_COLUMNS).dropna(
            subset="pay"
        )
    )
    classified = materialize(
        dictionary.with_technologies(postings).select(
            "technologies", "pay", *PAY_UNIT_COLUMNS
        )
    )
    n_with = col("n_with")
    n_without = col("n_without")
    se_sq_with = col("variance_with") / n_with
    se_sq_without = col("variance_without") / n_without
    t_statistic = try_divide(
        col("mean_with") - col("mean_without"), sqrt(se_sq_with + se_sq_without)
    )
    degrees_of_freedom = try_divide(
        (se_sq_with + se_sq_without) ** 2,
        se_sq_with**2 / (n_with - 1) + se_sq_without**2 / (n_without - 1),
    )
    p_value = student_t_p_value(col("t_statistic"), col("degrees_of_freedom"))
    test_results = (
        _compute_comparison_stats(classified, max(min_sample_size, 2))
        .withColumns(
            {"t_statistic": t_statistic, "degrees_of_freedom": degrees_of_freedom}
        )
        .withColumn("p_value", greatest(p_value, lit(MIN_P_VALUE)))
        .drop("variance_with", "variance_without")
    )
    return adjust_p_values(test_results, PAY_SERIES_KEY).withColumn(
        "significant", col("adjusted_p") < alpha
    )
