"""Salary premiums by technology, controlling for other job attributes."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expm1,
    format_string,
    pmod,
    transform,
    when,
)

from demandlens.learning.salary import (
    OUTLIER_FENCE,
    JOB_COLUMNS,
    PayLabels,
    job_terms,
    build_pay_labels,
)
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.postings import (
    get_classified_postings,
    pay_in,
    explode_technologies,
)
from demandlens.scratch import materialize

MIN_POSTINGS = 5
# The normal equations grow quadratically with the number of features, so a large dictionary is fitted in batches.
TECHNOLOGIES_PER_FIT = 512
OWN_CONTROLS, SHARED_CONTROLS = 512, 256
# A small ridge penalty splits the premium evenly between technologies that always co-occur.
RIDGE_PENALTY = 1e-4
_Z_95 = 1.959964


def _estimate_technology_effects(
    labels: PayLabels, technologies: list[str]
) -> list[tuple[str, float, float]]:
    """Fit one regression and return (technology, effect on log pay, standard error) tuples.

    Return an empty list if there are too few postings.

    Each of `technologies` has a dedicated feature. All other terms are controls: the most frequent also get dedicated
    features, and the rest are hashed into shared buckets. Locations rank last, since a posting can list hundreds.
    """
    term = col("term")
    target_terms = [f"technology:{name}" for name in technologies]
    counts = (
        labels.rows.select(explode("terms").alias("term"))
        .filter(~term.isin(target_terms))
        .groupBy(term)
        .count()
    )
    ranked_controls = counts.filter(col("count") >= MIN_POSTINGS).orderBy(
        term.startswith("location:"), desc("count"), term
    )
    dedicated_terms = target_terms + [
        row.term for row in ranked_controls.take(min(OWN_CONTROLS, labels.size // 4))
    ]
    hash_buckets = [
        f"shared:{bucket}"
        for bucket in range(min(SHARED_CONTROLS, labels.size // 20 + 1))
    ]
    if labels.size <= len(dedicated_terms) + len(hash_buckets) + 1:
        return []

    def map_to_feature(name: Column) -> Column:
        return when(name.isin(dedicated_terms), name).otherwise(
            format_string("shared:%d", pmod(F.hash(name), len(hash_buckets)))
        )

    encoder = CountVectorizerModel.from_vocabulary(
        dedicated_terms + hash_buckets,
        inputCol="terms",
        outputCol="features",
        binary=True,
    )
    examples = encoder.transform(
        labels.rows.withColumn("terms", transform("terms", map_to_feature))
    )
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(examples)
    return list(
        zip(
            technologies,
            model.coefficients.toArray().tolist(),
            model.summary.coefficientStandardErrors,
        )
    )


def estimate_salary_premiums(
    history: DataFrame,
    dictionary: Dictionary,
    currency: str = "USD",
    salary_period: str = "annual",
    fence: float = OUTLIER_FENCE,
) -> DataFrame:
    """Estimate each technology's pay premium in percent, with a 95% confidence interval.

    Estimates are null when there are too few postings.

    A direct comparison is confounded by the seniority and location of the jobs that require a technology, so log pay
    is regressed jointly on technologies, seniority, employment type and locations. Postings with pay beyond `fence`
    are treated as data errors and excluded from both the regression and the `postings` count.
    """
    postings = get_classified_postings(history, dictionary, *JOB_COLUMNS)
    labelled = postings.select(
        "technologies",
        job_terms().alias("terms"),
        pay_in(currency, salary_period).alias("pay"),
    )
    labels = build_pay_labels(materialize(labelled.dropna(subset="pay")), "pay", fence)
    counts = (
        explode_technologies(labels.rows)
        .groupBy("technology")
        .agg(count("*").alias("postings"))
    )
    eligible = sorted(
        row.technology
        for row in counts.filter(
            (col("postings") >= MIN_POSTINGS) & labels.vary
        ).collect()
    )
    batches = (
        eligible[start : start + TECHNOLOGIES_PER_FIT]
        for start in range(0, len(eligible), TECHNOLOGIES_PER_FIT)
    )
    effects = [
        effect
        for technologies in batches
        for effect in _estimate_technology_effects(labels, technologies)
    ]

    estimates = history.sparkSession.createDataFrame(
        effects, "technology string, effect double, error double"
    )
    effect = col("effect")
    margin = _Z_95 * col("error")
    bounds = {
        "premium_percent": effect,
        "low_percent": effect - margin,
        "high_percent": effect + margin,
    }
    percent_columns = (
        (100 * expm1(value)).alias(name) for name, value in bounds.items()
    )
    return counts.join(estimates, "technology", "left").select(
        *counts.columns, *percent_columns
    )
