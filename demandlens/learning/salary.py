"""Annual salary estimation for postings that do not disclose pay."""

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
)

from demandlens.functions.text import normalize_text, words
from demandlens.learning.features import is_held_out, prefix_terms, build_term_hasher
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.postings import get_classified_postings, pay_in
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import materialize

JOB_COLUMNS = (
    "pay",
    "currency",
    "salary_period",
    "seniority",
    "employment_type",
    "location_restrictions",
)

# Log pay more than this many IQRs beyond the quartiles is treated as a data error, such as pay given in thousands.
OUTLIER_FENCE = 3.0
# Minimum IQR, so that when most postings on a job board have similar pay, the rest are not all flagged as outliers.
MIN_SPREAD = 0.3
REGULARIZATION_STRENGTH = 0.3


@dataclass(frozen=True)
class PayLabels:
    """A training set of `size` rows whose `label` (log pay) ranges from `floor` to `ceiling`."""

    rows: DataFrame
    size: int
    floor: float
    ceiling: float

    @property
    def vary(self) -> bool:
        return self.floor < self.ceiling


def build_pay_labels(
    postings: DataFrame, pay_column: str, fence: float = OUTLIER_FENCE
) -> PayLabels:
    """Label postings with log pay and remove outliers. An infinite `fence` disables outlier removal."""
    label = col("label")
    labelled = postings.filter(col(pay_column) < math.inf).withColumn(
        "label", log(pay_column)
    )
    # Log pay has low cardinality at this precision, so exact quartiles are cheap and do not depend on row order.
    q1, q3 = labelled.agg(percentile(F.floor(label * 100) / 100, [0.25, 0.75])).first()[
        0
    ] or (0.0, 0.0)
    margin = fence * max(q3 - q1, MIN_SPREAD)
    inliers = labelled.filter(label.between(q1 - margin, q3 + margin))
    row_count, min_label, max_label = inliers.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    return PayLabels(inliers, row_count, min_label or 0.0, max_label or 0.0)


def job_terms() -> Column:
    """Return the feature terms for a posting's technologies, seniority, employment type and locations."""
    terms = concat(
        prefix_terms("technology", col("technologies")),
        prefix_terms("seniority", col("seniority")),
        prefix_terms("employment", array("employment_type")),
        prefix_terms("location", col("location_restrictions")),
        prefix_terms("first location", F.slice("location_restrictions", 1, 1)),
    )
    return array_distinct(terms)


def estimate_salaries(
    history: DataFrame,
    dictionary: Dictionary,
    currency: str = "USD",
    salary_period: str = "annual",
    fence: float = OUTLIER_FENCE,
) -> DataFrame:
    """Return each posting's `predicted_pay` and, if disclosed in the given currency and period, its `actual_pay`.

    An elastic net predicts log pay from the title, technologies, seniority, employment type, locations and company.
    Training excludes held-out postings and outliers beyond `fence`. If there is no training data, every prediction
    is the placeholder 1.
    """
    extra_terms = concat(
        prefix_terms("title", words(col("title"))),
        prefix_terms("group", col("groups")),
        prefix_terms("technical", array((F.size("groups") > 0).cast("string"))),
        prefix_terms("company", array(normalize_text("company_name"))),
    )
    classified = get_classified_postings(
        history, dictionary, "title", "company_name", *JOB_COLUMNS
    )
    postings = materialize(
        dictionary.with_groups(classified).select(
            *POSTING_KEY,
            is_held_out(history).alias("held_out"),
            pay_in(currency, salary_period).alias("actual_pay"),
            array_union(job_terms(), extra_terms).alias("terms"),
        )
    )
    output_columns = [*POSTING_KEY, "held_out", "actual_pay"]
    labels = build_pay_labels(postings.filter(~col("held_out")), "actual_pay", fence)
    if not labels.vary:
        return postings.select(
            *output_columns, lit(math.exp(labels.floor)).alias("predicted_pay")
        )

    hasher = build_term_hasher(labels.rows)
    estimator = LinearRegression(
        regParam=REGULARIZATION_STRENGTH / labels.size**0.5,
        elasticNetParam=0.5,
        solver="l-bfgs",
        maxIter=30,
    )
    predictions = estimator.fit(hasher.transform(labels.rows)).transform(
        hasher.transform(postings)
    )
    clipped_prediction = least(
        greatest("prediction", lit(labels.floor)), lit(labels.ceiling)
    )
    return predictions.select(
        *output_columns, exp(clipped_prediction).alias("predicted_pay")
    )
