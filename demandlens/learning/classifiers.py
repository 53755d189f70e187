"""Text classifiers that infer a posting's technology groups and seniority from its title and description."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    log,
    map_from_arrays,
    size,
    struct,
    try_divide,
    when,
)

from demandlens.feeds import PAGED
from demandlens.functions import values
from demandlens.functions.binding import let
from demandlens.functions.documents import parse_strict_json
from demandlens.functions.text import blank_to_null
from demandlens.learning.features import is_held_out, build_term_hasher, text_terms
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import broadcast_or_salted_join, with_group_aggregates
from demandlens.operators.postings import get_current_postings, get_latest_values
from demandlens.operators.staging import SIGHTING_KEY, sightings
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import cached, materialize
from demandlens.session import run_concurrently

REGULARIZATION_STRENGTH = 0.5
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
MIN_G_STATISTIC = 10.83


def _build_logistic_regression(
    training_size: int, **column_params: str
) -> LogisticRegression:
    """Build an elastic net that zeroes the weights of uninformative terms. Its penalty shrinks with training size."""
    return LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / training_size**0.5,
        elasticNetParam=0.5,
        maxIter=20,
        **column_params,
    )


def infer_groups(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Predict from each posting's text the `probability` that it belongs to each technology group.

    One model per group is trained on the tagged postings that are not held out. `label` is derived from the tags and
    is null for untagged postings.
    """
    groups = sorted(
        row.tech_group
        for row in dictionary.entries.select("tech_group").distinct().collect()
    )
    postings = materialize(
        dictionary.with_groups(
            get_current_postings(history, "tags", "title", "description")
        ).select(
            *POSTING_KEY,
            is_held_out(history).alias("held_out"),
            when(size("tags") > 0, col("groups")).alias("groups"),
            text_terms().alias("terms"),
        )
    )
    training = postings.filter(~col("held_out") & col("groups").isNotNull())
    training_size, *positive_counts = training.agg(
        F.count("*"), *(count_if(array_contains("groups", g)) for g in groups)
    ).first()
    # A group with only one class in the training data uses its Laplace-smoothed prior instead of a model.
    probabilities = [
        lit((count + 1) / (training_size + 2)) for count in positive_counts
    ]
    trainable_indices = [
        index
        for index, count in enumerate(positive_counts)
        if 0 < count < training_size
    ]
    hasher = build_term_hasher(training)

    with cached(hasher.transform(training).select("groups", "features")) as examples:

        def fit_group_model(index: int) -> LogisticRegressionModel:
            estimator = _build_logistic_regression(
                training_size,
                probabilityCol=f"odds_{index}",
                predictionCol="",
                rawPredictionCol="",
            )
            return estimator.fit(
                examples.withColumn(
                    "label", array_contains("groups", groups[index]).cast("double")
                )
            )

        models = run_concurrently(
            history.sparkSession,
            *(partial(fit_group_model, index) for index in trainable_indices),
        )

    scored = hasher.transform(postings)
    for index, model in zip(trainable_indices, models):
        scored = model.transform(scored)
        probabilities[index] = vector_to_array(col(model.getProbabilityCol()))[1]
    probability_by_group = map_from_arrays(lit(groups), array(*probabilities)).cast(
        "map<string, double>"
    )
    return scored.select(
        "*", explode(probability_by_group).alias("tech_group", "probability")
    ).select(
        *POSTING_KEY,
        "tech_group",
        "held_out",
        array_contains("groups", col("tech_group")).alias("label"),
        "probability",
    )


def _label_by_seniority(history: DataFrame) -> DataFrame:
    """Return current postings with a seniority `label`, set only for paged-feed postings that list exactly one."""
    seniority_levels = parse_strict_json(
        col("payload"), "struct<seniority: array<variant>>"
    )["seniority"]
    single_level = let(
        seniority_levels,
        lambda levels: when(
            size(levels) == 1, blank_to_null(values.text(get(levels, 0)))
        ),
    )
    labelled = history.withColumn(
        "label", when(col("feed") == PAGED.name, single_level)
    )
    labelled_sightings = sightings(
        labelled, "title", "description", keep=[*SIGHTING_KEY, "label"]
    )
    return get_latest_values(
        labelled_sightings, POSTING_KEY, ["title", "description", "label"]
    )


def _compute_term_log_ratios(training: DataFrame, training_size: int) -> DataFrame:
    """Return (term, label, present, absent) for each term significantly more frequent in a label than overall.

    `present` and `absent` are the label's log-likelihood ratios when a text contains or lacks the term.
    """
    counts = (
        training.select("label", explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    counts = with_group_aggregates(
        materialize(counts), ["term"], ["label"], with_term=F.sum("count")
    )
    label_counts = training.groupBy("label").agg(F.count("*").alias("with_label"))
    overall_rate = col("with_term") / training_size
    label_rate = (col("count") + overall_rate) / (col("with_label") + 1)
    present = log(label_rate / overall_rate)
    absent = log(try_divide(1 - label_rate, 1 - overall_rate))
    g_statistic = (
        2 * col("with_label") * (label_rate * present + (1 - label_rate) * absent)
    )
    significant_terms = broadcast_or_salted_join(
        counts, label_counts, ["label"], ["term"]
    ).filter((label_rate > overall_rate) & (g_statistic > MIN_G_STATISTIC))
    return significant_terms.select(
        "term", "label", present.alias("present"), absent.alias("absent")
    )


def infer_seniority(history: DataFrame) -> DataFrame:
    """Return each posting's stated seniority, if any, as `label`, and the seniority `predicted` from its text.

    The model is naive Bayes over the significant terms. Its weights are stored in a DataFrame, so it supports any
    number of labels.
    """
    postings = materialize(
        _label_by_seniority(history).select(
            *POSTING_KEY,
            is_held_out(history).alias("held_out"),
            "label",
            text_terms().alias("terms"),
        )
    )
    training = postings.filter(~col("held_out") & col("label").isNotNull())
    log_ratios = materialize(_compute_term_log_ratios(training, training.count()))

    # A label's bias is its score for a text with none of its terms. Matching terms can only increase the score.
    priors = training.groupBy("label").agg(log(F.count("*")).alias("bias"))
    bias_components = priors.union(log_ratios.select("label", "absent"))
    biases = materialize(
        bias_components.groupBy("label").agg(F.sum("bias").alias("bias"))
    )
    term_weights = broadcast_or_salted_join(
        log_ratios, biases, ["label"], ["term"]
    ).select("term", "label", "bias", (col("present") - col("absent")).alias("gain"))
    terms = postings.select(*POSTING_KEY, explode("terms").alias("term"))
    gains = broadcast_or_salted_join(terms, term_weights, ["term"], POSTING_KEY)
    scores = gains.groupBy(*POSTING_KEY, "label", "bias").agg(
        F.sum("gain").alias("gain")
    )

    def select_best_label(score: Column) -> Column:
        return F.min(struct(F.round(-score, 9).alias("loss"), "label"))

    best_labels = scores.groupBy(*POSTING_KEY).agg(
        select_best_label(col("bias") + col("gain")).alias("voted")
    )
    predicted = least("voted", biases.agg(select_best_label(col("bias"))).scalar())[
        "label"
    ].alias("predicted")
    return postings.join(best_labels, POSTING_KEY, "left").select(
        *POSTING_KEY, "held_out", "label", predicted
    )
