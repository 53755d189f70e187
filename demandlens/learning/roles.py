"""Clustering of postings into role profiles by their required technologies."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from demandlens.analytics.stacks import build_technology_baskets
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.postings import get_classified_postings
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import materialize
from demandlens.session import run_concurrently

NUM_CLUSTERS = 8
NUM_RESTARTS = 4


def cluster_roles(
    history: DataFrame,
    dictionary: Dictionary,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Return the technology count and k-means `cluster` of each posting with at least one technology.

    The model is fitted to the distinct technology sets, weighted by posting count. The restart with the lowest
    training cost is used.
    """
    classified = get_classified_postings(history, dictionary).filter(
        size("technologies") > 0
    )
    postings = materialize(classified.select(*POSTING_KEY, "technologies"))
    output_columns = [
        *POSTING_KEY,
        size("technologies").alias("technologies"),
        "cluster",
    ]
    if postings.isEmpty():
        return postings.withColumn("cluster", lit(0)).select(*output_columns)

    baskets = materialize(build_technology_baskets(postings))
    vectorizer = CountVectorizer(
        inputCol="technologies", outputCol="features", binary=True
    )
    vectorizer_model = vectorizer.setVocabSize(dictionary.entries.count()).fit(baskets)
    basket_vectors = vectorizer_model.transform(baskets)
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="postings",
            predictionCol="cluster",
            maxIter=100,
            tol=1e-3,
        )
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        history.sparkSession,
        *(partial(estimator.fit, basket_vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectorizer_model.transform(postings)).select(
        *output_columns
    )
