"""Train/test split and text features shared by the supervised models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    lit,
    transform,
)

from demandlens.functions.text import strip_markup, words

HELD_OUT_DAYS = 14

# A model has one weight per feature, so this bounds its size.
MIN_FEATURES, MAX_FEATURES = 2**12, 2**20


def is_held_out(history: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Check whether a posting is held out for testing, meaning it was first seen in the last `days` of the history."""
    latest_date = history.agg(F.max("snapshot_date")).first()[0]
    return datediff(lit(latest_date).cast("date"), "first_seen") < days


def prefix_terms(prefix: str, values: Column) -> Column:
    """Namespace values with `prefix`, so that the same word in different fields produces different terms."""
    return coalesce(
        array_compact(
            transform(values, lambda value: concat(lit(f"{prefix}:"), value))
        ),
        array(),
    )


def text_terms() -> Column:
    """Return the distinct words of a posting's full `title` and `description`, plus prefixed copies of title words."""
    title_words = words(col("title"))
    return array_distinct(
        concat(
            title_words,
            prefix_terms("title", title_words),
            words(strip_markup(col("description"))),
        )
    )


def build_term_hasher(training: DataFrame) -> HashingTF:
    """Build a transformer that hashes `terms` to binary `features`, so no term is dropped or collected to the driver.

    The number of features scales with the number of distinct training terms. Beyond `MAX_FEATURES`, hash collisions
    become more frequent.
    """
    num_terms = (
        training.select(explode("terms").alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    num_features = min(max(1 << num_terms.bit_length(), MIN_FEATURES), MAX_FEATURES)
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
