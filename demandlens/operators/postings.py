"""Aggregate daily snapshots into postings. A posting has at most one row per day, so groups stay small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, max_by, struct, when

from demandlens.operators.dictionary import Dictionary
from demandlens.operators.staging import sightings
from demandlens.schemas import POSTING_KEY


def get_latest_values(
    df: DataFrame, keys: list[str], columns: list[str], **aggregates: Column
) -> DataFrame:
    """Return each group's latest values of `columns`, even if null, with first_seen, last_seen and `aggregates`."""
    grouped = df.groupBy(*keys).agg(
        max_by(struct(*columns), "snapshot_date").alias("latest"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return grouped.select(*keys, "latest.*", "first_seen", "last_seen", *aggregates)


def get_current_postings(history: DataFrame, *columns: str) -> DataFrame:
    """Return one row per (feed, source_job_id) with the staged `columns` from its latest snapshot."""
    return get_latest_values(sightings(history, *columns), POSTING_KEY, list(columns))


def get_classified_postings(
    history: DataFrame, dictionary: Dictionary, *columns: str
) -> DataFrame:
    """Return the postings from `get_current_postings` with their `tags` and matching `technologies`."""
    return dictionary.with_technologies(get_current_postings(history, "tags", *columns))


def explode_technologies(df: DataFrame) -> DataFrame:
    """Explode `technologies` into one row per `technology`."""
    return df.withColumn("technology", explode("technologies")).drop("technologies")


def pay_in(currency: str, salary_period: str) -> Column:
    """Return `pay` if the row's currency and salary period match exactly, otherwise null."""
    return when(
        (col("currency") == currency) & (col("salary_period") == salary_period),
        col("pay"),
    )
