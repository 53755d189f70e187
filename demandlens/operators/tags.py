"""Extract tags from postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, trim

from demandlens.operators.staging import sightings
from demandlens.schemas import SNAPSHOT_KEY


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode `categories` into one row per trimmed `category`, dropping null and empty values."""
    exploded = df.withColumn("category", explode_outer("categories")).drop("categories")
    return exploded.withColumn("category", trim("category")).filter(
        col("category") != ""
    )


def job_categories(history: DataFrame) -> DataFrame:
    """Build the bridge table of distinct (source_job_id, snapshot_date, category) across all feeds, preserving case."""
    return explode_categories(
        sightings(history, "categories", keep=SNAPSHOT_KEY)
    ).distinct()
