"""Company analytics, keyed by normalized company name so that spellings match across both feeds.

Postings can be heavily skewed towards one company, so they are only counted per company, never collected by it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    min_by,
    row_number,
    struct,
)

from demandlens.feeds import FEED_NAMES
from demandlens.functions.dates import week_start
from demandlens.functions.numbers import null_to_zero
from demandlens.functions.text import normalize_text
from demandlens.operators.dictionary import Dictionary, is_classified
from demandlens.operators.postings import get_classified_postings, explode_technologies
from demandlens.operators.staging import sightings
from demandlens.scratch import materialize

TOP_COMPANIES = 5


def _get_company_postings(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    postings = get_classified_postings(history, dictionary, "company_name").drop(
        "source_job_id", "tags"
    )
    return postings.withColumn("company", normalize_text("company_name")).filter(
        col("company") != ""
    )


def _weighted_mode(column: str) -> Column:
    """Return the value of `column` with the most `postings`, breaking ties by ascending code point order."""
    return min_by(column, struct(-col("postings"), column))


def build_company_dimension(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Build one row per company with its most common spelling, postings per feed, date range and top technology."""
    postings = materialize(_get_company_postings(history, dictionary))
    date_range = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    name_variants = postings.groupBy("company", "company_name").agg(
        count("*").alias("postings"),
        *(count_if(col("feed") == feed).alias(feed) for feed in FEED_NAMES),
        *date_range,
    )
    companies = name_variants.groupBy("company").agg(
        _weighted_mode("company_name").alias("display_name"),
        *(F.sum(feed).alias(f"{feed}_postings") for feed in FEED_NAMES),
        *date_range,
    )
    tech_stats = (
        explode_technologies(postings)
        .groupBy("company", "technology")
        .agg(count("*").alias("postings"))
        .groupBy("company")
        .agg(
            count("*").cast("int").alias("technologies"),
            _weighted_mode("technology").alias("top_technology"),
        )
    )
    return companies.join(tech_stats, "company", "left").withColumn(
        "technologies", null_to_zero("technologies")
    )


def count_postings_per_company(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count `postings` per technology and company."""
    postings = explode_technologies(_get_company_postings(history, dictionary))
    return postings.groupBy("technology", "company").agg(count("*").alias("postings"))


def rank_top_companies(
    history: DataFrame, dictionary: Dictionary, top_n: int = TOP_COMPANIES
) -> DataFrame:
    """Return each technology's `top_n` companies by posting count, with their share of its total postings.

    Spark applies the rank limit before the shuffle, so each technology's task receives only the top candidates.
    """
    counts = materialize(count_postings_per_company(history, dictionary))
    totals = counts.groupBy("technology").agg(F.sum("postings").alias("total"))
    position = row_number().over(
        Window.partitionBy("technology").orderBy(desc("postings"), "company")
    )
    return (
        counts.withColumn("position", position)
        .filter(col("position") <= top_n)
        .join(totals, "technology")
        .select(
            "technology",
            "position",
            "company",
            "postings",
            (col("postings") / col("total")).alias("share"),
        )
    )


def technology_adoption(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count distinct hiring companies per week and technology, so that one large employer cannot skew the trend.

    Companies hiring for a technology for the first time are `adopters` if they had postings in an earlier week, and
    `newcomers` otherwise.
    """
    snapshots = sightings(history, "categories", "company_name").select(
        normalize_text("company_name").alias("company"),
        week_start("snapshot_date").alias("week_start"),
        "categories",
    )
    snapshots = materialize(snapshots.filter(col("company") != ""))
    first_weeks = snapshots.groupBy("company").agg(F.min("week_start").alias("arrived"))
    mentions = dictionary.mentions(snapshots, ["company", "week_start"]).filter(
        is_classified()
    )
    active_weeks = mentions.groupBy("company", "technology").agg(
        collect_set("week_start").alias("weeks")
    )
    week = col("week_start")
    is_first_mention = week == array_min("weeks")
    return (
        active_weeks.join(first_weeks, "company")
        .withColumn("week_start", explode("weeks"))
        .groupBy(week, "technology")
        .agg(
            count("*").alias("companies"),
            count_if(is_first_mention & (week > col("arrived"))).alias("adopters"),
            count_if(week == col("arrived")).alias("newcomers"),
        )
    )
