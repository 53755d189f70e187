"""Duplicate detection for jobs that are reposted or listed on multiple feeds under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from demandlens.feeds import ARRAY, PAGED
from demandlens.functions.text import blank_to_null, normalize_text
from demandlens.operators.components import connected_components
from demandlens.operators.demand import count_demand
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import broadcast_or_salted_join, with_group_aggregates
from demandlens.operators.postings import get_latest_values, explode_technologies
from demandlens.operators.staging import sightings
from demandlens.schemas import DEMAND_KEY, POSTING_KEY
from demandlens.scratch import materialize

_MATCH_COLUMNS = ["apply_link", "company_name", "title"]


def _with_job_key(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per posting with its date range, latest `columns` and a `job` key unique to its duplicate cluster.

    Avoids pairwise comparison. Postings with the same company and title collapse into one node, and nodes that share
    an apply link are connected to the minimum node among them. Connected components runs on this much smaller graph.
    """
    link = blank_to_null(col("apply_link"))
    name_key = concat(
        blank_to_null(normalize_text("company_name")),
        lit("\n"),
        blank_to_null(normalize_text("title")),
    )
    node = coalesce(
        concat(lit("name\n"), name_key),
        concat(lit("link\n"), link),
        concat_ws("\n", lit("id"), *POSTING_KEY),
    )
    latest = get_latest_values(
        snapshots, POSTING_KEY, list(dict.fromkeys([*_MATCH_COLUMNS, *columns]))
    )
    output_columns = [*POSTING_KEY, "first_seen", "last_seen", *columns]
    postings = materialize(
        latest.select(*output_columns, node.alias("node"), link.alias("link"))
    )
    edges = with_group_aggregates(
        postings.select("link", "node").dropna(),
        ["link"],
        ["node"],
        least=F.min("node"),
    )
    jobs = broadcast_or_salted_join(
        postings,
        connected_components(edges.select("node", "least")),
        ["node"],
        POSTING_KEY,
        "left",
    )
    return jobs.select(*output_columns, coalesce("component", "node").alias("job"))


def find_duplicate_clusters(history: DataFrame) -> DataFrame:
    """Return each posting with its cluster's size and representative (the member with the earliest `first_seen`).

    Postings match on the same apply link, or on the same normalized company and title. Matching is transitive.
    """
    jobs = _with_job_key(sightings(history, *_MATCH_COLUMNS))
    clustered = with_group_aggregates(
        jobs,
        ["job"],
        POSTING_KEY,
        first=F.min(struct("first_seen", *POSTING_KEY)),
        cluster_size=count("*"),
    )
    return clustered.select(
        *POSTING_KEY,
        col("first.feed").alias("cluster_feed"),
        col("first.source_job_id").alias("cluster_job_id"),
        "cluster_size",
    )


def deduplicated_demand(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute demand with an extra `distinct_jobs` column that counts each duplicate cluster as one job."""
    snapshots = materialize(sightings(history, "categories", *_MATCH_COLUMNS))
    by_job = snapshots.join(_with_job_key(snapshots), POSTING_KEY)
    jobs = dictionary.mentions(by_job, ["snapshot_date", "job"]).groupBy(*DEMAND_KEY)
    return count_demand(snapshots, dictionary).join(
        jobs.agg(count("*").alias("distinct_jobs")), DEMAND_KEY
    )


def feed_overlap(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count the jobs listed under each technology by one feed or both, and the shared jobs each feed listed first.

    `estimated_jobs` uses Chapman's capture-recapture estimator to include jobs missing from both feeds. It assumes
    the feeds sample jobs independently, and underestimates if they favour the same employers.
    """
    postings = dictionary.with_technologies(
        _with_job_key(sightings(history, "tags", *_MATCH_COLUMNS), "tags")
    )
    first_dates = (
        F.min(when(col("feed") == f.name, col("first_seen"))).alias(f.name)
        for f in (PAGED, ARRAY)
    )
    jobs = explode_technologies(postings).groupBy("technology", "job").agg(*first_dates)
    paged_date = col(PAGED.name)
    array_date = col(ARRAY.name)
    shared_count = count_if(paged_date.isNotNull() & array_date.isNotNull())
    return jobs.groupBy("technology").agg(
        count("*").alias("jobs"),
        (count(paged_date) - shared_count).alias("paged_only"),
        (count(array_date) - shared_count).alias("array_only"),
        shared_count.alias("shared"),
        count_if(paged_date < array_date).alias("paged_first"),
        count_if(array_date < paged_date).alias("array_first"),
        (
            (count(paged_date) + 1) / (shared_count + 1) * (count(array_date) + 1) - 1
        ).alias("estimated_jobs"),
    )


def reposting_companies(history: DataFrame) -> DataFrame:
    """Find companies that list a job under multiple ids in one feed, which makes an old vacancy look new.

    `reposts` counts the ids after a job's first in each feed, and `longest_days` is the longest date range of any
    reposted job within a feed.
    """
    postings = _with_job_key(
        sightings(history, *_MATCH_COLUMNS), "company_name"
    ).withColumn("company", normalize_text("company_name"))
    listings = postings.filter(col("company") != "").groupBy("company", "feed", "job")
    span_days = datediff(F.max("last_seen"), F.min("first_seen")) + 1
    id_count = col("ids")
    return (
        listings.agg(count("*").alias("ids"), span_days.alias("days"))
        .groupBy("company")
        .agg(
            F.sum(id_count).alias("postings"),
            F.sum(id_count - 1).alias("reposts"),
            (F.sum(id_count - 1) / F.sum(id_count)).alias("repost_share"),
            F.max(when(id_count > 1, col("days"))).alias("longest_days"),
        )
        .filter(col("reposts") > 0)
    )
