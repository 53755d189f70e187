"""Feed monitoring: failed requests, schema drift, snapshot gaps and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from demandlens.feeds import FEED_NAMES, Feed
from demandlens.functions.dates import utc_date
from demandlens.functions.documents import is_object, json_type
from demandlens.functions.numbers import array_median
from demandlens.operators.responses import extract_feed_records, parse_responses
from demandlens.scratch import materialize

THROTTLED_STATUS = 429

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
ANOMALY_THRESHOLD = 3.5
# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def fetch_health(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's daily response and request counts, including timeouts, retries and failures."""
    request_key = [
        "snapshot_date",
        "run_id",
        *(["page_offset"] if feed.paginated else []),
    ]
    parsed_responses = parse_responses(responses, feed).select(
        *request_key,
        "response_id",
        "attempt",
        "http_status",
        isnull("record_count").alias("is_bad"),
    )
    requests = (
        parsed_responses.distinct()
        .groupBy(*request_key)
        .agg(
            F.count("*").alias("responses"),
            count_if(isnull("http_status")).alias("timeouts"),
            count_if(col("http_status") == THROTTLED_STATUS).alias("throttled"),
            count_if("is_bad").alias("bad_responses"),
            F.max("attempt").alias("attempts"),
        )
    )
    return requests.groupBy("snapshot_date").agg(
        F.sum("responses").alias("responses"),
        F.count("*").alias("requests"),
        *(
            F.sum(name).alias(name)
            for name in ("timeouts", "throttled", "bad_responses")
        ),
        count_if(col("attempts") > 1).alias("retried_requests"),
        count_if(col("bad_responses") == col("responses")).alias("failed_requests"),
    )


def detect_schema_drift(responses: DataFrame, feed: Feed) -> DataFrame:
    """Profile each top-level key and JSON type in a feed: frequency, date range and whether the key is declared."""
    records = extract_feed_records(responses, feed).filter(is_object(col("record")))
    json_fields = posexplode_outer(col("record").cast("map<string, variant>")).alias(
        "index", "field", "value"
    )
    profile = materialize(
        records.select("snapshot_date", json_fields)
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            count_if(coalesce("index", lit(0)) == 0).alias("records_led"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    # Each record has one key at index 0, or one null row if it is empty, so `records_led` sums to the record count.
    total_records = profile.agg(F.sum("records_led")).scalar()
    return profile.filter(col("field").isNotNull()).select(
        "field",
        "json_type",
        "records",
        (col("records") / total_records).alias("share"),
        "first_seen",
        "last_seen",
        col("field").isin([field.keys[0] for field in feed.fields]).alias("declared"),
    )


def compute_row_counts(history: DataFrame) -> DataFrame:
    """Return the row count, distinct run count and latest load time per feed, source and day."""
    return history.groupBy("feed", "source", "snapshot_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("run_id").alias("runs"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _compute_daily_volumes(history: DataFrame) -> DataFrame:
    """Compute row_count, late_rows and stale_days for every feed and calendar day in the history's date range."""
    day = col("snapshot_date")
    is_late = utc_date(col("loaded_at")) > day
    volumes = materialize(
        history.groupBy("feed", day).agg(
            F.count("*").alias("row_count"), count_if(is_late).alias("late_rows")
        )
    )
    feeds = array_union(lit(FEED_NAMES), collect_set("feed")).alias("feeds")
    date_range = volumes.agg(feeds, sequence(F.min(day), F.max(day)).alias("days"))
    days = date_range.select("feeds", explode("days").alias("snapshot_date"))
    date_spine = days.select(explode("feeds").alias("feed"), day)
    last_loaded = F.max(when(col("row_count") > 0, day)).over(
        Window.partitionBy("feed").orderBy(day)
    )
    filled = date_spine.join(volumes, ["feed", "snapshot_date"], "left").fillna(0)
    return filled.withColumn("stale_days", datediff(day, last_loaded))


def snapshot_gaps(history: DataFrame) -> DataFrame:
    """Label each feed and calendar day as 'missing' (no rows), 'late' (all rows loaded late) or 'ok'."""
    row_count = col("row_count")
    status = (
        when(row_count == 0, "missing")
        .when(col("late_rows") == row_count, "late")
        .otherwise("ok")
    )
    return _compute_daily_volumes(history).select(
        "feed",
        "snapshot_date",
        row_count,
        "late_rows",
        status.alias("status"),
        "stale_days",
    )


def _anomaly_label(score: Column, threshold: float) -> Column:
    label = (
        when(score.isNull(), "unscored")
        .when(score > threshold, "spike")
        .when(score < -threshold, "collapse")
    )
    return label.otherwise("normal")


def volume_anomalies(
    history: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each feed's daily volume against the median of the previous two weeks, which is robust to outliers."""
    window = (
        Window.partitionBy("feed")
        .orderBy("snapshot_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = col("recent")
    baseline = col("baseline")
    return (
        _compute_daily_volumes(history)
        .filter(col("stale_days").isNotNull())
        .select(
            "feed",
            "snapshot_date",
            "row_count",
            collect_list("row_count").over(window).alias("recent"),
        )
        .withColumn(
            "baseline",
            when(size(recent_counts) >= MIN_BASELINE_DAYS, array_median(recent_counts)),
        )
        .withColumn(
            "spread",
            array_median(
                transform(recent_counts, lambda count: F.abs(count - baseline))
            ),
        )
        .withColumn(
            "score",
            (col("row_count") - baseline)
            / (_MAD_TO_SIGMA * greatest("spread", lit(1.0))),
        )
        .withColumn("label", _anomaly_label(col("score"), threshold))
        .drop("recent")
    )
