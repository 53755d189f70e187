"""Data quality checks. Parquet does not enforce constraints, so violations are counted instead."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from demandlens.feeds import FEEDS
from demandlens.functions.numbers import null_to_zero
from demandlens.operators.upsert import filter_known_feeds
from demandlens.schemas import SNAPSHOT_KEY

# Non-nullable columns of each model.
NOT_NULL_CHECKS = {
    **{
        f"{feed.name}_staging": ("source_job_id", "snapshot_date", "title")
        for feed in FEEDS
    },
    "job_categories": ("source_job_id", "snapshot_date", "category"),
    "tech_demand": ("snapshot_date", "technology", "tech_group", "job_count"),
}

REQUIRED_RAW_COLUMNS = (
    "source",
    "source_job_id",
    "snapshot_date",
    "loaded_at",
    "payload",
)
UNIQUE_KEY = "unique_key"


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count total rows and nulls in a single pass, returning one row for each of `columns`."""
    checks = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(isnull(name)).alias("failures"),
        )
        for name in columns
    )
    null_counts = df.agg(array(*checks).alias("checks")).select(inline("checks"))
    return null_counts.withColumn("passed", col("failures") == 0)


def audit_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the not-null checks on `models`, returning one row per model and column, even for empty models."""
    results = (
        count_nulls(models[name], columns).select(lit(name).alias("model"), "*")
        for name, columns in NOT_NULL_CHECKS.items()
        if name in models
    )
    return reduce(DataFrame.unionByName, results)


def audit_raw_tables(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Run each feed's not-null and uniqueness checks before ('stored') and after ('appended') appending `loads`.

    Not-null checks count rows with a null value. The uniqueness check counts duplicated keys that contain no nulls.
    """
    pending = filter_known_feeds(loads).withColumnRenamed("received_at", "loaded_at")
    combined = history.select(
        "feed", *REQUIRED_RAW_COLUMNS, lit(True).alias("stored")
    ).unionByName(
        pending.select("feed", *REQUIRED_RAW_COLUMNS, lit(False).alias("stored"))
    )
    has_key = col("source_job_id").isNotNull() & col("snapshot_date").isNotNull()
    failure_exprs = {}
    for scope, in_scope in {"stored": col("stored"), "appended": lit(True)}.items():
        failure_exprs |= {
            (scope, name): count_if(in_scope & isnull(name))
            for name in REQUIRED_RAW_COLUMNS
        }
        failure_exprs[scope, UNIQUE_KEY] = (count_if(in_scope & has_key) > 1).cast(
            "long"
        )
    failures_per_key = combined.groupBy("feed", *SNAPSHOT_KEY).agg(
        *(
            expr.alias(f"{scope}_{check}")
            for (scope, check), expr in failure_exprs.items()
        )
    )
    results = (
        struct(
            lit(feed.name).alias("feed"),
            lit(scope).alias("scope"),
            lit(check).alias("check_name"),
            null_to_zero(
                F.sum(when(col("feed") == feed.name, col(f"{scope}_{check}")))
            ).alias("failures"),
        )
        for feed in FEEDS
        for scope, check in failure_exprs
    )
    failure_counts = failures_per_key.agg(array(*results).alias("checks")).select(
        inline("checks")
    )
    return failure_counts.withColumn("passed", col("failures") == 0)
