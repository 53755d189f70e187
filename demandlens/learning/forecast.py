"""Daily demand forecasts for each technology.

A forecast is a level times a weekday factor. The level is an exponentially weighted mean of the technology's recent
counts. Weekday factors and outlier days (spikes and dips) are derived from market-wide daily totals, which are far
less noisy than any single series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    weekday,
    when,
)

from demandlens.functions.numbers import array_median, null_to_zero
from demandlens.operators.dictionary import is_classified
from demandlens.schemas import SERIES_KEY
from demandlens.scratch import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 3
# A day whose total differs from the rolling median by more than this factor is an outlier and gets negligible weight.
MAX_INLIER_RATIO = 1.25
_OUTLIER_WEIGHT = 1e-6


def _build_weighted_training_days(daily_totals: DataFrame) -> DataFrame:
    """Return the observed days up to each forecast kind's origin, with their weekday `factor` and `weight`."""
    kind_window = Window.partitionBy("kind")
    recency_window = kind_window.orderBy(desc("snapshot_date"))
    weekday_window = Window.partitionBy("kind", "weekday")
    ratio = col("total") / array_median(
        collect_list("total").over(recency_window.rowsBetween(-3, 3))
    )
    inlier_ratio = when(
        col("ratio").between(1 / MAX_INLIER_RATIO, MAX_INLIER_RATIO), col("ratio")
    )
    # One pseudo-observation per weekday shrinks factors with few observations towards 1.
    factor = (null_to_zero(F.sum(inlier_ratio).over(weekday_window)) + 1) / (
        count(inlier_ratio).over(weekday_window) + 1
    )
    recency_weight = F.pow(0.5, row_number().over(recency_window) / HALF_LIFE_DAYS)
    return (
        daily_totals.filter(col("snapshot_date") <= col("origin"))
        .withColumns({"ratio": ratio, "weekday": weekday("snapshot_date")})
        .withColumn(
            "weight",
            recency_weight
            * when(inlier_ratio.isNull(), _OUTLIER_WEIGHT).otherwise(1.0),
        )
        .withColumns(
            {
                "factor": factor,
                "weight": col("weight") / F.sum("weight").over(kind_window),
            }
        )
        .select("kind", "snapshot_date", "weekday", "factor", "weight")
    )


def forecast_demand(demand: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the `horizon` days after the latest snapshot, and backtest on the `horizon` days ending with it.

    The backtest is trained only on earlier data. `actual` is the observed demand, or null for unobserved days.
    """
    daily_totals = demand.groupBy("snapshot_date").agg(
        F.sum("job_count").alias("total")
    )
    latest_date = lit(demand.agg(F.max("snapshot_date")).first()[0]).cast("date")
    cutoff = date_sub(latest_date, horizon)
    origins = explode(
        create_map(lit("backtest"), cutoff, lit("future"), latest_date)
    ).alias("kind", "origin")
    training_days = materialize(
        _build_weighted_training_days(daily_totals.select("*", origins))
    )

    weighted_count = col("job_count") / col("factor") * col("weight")
    levels = (
        demand.join(training_days, "snapshot_date")
        .groupBy("kind", *SERIES_KEY)
        .agg(F.sum(weighted_count).alias("level"))
    )
    weekday_factors = training_days.groupBy("kind", "weekday").agg(
        F.max("factor").alias("factor")
    )
    targets = (
        demand.filter(is_classified() & (col("snapshot_date") <= cutoff))
        .select(*SERIES_KEY)
        .distinct()
        .select("*", origins)
        .withColumn(
            "snapshot_date",
            explode(sequence(date_add("origin", 1), date_add("origin", horizon))),
        )
        .withColumn("weekday", weekday("snapshot_date"))
    )
    return (
        targets.join(levels, ["kind", *SERIES_KEY], "left")
        .join(weekday_factors, ["kind", "weekday"], "left")
        .join(daily_totals, "snapshot_date", "left")
        .join(demand, ["snapshot_date", *SERIES_KEY], "left")
        .select(
            *SERIES_KEY,
            col("snapshot_date").alias("forecast_date"),
            "kind",
            when(col("total").isNotNull(), null_to_zero("job_count")).alias("actual"),
            (col("level") * coalesce("factor", lit(1.0))).alias("forecast"),
        )
    )
