"""Ranks, running totals and exact quantiles that avoid sorting a whole table or group in one task.

The sort order is split into contiguous ranges called bands. Each band is its own window partition, and results are
combined across bands using only one summary row per band.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    signum,
    spark_partition_id,
    when,
)

from demandlens.functions.numbers import null_to_zero
from demandlens.scratch import materialize

_BANDS_PER_DOUBLING = 64

SortOrder = Sequence[Column | str]


def magnitude_band(value: Column) -> Column:
    """Return a log-scale band number, non-decreasing in `value`. A band spans about 1% of its values' magnitude."""
    return floor(signum(value) * log2(1 + F.abs(value)) * _BANDS_PER_DOUBLING)


def _with_band_aggregates(
    df: DataFrame,
    agg_fn: Callable[[Column], Column],
    value: Column,
    band: Column,
    order: SortOrder,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate `value` cumulatively within each band (`in_band`), over prior bands (`before_band`) and `overall`."""
    banded = materialize(df.withColumn("band", band))
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_aggs = banded.groupBy(*keys, "band").agg(agg_fn(value).alias("whole_band"))
    cross_band_aggs = band_aggs.select(
        *keys,
        "band",
        agg_fn(col("whole_band")).over(preceding_window).alias("before_band"),
        agg_fn(col("whole_band")).over(group_window).alias("overall"),
    )
    return banded.withColumn("in_band", agg_fn(value).over(running_window)).join(
        cross_band_aggs, [*keys, "band"]
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    band: Column,
    order: SortOrder,
    local: str | None = None,
) -> DataFrame:
    """Add the running sum of `value` ordered by (band, *order). `local` names an optional per-band running sum."""
    partials = _with_band_aggregates(df, F.sum, value, band, order, ())
    local_cols = [col("in_band").alias(local)] if local else []
    return partials.select(
        *df.columns,
        (null_to_zero("before_band") + col("in_band")).alias(output_col),
        *local_cols,
    )


def with_running_minimum(
    df: DataFrame, output_col: str, value: Column, band: Column, order: SortOrder
) -> DataFrame:
    """Add the running minimum of `value` ordered by (band, *order)."""
    partials = _with_band_aggregates(df, F.min, value, band, order, ())
    return partials.select(
        *df.columns, least("before_band", "in_band").alias(output_col)
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number by `order`. Bands are range partitions, checkpointed to keep them stable."""
    return with_running_total(
        df.repartitionByRange(*order), output_col, lit(1), spark_partition_id(), order
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's value count (`size`) and named quantiles, interpolated at index q * (size - 1).

    Duplicate values are counted before the shuffle, so a frequent value costs only one row. Null values and groups
    with no values are excluded. The `keys` columns must not be null.
    """
    value, frequency = col(column), col("copies")
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("copies"))
    )
    partials = _with_band_aggregates(
        value_counts, F.sum, frequency, magnitude_band(value), [column], keys
    )
    cumulative_count = null_to_zero("before_band") + col("in_band")

    def get_value_at(index: Column) -> Column:
        return F.max(
            when(
                (index >= cumulative_count - frequency) & (index < cumulative_count),
                value,
            )
        )

    def compute_quantile(q: float) -> Column:
        index = (col("overall") - 1) * q
        low = get_value_at(floor(index))
        high = get_value_at(ceil(index))
        weight = F.max(index - floor(index))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return partials.groupBy(*keys).agg(
        F.max("overall").alias("size"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
    )
