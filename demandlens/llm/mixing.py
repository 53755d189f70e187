"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted floor(rate) times, plus once
more if a hash of its ID falls below the fractional part of the rate. Source statistics stay in a DataFrame regardless
of the number of sources, and a large source's documents are never shuffled into a single partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from demandlens.llm.tables import join_skewed
from demandlens.llm.text import (
    doc_id,
    unwrap_rows,
    text_or_empty,
    word_count,
    wrap_rows,
)
from demandlens.operators.ordering import with_global_row_number
from demandlens.scratch import materialize

_DRAW_BITS = 53


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return (source, documents, source_size), with size measured in words by default.

    A null source forms its own group, and a null size counts as 0.
    """
    size = word_count(text_or_empty()) if size is None else coalesce(size, lit(0))
    return materialize(
        docs.groupBy("source").agg(
            count("*").alias("documents"), F.sum(size).alias("source_size")
        )
    )


def with_weights(
    sources: DataFrame, weights: Mapping[str | None, float], others: float = 0.0
) -> DataFrame:
    """Add a `weight` column. Sources missing from `weights` default to `others`."""
    weight_cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return sources.withColumn("weight", coalesce(*weight_cases, lit(float(others))))


def with_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Add a `weight` column by assigning `cycle` round-robin to the sources, ordered by name with nulls last."""
    numbered = with_global_row_number(sources, [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return materialize(
        numbered.withColumn("weight", weights[cycle_index]).drop("position")
    )


def build_mixing_plan(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add `target` and `rate` to sources that have a `source_size` and a `weight`.

    A total of `budget` times the combined source size is allocated in proportion to weight. Each target is capped at
    `max_rate` times its source's size; the excess is redistributed by weight, or discarded if all sources are capped.
    A source with zero size or without a positive weight gets a target and rate of 0.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    max_target = size * float(max_rate)

    # The size per unit of weight only increases as more sources are capped, so the final iteration is exact.
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= max_target)
        remaining_budget = F.sum(size) * budget - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    plan = sources.withColumn("target", least(weight * size_per_weight, max_target))
    return plan.withColumn("rate", coalesce(try_divide("target", size), lit(0.0)))


def with_plan_columns(
    docs: DataFrame, plan: DataFrame, *plan_columns: str
) -> DataFrame:
    """Join the given numeric columns of `plan` onto `docs` by source."""
    return unwrap_rows(
        _join_plan(docs, plan, plan_columns),
        **{name: col(name) for name in plan_columns}
    )


def _join_plan(
    docs: DataFrame,
    plan: DataFrame,
    plan_columns: Sequence[str],
    **extra_columns: Column
) -> DataFrame:
    """Join `docs` to `plan` on a hash of the source, which is fixed-width and non-null even for a null source."""
    join_key = coalesce(md5(col("source").cast("string")), lit(""))
    plan_lookup = plan.select(
        join_key.alias("key"), col("documents").alias("rows"), *plan_columns
    )
    return join_skewed(
        wrap_rows(docs, key=join_key, **extra_columns), plan_lookup, ["key"], "rows"
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` at the per-source rates in `plan`, leaving row contents unchanged.

    Sampling is deterministic: each row's random value depends only on `seed` and doc_id. Rows with the same doc_id,
    including null, share that value and are not deduplicated. Empty texts are sampled like any other. Sources missing
    from `plan` are dropped. Other columns may have any name, and empty input returns no rows.
    """
    random_value = shiftrightunsigned(
        xxhash64(lit(seed), doc_id()), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    base_copies = floor("rate")
    n_copies = (
        base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    ).cast("int")
    docs_with_rate = _join_plan(docs, plan, ["rate"], draw=random_value)
    return unwrap_rows(
        docs_with_rate.select("row", explode(array_repeat(lit(True), n_copies)))
    )
