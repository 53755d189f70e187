"""Metrics for the demand dashboard. Totals are sums of job counts, so they count mentions, not postings."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from demandlens.functions.numbers import null_to_zero, percent
from demandlens.operators.dictionary import is_classified
from demandlens.schemas import SERIES_KEY

TOP_TECHNOLOGIES = 20


def filter_latest_day(demand: DataFrame) -> DataFrame:
    """Return the demand rows for the latest snapshot date, regardless of which feeds it covers."""
    return demand.filter(
        col("snapshot_date") == demand.agg(F.max("snapshot_date")).scalar()
    )


def compute_summary_metrics(demand: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the technology count, total, classified and unclassified mentions, and the unclassified percentage."""
    return (
        demand.groupBy(*group_cols)
        .agg(
            count_if(is_classified()).alias("technologies"),
            null_to_zero(F.sum("job_count")).alias("mentions"),
            null_to_zero(F.sum(when(is_classified(), col("job_count")))).alias(
                "classified"
            ),
        )
        .withColumn("unclassified", col("mentions") - col("classified"))
        .withColumn("other_percent", percent(col("unclassified"), col("mentions")))
    )


def _rank_within_day(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number each day's rows. A day has at most one row per dictionary entry, so window partitions stay small."""
    return df.withColumn(
        "position",
        row_number().over(Window.partitionBy("snapshot_date").orderBy(*order_by)),
    )


def rank_demand(demand: DataFrame) -> DataFrame:
    """Add each row's `position` within its day, ordered by descending job count with ties broken by name."""
    return _rank_within_day(demand, desc("job_count"), *SERIES_KEY)


def top_technologies(demand: DataFrame, top_n: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Return each day's `top_n` technologies by job count, excluding 'other'."""
    return rank_demand(demand.filter(is_classified())).filter(col("position") <= top_n)


def rank_groups(demand: DataFrame) -> DataFrame:
    """Rank each day's technology groups by descending `mentions`, excluding 'other'."""
    groups = demand.filter(is_classified()).groupBy("snapshot_date", "tech_group")
    return _rank_within_day(
        groups.agg(F.sum("job_count").alias("mentions")), desc("mentions"), "tech_group"
    )


def _report_line_columns(
    position: Column, label: Column, value: Column, group: Column | None = None
) -> list[Column]:
    group = lit(None).cast("string") if group is None else group
    return [
        position.alias("position"),
        label.alias("label"),
        group.alias("tech_group"),
        value.alias("value"),
    ]


def _unpivot_metrics(metrics: DataFrame, *metric_names: str) -> DataFrame:
    """Unpivot the named columns of a single-row DataFrame into report lines, rounding half-even to integers."""
    lines = (
        struct(
            *_report_line_columns(lit(position), lit(name), bround(name).cast("long"))
        )
        for position, name in enumerate(metric_names, start=1)
    )
    return metrics.select(inline(array(*lines)))


@dataclass(frozen=True)
class DemandReport:
    """The four sections of a daily report, each with the columns position, label, tech_group and value."""

    kpi: DataFrame
    top: DataFrame
    group: DataFrame
    coverage: DataFrame

    @classmethod
    def of(cls, day_demand: DataFrame, top_n: int = TOP_TECHNOLOGIES) -> "DemandReport":
        """Build the report from one day's demand. Empty input produces empty rankings and 0 for every metric."""
        metrics = compute_summary_metrics(day_demand)
        position = col("position")
        group = col("tech_group")
        top_ranked = top_technologies(day_demand, top_n)
        return cls(
            kpi=_unpivot_metrics(metrics, "technologies", "mentions", "other_percent"),
            top=top_ranked.select(
                *_report_line_columns(
                    position, col("technology"), col("job_count"), group
                )
            ),
            group=rank_groups(day_demand).select(
                *_report_line_columns(position, group, col("mentions"))
            ),
            coverage=_unpivot_metrics(metrics, "classified", "unclassified"),
        )

    def sections(self) -> dict[str, DataFrame]:
        """Return the sections keyed by name, in display order."""
        return dict(vars(self))

    def combined(self) -> DataFrame:
        """Union all sections into one DataFrame with a leading `section` column."""
        labeled_sections = (
            df.select(lit(name).alias("section"), "*")
            for name, df in self.sections().items()
        )
        return reduce(DataFrame.unionByName, labeled_sections)
