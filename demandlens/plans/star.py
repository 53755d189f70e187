"""Star schema: a fact table of daily sightings, five dimensions, and a fact-to-technology bridge table.

Dimension members get a surrogate key when first seen. Key tables are append-only, so keys are stable. The fact and
bridge tables are partitioned by day, so added, reloaded and deleted days are processed incrementally.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    month,
    sort_array,
    year,
)

from demandlens.analytics.salaries import PAY_UNIT_COLUMNS, fill_missing_pay_units
from demandlens.functions.dates import week_start
from demandlens.functions.text import blank_to_null, normalize_text
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import broadcast_or_salted_join
from demandlens.operators.postings import explode_technologies
from demandlens.operators.staging import SIGHTING_KEY, sightings
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import working_table
from demandlens.session import run_concurrently
from demandlens.sources.day_table import Days
from demandlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SurrogateKeyTable:
    """A stored `table` that maps a natural key, made of string `columns`, to a surrogate `key`."""

    table: str
    key: str
    columns: list[str]

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{self.key} bigint", *(f"{name} string" for name in self.columns)]
        )


POSTING_KEY_TABLE = SurrogateKeyTable("dim_posting", "posting_key", POSTING_KEY)
# Sightings without a company map to a single dimension member with an empty name.
COMPANY_KEY_TABLE = SurrogateKeyTable("dim_company", "company_key", ["company"])
TECHNOLOGY_KEY_TABLE = SurrogateKeyTable(
    "dim_technology", "technology_key", ["technology"]
)
# Source names can change in the registry, so the source dimension is rebuilt from these keys.
SOURCE_KEY_TABLE = SurrogateKeyTable("source_keys", "source_key", ["source"])

_SOURCE_DIMENSION = "dim_source", "source_key bigint, source string, source_name string"
_DATE_DIMENSION = "dim_date", "date_key bigint, day date, week_start date"
_FACT_KEY = ["posting_key", "date_key"]
_SIGHTING_SCHEMA = "snapshot_date date, date_key bigint, posting_key bigint"
_FACT_SCHEMA = f"{_SIGHTING_SCHEMA}, source_key bigint, company_key bigint, currency string, salary_period string, pay double"


class StarSchemaIntegrityError(RuntimeError):
    """Raised when a key uniqueness or referential integrity check fails."""


def _date_key() -> Column:
    day = col("snapshot_date")
    return (year(day) * 10_000 + month(day) * 100 + F.day(day)).cast("bigint")


class StarSchema:
    """The star schema tables in a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.fact = warehouse.day_table("fact_sighting", _FACT_SCHEMA)
        self.bridge = warehouse.day_table(
            "bridge_technology", f"{_SIGHTING_SCHEMA}, technology_key bigint"
        )

    def is_built(self) -> bool:
        return self.fact.is_built() and self.bridge.is_built()

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the five dimensions, indexed by key column name."""
        return {
            "date_key": self.warehouse.table(*_DATE_DIMENSION),
            SOURCE_KEY_TABLE.key: self.warehouse.table(*_SOURCE_DIMENSION),
            **{
                key_table.key: self._read(key_table)
                for key_table in (
                    POSTING_KEY_TABLE,
                    COMPANY_KEY_TABLE,
                    TECHNOLOGY_KEY_TABLE,
                )
            },
        }

    def update(
        self,
        history: DataFrame,
        dictionary: Dictionary,
        registry: DataFrame,
        days: Days = None,
    ) -> None:
        """Refresh the given days (all if None) from `history` and validate the keys. Safe to rerun if interrupted.

        The first update is always a full refresh, regardless of `days`. Run one after changing the dictionary too.
        """
        days = sorted(days) if days is not None and self.is_built() else None
        history = (
            history if days is None else history.filter(col("snapshot_date").isin(days))
        )
        staged = sightings(
            history,
            "tags",
            "company_name",
            "pay",
            *PAY_UNIT_COLUMNS,
            keep=[*SIGHTING_KEY, "source"],
        )
        derived_columns = {
            "company": coalesce(normalize_text("company_name"), lit("")),
            "date_key": _date_key(),
        }
        staged = fill_missing_pay_units(
            dictionary.with_technologies(staged)
        ).withColumns(derived_columns)
        with working_table(staged.drop("tags", "company_name")) as df:
            exploded = explode_technologies(df)
            key_inputs = [
                (POSTING_KEY_TABLE, df),
                (COMPANY_KEY_TABLE, df),
                (SOURCE_KEY_TABLE, df),
                (TECHNOLOGY_KEY_TABLE, exploded),
            ]
            run_concurrently(
                self.warehouse.spark,
                *(partial(self._add_members, *args) for args in key_inputs),
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: self.fact.refresh(
                    days, self._with_keys(df, COMPANY_KEY_TABLE, SOURCE_KEY_TABLE)
                ),
                lambda: self.bridge.refresh(
                    days, self._with_keys(exploded, TECHNOLOGY_KEY_TABLE)
                ),
                lambda: self._publish_sources(registry),
            )
        self._publish_dates()
        failed_checks = (
            self.warehouse.publish("star_checks", self.checks(days))
            .filter(col("failures") > 0)
            .collect()
        )
        if failed_checks:
            raise StarSchemaIntegrityError(
                ", ".join(
                    f"{row.check_name}: {row.failures} failures"
                    for row in failed_checks
                )
            )

    def checks(self, days: Days = None) -> DataFrame:
        """Return (check_name, failures) for duplicate dimension keys and the given days' orphaned foreign keys."""
        dimensions = self.dimensions()
        fact = self.fact.read(days)
        bridge = self.bridge.read(days)
        failures = {
            "bridge resolves to fact": bridge.join(fact, _FACT_KEY, "left_anti")
        }
        for key, dimension in dimensions.items():
            failures[f"{key} is unique"] = (
                dimension.groupBy(key).count().filter(col("count") > 1)
            )
            foreign_keys = (
                (fact if key in fact.columns else bridge).select(key).distinct()
            )
            failures[f"{key} resolves"] = foreign_keys.join(dimension, key, "left_anti")
        failure_counts = (
            df.agg(lit(name).alias("check_name"), count("*").alias("failures"))
            for name, df in failures.items()
        )
        return reduce(DataFrame.union, failure_counts)

    def joined(self, days: Days = None) -> DataFrame:
        """Join the fact table to its dimensions, returning one row per sighting with its sorted `technologies`."""
        dimensions = self.dimensions()

        def join_dimension(df: DataFrame, key: str) -> DataFrame:
            return broadcast_or_salted_join(df, dimensions[key], [key], _FACT_KEY)

        technologies = sort_array(collect_set("technology")).alias("technologies")
        technology_lists = (
            join_dimension(self.bridge.read(days), TECHNOLOGY_KEY_TABLE.key)
            .groupBy(*_FACT_KEY)
            .agg(technologies)
        )
        enriched_fact = (
            self.fact.read(days)
            .join(dimensions[POSTING_KEY_TABLE.key], POSTING_KEY_TABLE.key)
            .join(technology_lists, _FACT_KEY, "left")
        )
        return reduce(
            join_dimension,
            ["date_key", SOURCE_KEY_TABLE.key, COMPANY_KEY_TABLE.key],
            enriched_fact,
        ).select(
            *POSTING_KEY,
            col("day").alias("snapshot_date"),
            "week_start",
            "posting_key",
            "company_key",
            "source",
            "source_name",
            blank_to_null(col("company")).alias("company"),
            coalesce("technologies", array()).alias("technologies"),
            *PAY_UNIT_COLUMNS,
            "pay",
        )

    def _read(self, key_table: SurrogateKeyTable) -> DataFrame:
        return self.warehouse.table(key_table.table, key_table.schema)

    def _add_members(self, key_table: SurrogateKeyTable, df: DataFrame) -> None:
        """Append new members with keys above the current maximum. Gaps let tasks generate keys independently."""
        existing = self._read(key_table)
        next_key = (existing.agg(F.max(key_table.key)).first()[0] or 0) + 1
        new_members = (
            df.select(*key_table.columns)
            .distinct()
            .join(existing, key_table.columns, "left_anti")
        )
        surrogate_key = (monotonically_increasing_id() + next_key).alias(key_table.key)
        self.warehouse.append(
            key_table.table, new_members.select(surrogate_key, *key_table.columns)
        )

    def _with_keys(self, df: DataFrame, *key_tables: SurrogateKeyTable) -> DataFrame:
        """Look up surrogate keys. Joins to `key_tables` may be skewed, but a posting has at most one row per day."""
        for key_table in key_tables:
            df = broadcast_or_salted_join(
                df, self._read(key_table), key_table.columns, POSTING_KEY
            )
        return df.join(self._read(POSTING_KEY_TABLE), POSTING_KEY)

    def _publish_sources(self, registry: DataFrame) -> None:
        sources = self._read(SOURCE_KEY_TABLE).join(
            registry.withColumnRenamed("name", "source_name"), "source", "left"
        )
        self.warehouse.publish(
            _SOURCE_DIMENSION[0],
            sources.select(SOURCE_KEY_TABLE.key, "source", "source_name"),
        )

    def _publish_dates(self) -> None:
        day = col("snapshot_date")
        columns = (
            _date_key().alias("date_key"),
            day.alias("day"),
            week_start(day).alias("week_start"),
        )
        self.warehouse.publish(
            _DATE_DIMENSION[0], self.fact.read().select(*columns).distinct()
        )
