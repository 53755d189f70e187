"""Date-partitioned tables that support reading and overwriting individual partitions."""

import json
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandlens.session import run_concurrently
from demandlens.sources.files import Location

Days = Collection[date] | None

_SUMMARY_WRITERS = 64
_BUILT_MARKER = "_built"
_EMPTIED_MARKER = "_emptied"


def distinct_days(df: DataFrame, day_column: str = "snapshot_date") -> list[date]:
    """Return the sorted distinct dates in `df`. Safe to collect: the size is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(day_column).dropna().distinct().collect())


def list_partition_days(base_dir: Location, day_column: str) -> list[date]:
    """Return the sorted partition dates under `base_dir`."""
    prefix = f"{day_column}="
    return sorted(
        date.fromisoformat(name.removeprefix(prefix))
        for name in base_dir.names()
        if name.startswith(prefix)
    )


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Rebalance by day to avoid small files while splitting skewed days across tasks.

    Splitting relies on adaptive query execution (AQE). If AQE is disabled, `df` is returned unchanged to avoid sending
    each day to a single task.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", day_column) if aqe_enabled else df


class DayTable:
    """A Parquet table with an explicit schema and one partition per day. Concurrent writers are not supported.

    Spark overwrites a partition by deleting it and moving the new files in, so a crash in between would lose data.
    Existing partitions are therefore replaced from a complete staged copy, and `recover` resumes an interrupted commit.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        day_column: str = "snapshot_date",
        small_days: bool = False,
    ) -> None:
        """Set `small_days` for summary tables whose partition size scales with the dictionary, not the postings."""
        self.spark = location.spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.day_column = day_column
        self._small_days = small_days
        self._stages = location / "_staged"
        self._pending = location / "_pending"

    def days(self) -> list[date]:
        """Return the dates of all partitions, including empty ones."""
        return self._days_in(self.location)

    def read(self, days: Days = None) -> DataFrame:
        """Read the whole table or only the partitions for `days`. A table that does not exist yet reads as empty."""
        return self._read(self.location, days)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Intended for tables that are empty or can be rebuilt from upstream tables."""
        writer = self._writer(self.by_day(df)).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.location.path, mode="overwrite")
        (self.location / _BUILT_MARKER).write_text("")

    def is_built(self) -> bool:
        """Return whether the table was fully written by a successful `overwrite`."""
        return (self.location / _BUILT_MARKER).exists()

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Readers must tolerate duplicates left by an interrupted write."""
        self._writer(self.by_day(df)).parquet(self.location.path, mode="append")

    def rewrite(
        self, days: Iterable[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for `days` by applying `transform`, whose output must stay within those days.

        Other partitions are neither read nor written. Existing rows are already grouped by day and are not shuffled;
        `transform` should pass any rows it adds through `by_day`.
        """
        self.recover()
        days = set(days)
        if not days:
            return
        writer = self._writer(transform(self.read(days)))
        days_to_replace = sorted(days.intersection(self.days()))
        if not days_to_replace:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.location.path, mode="overwrite"
            )
            return
        with self._stages.temporary_folder("days", keep_on_error=True) as staging_dir:
            writer.parquet(staging_dir.path)
            self._pending.write_text(
                json.dumps(
                    {
                        "stage": staging_dir.name,
                        "days": [str(day) for day in days_to_replace],
                    }
                )
            )
            self.recover()

    def refresh(self, days: Days, df: DataFrame) -> None:
        """Overwrite the partitions for `days` with `df`, or the whole table if `days` is None."""
        if days is None:
            self.overwrite(df)
        else:
            self.rewrite(days, lambda _: self.by_day(df, days))

    def replace_rows(
        self, df: DataFrame, keys: list[str], days: Collection[date]
    ) -> None:
        """Upsert `df` into the partitions for `days`, matching on `keys`."""
        self.rewrite(
            days,
            lambda existing_df: existing_df.join(df, keys, "left_anti").unionByName(
                self.by_day(df, days)
            ),
        )

    def clear_day(self, day: date) -> None:
        """Truncate the partition for `day`, if it exists."""
        self.recover()
        if day in self.days():
            self._empty_partition(day)

    def recover(self) -> None:
        """Commit the staged partitions of a pending rewrite, if there is one."""
        if pending_json := self._pending.read_text():
            self._overwrite_partitions(json.loads(pending_json))
            self._pending.write_text("")

    def by_day(self, df: DataFrame, days: Days = None) -> DataFrame:
        """Repartition new rows to avoid writing one small file per task and day. A single day needs no shuffle."""
        df = df.select(*self.schema.names)
        if self._small_days:
            return df.repartition(
                min(self.spark.sparkContext.defaultParallelism, _SUMMARY_WRITERS),
                self.day_column,
            )
        return (
            df
            if days is not None and len(days) == 1
            else rebalance_by_day(df, self.day_column)
        )

    def _days_in(self, base_dir: Location) -> list[date]:
        return list_partition_days(base_dir, self.day_column)

    def _partition(self, base_dir: Location, day: date) -> str:
        return f"{base_dir.path}/{self.day_column}={day.isoformat()}"

    @cached_property
    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
            .limit(0)
        )

    def _read(self, base_dir: Location, days: Days = None) -> DataFrame:
        if days is None:
            paths = [base_dir.path] if base_dir.exists() else []
        else:
            paths = [
                self._partition(base_dir, day)
                for day in sorted(set(days).intersection(self._days_in(base_dir)))
            ]
        if not paths:
            return self._no_rows.select("*")
        reader = self.spark.read.schema(self.schema).option("basePath", base_dir.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).write.partitionBy(self.day_column)

    def _overwrite_partitions(self, pending_commit: dict) -> None:
        """Truncate the affected partitions, then move the staged files in unchanged. Both steps are safe to retry."""
        staging_dir = self._stages / pending_commit["stage"]
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"The staged days of an unfinished write are gone: {staging_dir.path}"
            )
        if not (staging_dir / _EMPTIED_MARKER).exists():
            days_to_replace = map(date.fromisoformat, pending_commit["days"])
            run_concurrently(
                self.spark,
                *(partial(self._empty_partition, day) for day in days_to_replace),
            )
            (staging_dir / _EMPTIED_MARKER).write_text("")
        for day in self._days_in(staging_dir):
            partition = Location(self.spark, self._partition(self.location, day))
            partition.make_folder()
            for file in Location(
                self.spark, self._partition(staging_dir, day)
            ).children():
                file.move_into(partition)

    def _empty_partition(self, day: date) -> None:
        self._no_rows.drop(self.day_column).write.parquet(
            self._partition(self.location, day), mode="overwrite"
        )
