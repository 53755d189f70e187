"""Intermediate tables and join helpers for multi-step jobs over a whole corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, min_by
from pyspark.sql.types import StructType

from demandlens.scratch import (
    materialize,
    scratch_path,
    working_tables,
    materialize_to_parquet,
)

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS = 250_000
HEAVY_KEYS = 10_000
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes tables in the shared scratch directory for the duration of the context.

    Eager shuffle cleanup is enabled within the context, since a step's shuffle files are no longer needed once its
    table is written. Peak disk usage then depends on the largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with working_tables(spark) as store:
            yield store
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a new table in the shared scratch directory and read it back.

    The table is not deleted, because the returned DataFrame reads it lazily.
    """
    return materialize_to_parquet(rows, scratch_path(rows.sparkSession, purpose))


def map_texts(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `rows.mapInArrow` with 4 MB batches, unless the session already configures a batch size.

    By default, document batches reach tens of megabytes, and an executor holds several copies off-heap.
    Python workers are reused across tasks, so each task also releases its unused memory to the OS.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES, "4m")

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(map_and_release_memory, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: list[str], weight: str
) -> DataFrame:
    """Inner join `rows` with `table` without shuffling all rows of a hot key to one task.

    `table` must be materialized, with fixed-width columns and one row per join key. Its `weight` column holds the
    key's frequency. It is broadcast in full if it has at most `BROADCAST_ROWS` rows. Otherwise, the top `HEAVY_KEYS`
    rows by weight are broadcast, and the remaining keys, each with less than 1 / `HEAVY_KEYS` of the total weight,
    use a shuffle join.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), keys)
    hot_keys = broadcast(
        materialize(table.orderBy(desc(weight), *keys).limit(HEAVY_KEYS))
    )
    return rows.join(hot_keys, keys).unionByName(
        rows.join(hot_keys, keys, "left_anti").join(table, keys)
    )


def find_duplicate_groups(
    rows: DataFrame, key: str, store: Store, order: str = "doc_id"
) -> DataFrame:
    """Return rows with a duplicate `key`, adding each group's `size` and its `first` doc_id by `order`."""
    groups = rows.groupBy(key).agg(
        min_by("doc_id", order).alias("first"), count("*").alias("size")
    )
    return join_skewed(rows, store(groups.filter(col("size") > 1)), [key], "size")
