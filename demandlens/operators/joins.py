"""Join helpers that handle unexpectedly large inputs and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 1024


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one 8-byte word plus any variable-length content."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType | VariantType):
        content_bytes = octet_length(to_json(value))
    else:
        content_bytes = lit(0)
    return coalesce(content_bytes, lit(0)).cast("long") + 8


def fits_broadcast(table: DataFrame, limit: int | None = None) -> bool:
    """Scan `table` and return whether its estimated size is within `limit` bytes (default `BROADCAST_BYTES`)."""
    size_bytes = (
        table.agg(F.sum(_estimate_size_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )
    return size_bytes <= (BROADCAST_BYTES if limit is None else limit)


def broadcast_if_small(table: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a broadcast hint to `table` if it is within the size limit; otherwise leave it to be shuffled."""
    return broadcast(table) if fits_broadcast(table, limit) else table


def salt(*columns: Column | str) -> Column:
    """Return a salt in [0, `NUM_SALT_BUCKETS`) for splitting skewed keys. It is deterministic across task retries."""
    return pmod(F.hash(*columns), lit(NUM_SALT_BUCKETS))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, using a salt to distribute skewed keys across tasks.

    `salt_cols` should vary within a join key. Each row of `table` is replicated once per salt value its key uses.
    """
    salted = df.withColumn("salt", salt(*salt_cols))
    replicated = table.join(salted.select(*keys, "salt").distinct(), keys)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, otherwise `salted_join`. Both tolerate skewed keys."""
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    return salted_join(df, table, keys, salt_cols, how)


def with_group_aggregates(
    df: DataFrame, keys: list[str], salt_cols: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without moving a whole group into one task.

    Groups are pre-aggregated and joined back on a salted key, replicating the result once per salt value the group
    uses. `salt_cols` should vary within a group. Rows with a null key are dropped.
    """
    salted = df.withColumn("salt", salt(*salt_cols))
    aggregated = salted.groupBy(*keys).agg(
        collect_set("salt").alias("salt"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted.join(
        aggregated.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
