"""Encrypted table backups.

Rows are serialized into compressed Arrow blocks and each block is encrypted with AES-GCM. Compressing first keeps the
backup about as small as the table, and GCM authentication fails the restore on a wrong key or a modified block.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat_ws,
    lit,
    octet_length,
    sha2,
)
from pyspark.sql.types import StringType, StructType

from demandlens.functions.documents import to_json_object
from demandlens.sources.files import Location

_VALID_KEY_LENGTHS = (16, 24, 32)
_MANIFEST_FILE = "_manifest.json"


class BackupError(RuntimeError):
    """Raised when a backup is incomplete or its restored rows do not match the original."""


def _key_column(spark: SparkSession, key: bytes) -> Column:
    """Return the key as a scalar subquery, since a literal would leak into query plans and event logs."""
    if len(key) not in _VALID_KEY_LENGTHS:
        raise ValueError(
            f"An AES key has one of {_VALID_KEY_LENGTHS} bytes, not {len(key)}"
        )
    return spark.createDataFrame(pa.table({"key": [key]})).agg(F.max("key")).scalar()


def write_backup(df: DataFrame, path: str, key: bytes) -> None:
    """Write an encrypted backup of `df` to `path`, which must not exist yet. The key is never stored."""
    spark = df.sparkSession

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    encrypted_block = aes_encrypt("block", _key_column(spark, key)).alias("block")
    df.mapInArrow(serialize_batches, "block binary").select(
        encrypted_block
    ).write.parquet(str(path), compression="none")
    manifest = {
        "schema": df.schema.jsonValue(),
        "blocks": _read_blocks(spark, path).count(),
    }
    (Location(spark, path) / _MANIFEST_FILE).write_text(json.dumps(manifest))


def read_backup(spark: SparkSession, path: str, key: bytes) -> DataFrame:
    """Restore a DataFrame from a backup, without needing the original table."""
    manifest_json = (Location(spark, path) / _MANIFEST_FILE).read_text()
    if not manifest_json:
        raise BackupError(f"{path} holds no finished backup")
    manifest = json.loads(manifest_json)
    blocks_df = _read_blocks(spark, path)
    if blocks_df.count() != manifest["blocks"]:
        raise BackupError(
            f"{path} no longer has the {manifest['blocks']} blocks it was written with"
        )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                yield from pa.ipc.open_stream(block.as_buffer())

    decrypted_df = blocks_df.select(
        aes_decrypt("block", _key_column(spark, key)).alias("block")
    )
    return decrypted_df.mapInArrow(
        deserialize_batches, StructType.fromJson(manifest["schema"])
    )


def verify_restore(original_df: DataFrame, restored_df: DataFrame) -> None:
    """Raise unless both tables have the same rows, including duplicates. Only SHA-256 row digests are shuffled."""
    string_columns = [
        field.name
        for field in original_df.schema
        if isinstance(field.dataType, StringType)
    ]
    # Hash strings directly, without escaping. The JSON holds only their byte lengths (or nulls) and the other columns.
    row_json = to_json_object(
        *(
            octet_length(name).alias(name) if name in string_columns else name
            for name in original_df.columns
        )
    )
    digest = sha2(concat_ws("", row_json, *string_columns), 256).alias("digest")
    digests_df = original_df.select(digest, lit(1).alias("side")).union(
        restored_df.select(digest, lit(-1))
    )
    count_diffs_df = digests_df.groupBy("digest").agg(
        F.abs(F.sum("side")).alias("surplus")
    )
    mismatch_count = count_diffs_df.agg(F.sum("surplus")).first()[0]
    if mismatch_count:
        raise BackupError(
            f"{mismatch_count} rows are in only one of the original and the restored table"
        )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("block binary").parquet(str(path))
