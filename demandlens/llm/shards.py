"""Split a corpus into shards of a few megabytes and compute corpus-wide counts for each shard's keys.

A shard is one row (`shard`, `content`) of a materialized table, so every pass sees the same shards even if a task is
retried. Counts are pre-aggregated: each shard shuffles its distinct keys once and receives their corpus-wide totals.
A hot key therefore costs one entry per shard, and each task holds only its own keys in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.arrays import (
    flatten_to_bytes,
    split_bytes,
    find_run_offsets,
    split_text_batches,
)
from demandlens.llm.tables import map_texts, get_shuffle_partitions

SHARD_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20

ShardContent = dict[str, pa.Array]


def _serialize_shard(content: ShardContent) -> bytes:
    row = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in content.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write(row)
    return sink.getvalue().to_pybytes()


def deserialize_shard(content: pa.Scalar) -> ShardContent:
    """Deserialize a shard's `content` into named Arrow arrays."""
    row = pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: row[name].values for name in row.schema.names}


def make_shards(
    docs: DataFrame, encode: Callable[[pa.RecordBatch], ShardContent], shard_bytes: int
) -> DataFrame:
    """Group whole documents into shards with about `shard_bytes` of `text` each.

    Returns (shard, n_bytes, content), where `content` is the serialized output of `encode`.
    """

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, batch in enumerate(
            split_text_batches(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            n_bytes = len(flatten_to_bytes(batch["text"])[0])
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "n_bytes": [n_bytes],
                    "content": [_serialize_shard(encode(batch))],
                }
            )

    return map_texts(docs, to_shards, "shard long, n_bytes long, content binary")


def count_corpus_bytes(shards: DataFrame) -> int:
    return shards.agg(F.sum("n_bytes")).first()[0] or 0


def _sum_bucket_counts(blocks: pa.Table) -> pa.Table:
    """Sum a bucket's counts by key and return the totals for each shard, using the smallest integer type that fits."""
    keys, offsets = flatten_to_bytes(blocks["keys"].combine_chunks())
    counts, _ = flatten_to_bytes(blocks["counts"].combine_chunks())
    _, key_indices = np.unique(keys.view(np.uint64), return_inverse=True)
    totals = np.bincount(key_indices, counts.view(np.uint32))
    totals = totals.astype(np.min_scalar_type(int(totals.max())))
    return pa.table(
        {
            "shard": blocks["shard"],
            "bucket": blocks["bucket"],
            "bucket_keys": np.full(len(blocks), np.count_nonzero(totals)),
            "bucket_total": np.full(len(blocks), totals.sum(dtype=np.int64)),
            "width": np.full(len(blocks), totals.itemsize),
            "totals": split_bytes(totals[key_indices], offsets // 8),
        }
    )


def compute_corpus_totals(
    shards: DataFrame,
    count_keys: Callable[[ShardContent], tuple[np.ndarray, np.ndarray]],
    bytes_per_key: int,
) -> DataFrame:
    """Sum counts by key across all shards. Use `read_totals` to decode one shard's result rows into an array.

    `count_keys` returns a shard's distinct keys, which must be 64-bit hashes in ascending order, and their counts.
    Keys are range-partitioned into buckets for aggregation. `bytes_per_key` estimates the bytes of text per key and
    only affects the number of buckets.
    """
    n_buckets = max(
        get_shuffle_partitions(shards.sparkSession),
        count_corpus_bytes(shards) // (bytes_per_key * KEYS_PER_BUCKET),
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                keys, counts = count_keys(deserialize_shard(content))
                bucket_ids = (keys >> np.uint64(32)).astype(np.int64) * n_buckets >> 32
                offsets = find_run_offsets(bucket_ids)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(offsets) - 1, shard),
                        "bucket": bucket_ids[offsets[:-1]],
                        "keys": split_bytes(keys, offsets),
                        "counts": split_bytes(counts.astype(np.uint32), offsets),
                    }
                )

    partial_counts = map_texts(
        shards,
        emit_partial_counts,
        "shard long, bucket long, keys binary, counts binary",
    )
    totals_schema = "shard long, bucket long, bucket_keys long, bucket_total long, width long, totals binary"
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, totals_schema
    )


def read_totals(shard_totals: pa.Table) -> np.ndarray:
    """Decode the corpus-wide totals for one shard's keys, preserving the shard's key order."""
    shard_totals = shard_totals.sort_by("bucket")
    blocks = zip(shard_totals["totals"].to_pylist(), shard_totals["width"].to_pylist())
    totals = [
        np.frombuffer(block, f"u{width}").astype(np.int64) for block, width in blocks
    ]
    return np.concatenate(totals) if totals else np.zeros(0, np.int64)


def summary(totals: DataFrame) -> tuple[int, int]:
    """Return the number of distinct keys with a positive total, and the sum of those totals."""
    bucket_stats = totals.select("bucket", "bucket_keys", "bucket_total").distinct()
    n_keys, total = bucket_stats.agg(
        F.sum("bucket_keys"), F.sum("bucket_total")
    ).first()
    return n_keys or 0, total or 0
