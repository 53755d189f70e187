"""Prune candidates from LSH buckets that hold many unlinked documents, without losing any match.

A widely quoted passage fills some buckets with otherwise dissimilar documents, and comparing them pairwise in tiles
would take quadratic time. Counting shingles takes linear time and eliminates nearly all of them. A shingle is
exclusive if it occurs in only one connected component among these documents. A document with n shingles, s of them
shared with other components, has a Jaccard similarity of at most s / (n + m) to one with m exclusive shingles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size

from demandlens.llm.arrays import lengths_to_offsets, split_text_batches
from demandlens.llm.minhash import MinHash, build_shingle_sets
from demandlens.llm.tables import Store, join_skewed, map_texts

_BATCH_BYTES = 1 << 20
_SHINGLE_SET_SCHEMA = "doc_id long, component long, shingles array<long>"


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _count_shared_shingles(
    docs: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return (doc_id, n_shingles, shared) for documents that share at least one shingle with another component."""
    shingle_sets = store(
        map_texts(
            docs, partial(_shingle_batches, minhash.shingle_words), _SHINGLE_SET_SCHEMA
        )
    )
    sets_with_size = shingle_sets.withColumn("n_shingles", size("shingles"))
    doc_shingles = sets_with_size.select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = store(
        doc_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), is_shared)
        .filter("is_shared")
    )
    shared_doc_shingles = join_skewed(
        doc_shingles, shared_shingles, ["shingle"], "holders"
    )
    return shared_doc_shingles.groupBy("doc_id", "n_shingles").agg(
        count("*").alias("shared")
    )


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Keep the (bucket, doc_id, component, ...) rows whose document could meet the similarity threshold with a
    document from another component in the same bucket."""
    docs = (
        members.select("doc_id", "component")
        .distinct()
        .join(texts.select("doc_id", "text"), "doc_id")
    )
    members_with_counts = store(
        members.join(_count_shared_shingles(docs, minhash, store), "doc_id")
    )
    n_shingles = col("n_shingles")
    n_shared = col("shared")
    bucket_stats = store(
        members_with_counts.groupBy("bucket").agg(
            F.min(n_shingles - n_shared).alias("least_own"), count("*").alias("rows")
        )
    )
    is_candidate = 100 * n_shared >= minhash.percent * (n_shingles + col("least_own"))
    return (
        join_skewed(members_with_counts, bucket_stats, ["bucket"], "rows")
        .filter(is_candidate)
        .select(*members.columns)
    )
