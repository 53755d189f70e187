"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

Merging the shards' suffix arrays pairwise would take time quadratic in the corpus size. Instead, texts are split into
excerpts and partitioned by anchor, so that identical windows land in the same bucket:

1. Identical texts are deduplicated, since the first fully covers the others. Anchors are then counted across the
   corpus. Excerpts whose anchor occurs in only one document cannot be duplicates and are filtered out.
2. Each bucket is read in doc_id order, in shards of bounded size. A suffix array and a longest common prefix (LCP)
   array identify the duplicate windows within each shard.
3. Each shard is merged with the bucket's earlier shards by binary search to identify duplicates across shards.

Anchor hashes only determine how the data is routed; windows are always compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from demandlens.llm.arrays import (
    flatten_to_bytes,
    find_run_offsets,
    is_run_start,
    split_text_batches,
)
from demandlens.llm.excerpts import Excerpts, TextWindows
from demandlens.llm.shards import (
    SHARD_BYTES,
    ShardContent,
    count_corpus_bytes,
    compute_corpus_totals,
    make_shards,
    read_totals,
    deserialize_shard,
)
from demandlens.llm.suffix_array import MAX_BYTES, MergedWindows
from demandlens.llm.tables import (
    Store,
    get_shuffle_partitions,
    find_duplicate_groups,
    workspace,
)
from demandlens.llm.text import (
    doc_id,
    unwrap_rows,
    text_variant_id,
    text_or_empty,
    wrap_rows,
)
from demandlens.operators.joins import broadcast_if_small
from demandlens.scratch import materialize

SUFFIX_SHARD_BYTES = 1 << 17
CORPUS_BYTES_PER_BUCKET = 1 << 19
# Anchors above this document frequency are hot keys. Their windows are bucketed individually to avoid skew.
HOT_ANCHOR_DOCUMENTS = 8192

_EXCERPT_BATCH_SIZE = 1 << 18
_EXCERPTS_SCHEMA = (
    "bucket long, doc_id long, variant int, start int, length int, text binary"
)
_SPANS_SCHEMA = "doc_id long, variant int, start int, end int"


def _batch_to_shard(batch: pa.RecordBatch) -> ShardContent:
    sorted_batch = batch.sort_by("doc_id")
    return {name: sorted_batch[name] for name in sorted_batch.schema.names}


def _count_anchors(width: int, shard: ShardContent) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct anchors and their document frequencies within the shard."""
    excerpts = TextWindows(*flatten_to_bytes(shard["text"]), width).excerpts()
    keys, key_indices = np.unique(excerpts.key, return_inverse=True)
    key_doc_pairs = np.sort(key_indices << 32 | excerpts.text)
    return keys, np.bincount(
        key_doc_pairs[is_run_start(key_doc_pairs)] >> 32, minlength=len(keys)
    )


def _split_duplicate_excerpts(
    texts: TextWindows, excerpts: Excerpts, doc_ids: np.ndarray
) -> tuple[Excerpts, Excerpts]:
    """Split excerpts into candidates to check and exact duplicates of an earlier document's excerpts.

    `excerpts` must be sorted by doc_id.
    """
    content_ids = texts.content(excerpts).dictionary_encode().indices.to_numpy()
    excerpt_doc_ids = doc_ids[excerpts.text]
    is_duplicate = (
        excerpt_doc_ids
        > excerpt_doc_ids[is_run_start(np.maximum.accumulate(content_ids))][content_ids]
    )
    return excerpts.take(~is_duplicate), excerpts.take(is_duplicate)


def _bucket_excerpts(
    shard: ShardContent,
    anchor_counts: np.ndarray,
    width: int,
    buckets: int,
    hot_threshold: int,
) -> pa.Table:
    """Assign the shard's potentially duplicated excerpts to buckets.

    Excerpts are deduplicated locally first, so a passage shared by many documents is shuffled once per shard. The
    other copies are known duplicates, which are emitted without text and distributed evenly across buckets.
    """
    texts = TextWindows(*flatten_to_bytes(shard["text"]), width)
    doc_ids = shard["doc_id"].to_numpy()

    def to_batch(excerpts: Excerpts, is_duplicate: bool) -> pa.RecordBatch:
        excerpts = excerpts.joined() if is_duplicate else excerpts
        excerpt_doc_ids = doc_ids[excerpts.text]
        empty_texts = pa.repeat(pa.scalar(b""), len(excerpt_doc_ids))
        return pa.record_batch(
            {
                "bucket": (
                    (excerpt_doc_ids if is_duplicate else excerpts.key) % buckets
                ).astype(np.int64),
                "doc_id": excerpt_doc_ids,
                "variant": shard["variant"].to_numpy()[excerpts.text],
                "start": (excerpts.start - texts.bounds[excerpts.text]).astype(
                    np.int32
                ),
                "length": (excerpts.windows + width - 1).astype(np.int32),
                "text": empty_texts if is_duplicate else texts.content(excerpts),
            }
        )

    all_excerpts = texts.excerpts()
    doc_freqs = anchor_counts[np.unique(all_excerpts.key, return_inverse=True)[1]]
    batches = [to_batch(all_excerpts.take(slice(0)), False)]
    for is_hot, batch_size in (
        (False, _EXCERPT_BATCH_SIZE),
        (True, _EXCERPT_BATCH_SIZE // 8),
    ):
        indices = np.flatnonzero(
            (doc_freqs > 1) & ((doc_freqs > hot_threshold) == is_hot)
        )
        for i in range(0, len(indices), batch_size):
            distinct, duplicates = _split_duplicate_excerpts(
                texts, all_excerpts.take(indices[i : i + batch_size]), doc_ids
            )
            if is_hot:
                batches.append(to_batch(duplicates, True))
                distinct, duplicates = _split_duplicate_excerpts(
                    texts, texts.single_windows(distinct), doc_ids
                )
            batches += [to_batch(distinct, False), to_batch(duplicates, True)]
    return pa.Table.from_batches(batches)


def _build_document_spans(
    excerpts: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    """Build one span per row of `excerpts`, converting excerpt-relative offsets to document-relative offsets."""
    offset = excerpts["start"].to_numpy()
    span_columns = {
        "start": (offset + starts).astype(np.int32),
        "end": (offset + ends).astype(np.int32),
    }
    return pa.record_batch(
        {"doc_id": excerpts["doc_id"], "variant": excerpts["variant"], **span_columns}
    )


def _find_shard_duplicates(
    shard: pa.RecordBatch, seen_windows: MergedWindows
) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(shard["text"])
    positions = seen_windows.add_shard(data, offsets, shard["doc_id"].to_numpy())
    rows = np.searchsorted(offsets, positions, side="right") - 1
    run_offsets = find_run_offsets(positions - np.arange(len(positions)) + rows)
    rows = rows[run_offsets[:-1]]
    starts = positions[run_offsets[:-1]]
    ends = positions[run_offsets[1:] - 1] + seen_windows.width
    return _build_document_spans(
        shard.drop_columns("text").take(rows),
        starts - offsets[rows],
        ends - offsets[rows],
    )


def _find_bucket_duplicates(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from excerpts sorted by bucket and doc_id."""
    current_bucket, seen_windows = None, None
    for batch in batches:
        has_text = np.diff(flatten_to_bytes(batch["text"])[1]) > 0
        duplicates = batch.filter(~has_text)
        batch = batch.filter(has_text)
        yield _build_document_spans(duplicates, 0, duplicates["length"].to_numpy())
        bucket_ids = batch["bucket"].to_numpy()
        for start, end in pairwise(find_run_offsets(bucket_ids)):
            if bucket_ids[start] != current_bucket:
                current_bucket = bucket_ids[start]
                seen_windows = MergedWindows(width)
            for shard in split_text_batches(
                [batch.slice(start, end - start)], shard_bytes
            ):
                yield _find_shard_duplicates(shard, seen_windows)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return (doc_id, variant, spans)."""
    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        coalesce(col("start") > col("covered_to"), lit(True)),
        struct("start", "covered_to"),
    )
    doc_spans = (
        spans.withColumn("covered_to", prev_max_end)
        .groupBy("doc_id", "variant")
        .agg(
            sort_array(collect_list(span_start)).alias("openings"),
            F.max("end").alias("last_end"),
        )
    )

    def build_span(boundary: Column, index: Column) -> Column:
        end = coalesce(get("openings", index + 1)["covered_to"], col("last_end"))
        return struct(boundary["start"].alias("start"), end.alias("end"))

    return doc_spans.select(
        "doc_id", "variant", transform("openings", build_span).alias("spans")
    )


def _find_exact_duplicates(texts: DataFrame, store: Store) -> DataFrame:
    """Return (doc_id, variant, spans) for exact duplicates of a document with a smaller doc_id."""
    digests = texts.withColumns(
        {"end": length("text"), "digest": unhex(sha2("text", 256))}
    ).drop("text")
    duplicates = find_duplicate_groups(store(digests), "digest", store).filter(
        col("doc_id") > col("first")
    )
    full_text_spans = array(struct(lit(0).alias("start"), "end"))
    return duplicates.select(
        "doc_id", "variant", full_text_spans.alias("spans")
    ).distinct()


def _find_duplicate_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        doc_id(),
        text_variant_id().alias("variant"),
        text_or_empty().cast("binary").alias("text"),
    )
    texts = texts.filter(col("doc_id").isNotNull() & (length("text") >= width))
    with workspace(spark) as store:
        exact_duplicates = store(_find_exact_duplicates(texts, store))
        deduplicated = texts.join(
            broadcast_if_small(exact_duplicates.drop("spans")),
            ["doc_id", "variant"],
            "left_anti",
        )
        shards = store(make_shards(deduplicated, _batch_to_shard, shard_bytes))
        anchors = store(
            compute_corpus_totals(
                shards, partial(_count_anchors, width), max(width // 4, 1)
            )
        )
        n_buckets = max(
            8 * get_shuffle_partitions(spark),
            count_corpus_bytes(shards) // CORPUS_BYTES_PER_BUCKET,
        )
        hot_threshold = HOT_ANCHOR_DOCUMENTS

        def bucketize(shard: pa.Table, totals: pa.Table) -> pa.Table:
            return _bucket_excerpts(
                deserialize_shard(shard["content"][0]),
                read_totals(totals),
                width,
                n_buckets,
                hot_threshold,
            )

        excerpts = (
            shards.groupBy("shard")
            .cogroup(anchors.groupBy("shard"))
            .applyInArrow(bucketize, _EXCERPTS_SCHEMA)
        )
        partitioned = excerpts.repartition("bucket").sortWithinPartitions(
            "bucket", "doc_id"
        )
        spans = partitioned.mapInArrow(
            partial(_find_bucket_duplicates, width, SUFFIX_SHARD_BYTES), _SPANS_SCHEMA
        )
        return materialize(store(_merge_spans(spans)).union(exact_duplicates))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return `content` with the byte ranges in `spans` removed."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least `min_bytes` UTF-8 bytes that also occur in a document with a smaller doc_id.

    Substrings are matched against the original input and never cross document boundaries. All input rows and columns
    are preserved, and two columns are added: `spans`, the maximal removed ranges as (start, end) byte offsets, and
    `kept`, the remaining bytes. `kept` is binary because a span may end inside a multi-byte character.

    Nothing is removed from texts that are null or shorter than `min_bytes`. Rows with the same doc_id are not
    deduplicated against each other. Rows with a null doc_id cannot be ordered, so they are left intact and do not
    affect other rows.
    """
    if not 1 <= min_bytes <= MAX_BYTES // 4:
        raise ValueError(f"min_bytes must be between 1 and {MAX_BYTES // 4}")
    duplicate_spans = broadcast_if_small(
        _find_duplicate_spans(docs, min_bytes, shard_bytes)
    )
    df = wrap_rows(docs, doc_id=doc_id(), variant=text_variant_id()).join(
        duplicate_spans, ["doc_id", "variant"], "left"
    )
    df = df.withColumn("content", coalesce(col("row.text"), lit("")).cast("binary"))
    content, spans = col("content"), col("spans")
    return unwrap_rows(
        df,
        spans=coalesce(spans, array().cast("array<struct<start: int, end: int>>")),
        kept=when(spans.isNull(), content).otherwise(_remove_spans(content, spans)),
    )
