"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents that share a bucket in any band are candidates. Their signatures are compared in batches, pairs are pruned
once the posterior rules out a match, and the rest are verified on their full shingle sets. To avoid expanding any
bucket into all of its pairs:

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. Each bucket's members are compared with its shortest document, which connects most of each near-duplicate group.
3. Buckets that still span multiple components are resolved in bounded-size tiles, skipping pairs within their largest
   component. Crowded buckets are first filtered to remove documents that provably have no remaining match.

Every candidate pair is therefore compared, connected or ruled out, regardless of bucket size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from demandlens.llm.arrays import split_bytes, split_text_batches
from demandlens.llm.crowded_buckets import filter_candidate_members
from demandlens.llm.minhash import MinHash, build_shingle_sets
from demandlens.llm.tables import (
    Store,
    join_skewed,
    map_texts,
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
from demandlens.llm.tiles import BOTH, LEFT, RIGHT, find_tile_edges
from demandlens.operators.components import connected_components
from demandlens.operators.joins import broadcast_if_small, with_group_aggregates
from demandlens.scratch import materialize

# Approximate number of shingles per tile side. Each document counts as at least _MIN_LOAD shingles.
BLOCK_SHINGLES = 1 << 19
_MIN_LOAD = 1 << 10
_CANDIDATES_PER_TILE = 128
# A bucket is crowded if the documents outside its largest component fill more than this many blocks.
CROWDED_BLOCKS = 1

_BATCH_BYTES = 1 << 20
_SKETCH_SCHEMA = "doc_id long, variant int, n_shingles long, digest binary, signature binary, buckets array<long>"


def _sketch_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], minhash.shingle_words)
        signatures, buckets = minhash.sketch(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": split_bytes(
                    signatures.ravel(), row_offsets * minhash.hashes
                ),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * minhash.bands, buckets.ravel()
                ),
            }
        )


def _build_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Build one sketch per doc_id, flagged as `repeated` if multiple rows share the ID."""
    id_window = Window.partitionBy("doc_id").orderBy("variant")
    ranked = map_texts(
        texts, partial(_sketch_batches, minhash), _SKETCH_SCHEMA
    ).withColumns(
        {
            "rank": row_number().over(id_window),
            "repeated": lead("variant").over(id_window).isNotNull(),
        }
    )
    return ranked.filter(col("rank") == 1).drop("rank")


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with each bucket's `first` document on the left and its distinct candidates on the right."""
    pairs = (
        members.filter(col("doc_id") != col("first"))
        .select("first", "doc_id")
        .distinct()
    )
    pairs = with_group_aggregates(
        pairs, ["first"], ["doc_id"], blocks=ceil(count("*") / _CANDIDATES_PER_TILE)
    )
    endpoints = array(
        struct(col("first").alias("doc_id"), lit(LEFT).alias("side")),
        struct("doc_id", lit(RIGHT).alias("side")),
    )
    tiles = pairs.select(
        xxhash64("first", "blocks", _block_id("blocks")).alias("tile"),
        endpoints.alias("ends"),
    )
    tiles = tiles.select("tile", inline("ends")).distinct()
    return tiles.withColumns(
        {"component": col("doc_id"), "bucket": lit(0).cast("long")}
    )


def _build_grid_tiles(members: DataFrame, unresolved_buckets: DataFrame) -> DataFrame:
    """Build tiles pairing each block of members outside a bucket's `main` component with every block in the bucket."""
    minor_blocks = col("stray_blocks")
    block = col("block")
    other_block = col("other")
    is_minor = col("component") != col("main")
    n_paired_blocks = minor_blocks + when(is_minor, col("main_blocks")).otherwise(0)
    replicated_members = join_skewed(
        members, unresolved_buckets, ["bucket"], "open_load"
    ).select(
        "bucket",
        "doc_id",
        "component",
        when(is_minor, _block_id("stray_blocks"))
        .otherwise(minor_blocks + _block_id("main_blocks"))
        .alias("block"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("other"),
    )
    return replicated_members.withColumns(
        {
            "tile": xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ),
            "side": when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH),
        }
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their largest component by load and block counts."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        max_by("component", "load").alias("main"),
        _block_count(F.max("load")).alias("main_blocks"),
        _block_count(F.sum("load") - F.max("load")).alias("stray_blocks"),
        F.sum("load").alias("open_load"),
    )
    return buckets.filter(col("stray_blocks") > 0)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return doc_id edges that connect all near duplicates in `sketches`. The shingle sets must be distinct."""
    load = greatest("n_shingles", lit(_MIN_LOAD)).alias("load")
    length_sort_key = (shiftleft("n_shingles", 32) + F.hash("doc_id")).alias(
        "by_length"
    )
    doc_buckets = sketches.select(
        "doc_id", load, length_sort_key, explode("buckets").alias("bucket")
    )
    members = store(
        find_duplicate_groups(doc_buckets, "bucket", store, order="by_length")
    )
    signatures = store(sketches.join(members.select("doc_id").distinct(), "doc_id"))
    candidates = store(
        texts.join(broadcast_if_small(signatures), ["doc_id", "variant"]).transform(
            _deduplicate_by_id
        )
    )

    star_components = connected_components(
        find_tile_edges(_build_star_tiles(members), candidates, minhash)
    )
    remaining = members.filter((col("doc_id") != col("first")) & (col("size") > 2))
    remaining = _with_component(
        remaining.select("bucket", "doc_id", "load"), star_components
    )
    unresolved_buckets = store(_find_unresolved_buckets(remaining))
    is_crowded = col("stray_blocks") > CROWDED_BLOCKS
    if not unresolved_buckets.filter(is_crowded).isEmpty():
        joined = join_skewed(remaining, unresolved_buckets, ["bucket"], "open_load")
        crowded, uncrowded = (
            joined.filter(cond).select(*remaining.columns)
            for cond in (is_crowded, ~is_crowded)
        )
        remaining = store(
            uncrowded.union(
                filter_candidate_members(crowded, candidates, minhash, store)
            )
        )
        unresolved_buckets = store(_find_unresolved_buckets(remaining))
    if unresolved_buckets.isEmpty():
        return star_components
    return star_components.union(
        find_tile_edges(
            _build_grid_tiles(remaining, unresolved_buckets), candidates, minhash
        )
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep one row per doc_id, shuffling only the rows flagged as `repeated`."""
    duplicates = rows.filter("repeated").withColumn("order", to_json(struct("*")))
    ranked = duplicates.withColumn(
        "order", row_number().over(Window.partitionBy("doc_id").orderBy("order"))
    )
    return rows.filter(~col("repeated")).unionByName(
        ranked.filter(col("order") == 1).drop("order")
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (doc_id, variant, repeated, n_shingles, component) for each doc_id."""
    texts = docs.select(
        doc_id(), text_variant_id().alias("variant"), text_or_empty().alias("text")
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(
            _build_sketches(texts.filter(col("doc_id").isNotNull()), minhash)
        )
        non_empty = sketches.filter(col("n_shingles") > 0)
        digest_groups = find_duplicate_groups(
            non_empty.select("doc_id", "digest"), "digest", store
        )
        exact_duplicates = store(
            digest_groups.filter(col("doc_id") != col("first")).select(
                "doc_id", "first"
            )
        )
        edges = _find_duplicate_edges(
            texts,
            non_empty.join(broadcast_if_small(exact_duplicates), "doc_id", "left_anti"),
            minhash,
            store,
        )
        documents = sketches.select("doc_id", "variant", "repeated", "n_shingles")
        return materialize(
            _with_component(
                documents, connected_components(edges.union(exact_duplicates))
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), with one row per doc_id.

    `component_id` is the smallest doc_id in the connected component, and that document is flagged as `kept`. Texts
    with no words, including nulls, never match. Rows with the same doc_id count as one document; if their texts
    differ, a text hash breaks the tie. Rows with a null doc_id are excluded.
    """
    components = _assign_components(docs, minhash).withColumnRenamed(
        "component", "component_id"
    )
    is_representative = col("doc_id") == col("component_id")
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one unchanged row per document kept by `find_near_duplicate_groups`, plus all rows with a null doc_id."""
    is_representative = col("doc_id") == col("component")
    duplicates = _assign_components(docs, minhash).filter(
        ~is_representative | col("repeated")
    )
    rows = wrap_rows(docs, doc_id=doc_id(), variant=text_variant_id())
    passthrough_rows = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = rows.join(
        broadcast_if_small(duplicates.filter(is_representative)), ["doc_id", "variant"]
    )
    return unwrap_rows(passthrough_rows).unionByName(
        unwrap_rows(_deduplicate_by_id(duplicate_id_rows))
    )
