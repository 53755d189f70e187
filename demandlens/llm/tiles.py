"""Find near-duplicate edges within tiles: groups of candidate documents small enough for one task.

A tile has a left and a right side, and a document may be on both. Each left document is compared with each right
document in a different connected component. Signatures are compared first, and text is fetched only for documents in
a pair that passes pruning. Pairs that are already connected within the tile are skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandlens.llm.arrays import find_run_offsets, split_text_batches
from demandlens.llm.minhash import MinHash, build_shingle_sets, prune_candidate_pairs
from demandlens.llm.tables import map_texts

LEFT, BOTH, RIGHT = 0, 1, 2

_PAIR_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 4096
_BATCH_BYTES = 1 << 20
_PRUNED_CANDIDATES_SCHEMA = (
    "tile long, doc_id long, place long, wanted boolean, partners binary"
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )


def _find_candidate_pairs(rows: list[tuple], least_matches: list[int]) -> np.ndarray:
    """Return the tile's (later, earlier) row index pairs that pass the Bayesian test, sorted by the later index.

    In tiles that belong to a bucket, a pair sharing several LSH buckets is evaluated only in the first shared bucket.
    """
    _, _, sides, components, tile_buckets, signatures, band_buckets = zip(*rows)
    sides = np.array(sides)
    components = np.array(components)
    band_buckets = np.stack(band_buckets)
    signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(rows), -1)
    earlier_bands = band_buckets[:, : np.argmax(band_buckets[0] == tile_buckets[0])]

    later = np.flatnonzero(sides != LEFT)
    earlier = np.flatnonzero(sides != RIGHT)
    pairs = np.argwhere(
        (later[:, None] > earlier) & (components[later, None] != components[earlier])
    )
    pairs = np.column_stack([later[pairs[:, 0]], earlier[pairs[:, 1]]])
    candidate_pairs = []
    for pair_batch in np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1):
        shares_earlier_band = (
            earlier_bands[pair_batch[:, 0]] == earlier_bands[pair_batch[:, 1]]
        ).any(axis=1)
        candidate_pairs.append(
            prune_candidate_pairs(
                signatures, pair_batch[~shares_earlier_band], least_matches
            )
        )
    return np.concatenate(candidate_pairs)


def _prune_candidates(
    least_matches: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each document in a pair that passes pruning.

    `place` is the document's index in the tile, `partners` holds the indices of its earlier candidates, and `wanted`
    indicates whether a later document references it as a candidate.
    """
    output_rows = []
    for tile, tile_rows in groupby(_iter_rows(batches), itemgetter(0)):
        rows = list(tile_rows)
        later, earlier = _find_candidate_pairs(rows, least_matches).astype(np.int32).T
        candidates = {
            int(later[start]): earlier[start:end].tobytes()
            for start, end in pairwise(find_run_offsets(later))
        }
        referenced = set(earlier.tolist())
        for index in referenced.union(candidates):
            fields = {
                "place": index,
                "wanted": index in referenced,
                "partners": candidates.get(index, b""),
            }
            output_rows.append({"tile": tile, "doc_id": rows[index][1], **fields})
        if len(output_rows) >= _ROW_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(output_rows)
            output_rows = []
    if output_rows:
        yield pa.RecordBatch.from_pylist(output_rows)


class _TileVerifier:
    """Verify one tile's documents in index order, caching the shingle sets needed for later comparisons."""

    def __init__(self, tile: int, minhash: MinHash) -> None:
        self.tile, self.minhash = tile, minhash
        self.held: dict[int, tuple[int, np.ndarray]] = {}
        self.component = np.zeros(0, np.int64)

    def linked_ids(
        self, index: int, shingles: np.ndarray, candidates: np.ndarray
    ) -> Iterator[int]:
        """Yield one matching doc_id per component the document joins, checking candidates in growing batches."""
        if index >= len(self.component):
            self.component = np.append(
                self.component, np.arange(len(self.component), 2 * index + 1)
            )
        component, batch_size = self.component, 1
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            for neighbor in batch[
                self.minhash.linked(shingles, [self.held[i][1] for i in batch.tolist()])
            ]:
                if component[neighbor] != component[index]:
                    component[component == component[neighbor]] = component[index]
                    yield self.held[neighbor][0]
            candidates = candidates[component[candidates] != component[index]]


def _verify_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    verifier = None
    for batch in split_text_batches(batches, _BATCH_BYTES):
        edges = []
        rows = zip(
            _iter_rows([batch.drop_columns("text")]),
            build_shingle_sets(batch["text"], minhash.shingle_words),
        )
        for (tile, doc_id, index, is_referenced, candidates), shingles in rows:
            if verifier is None or verifier.tile != tile:
                verifier = _TileVerifier(tile, minhash)
            matched_ids = verifier.linked_ids(
                index, shingles, np.frombuffer(candidates, np.int32)
            )
            edges += [(doc_id, other_id) for other_id in matched_ids]
            if is_referenced:
                verifier.held[index] = doc_id, shingles
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["doc_id", "other"]
        )


def find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return exactly verified (doc_id, other) edges that span the connected components within each tile.

    `tiles` has columns (tile, doc_id, side, component, bucket), with bucket 0 for tiles not tied to a single bucket.
    `candidates` has columns (doc_id, signature, buckets, text).
    """
    with_signatures = tiles.join(
        candidates.select("doc_id", "signature", "buckets"), "doc_id"
    )
    with_signatures = with_signatures.select(
        "tile", "doc_id", "side", "component", "bucket", "signature", "buckets"
    )
    pruned_candidates = (
        with_signatures.repartition("tile")
        .sortWithinPartitions("tile", "side", "doc_id")
        .mapInArrow(
            partial(_prune_candidates, minhash.least_matches()),
            _PRUNED_CANDIDATES_SCHEMA,
        )
    )
    return (
        pruned_candidates.join(candidates.select("doc_id", "text"), "doc_id")
        .select(*pruned_candidates.columns, "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "place")
        .transform(
            map_texts, partial(_verify_candidates, minhash), "doc_id long, other long"
        )
    )
