"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlens.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    mix_hashes,
    split_words,
    is_run_start,
    hash_windows,
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing ASCII letters.

    A text with fewer than `shingle_words` words yields one shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(np.maximum(words.counts, shingle_words))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.codes]
    shingles = hash_windows(padded_hashes, shingle_words)
    ends = np.where(words.counts > 0, offsets[1:] - shingle_words + 1, offsets[:-1])
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(offsets[:-1].tolist(), ends.tolist())
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings that control the similarity threshold and false negative rate.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. The number of bands is chosen so that a pair at the threshold shares no bucket with probability at most
    `miss_probability`. A candidate is pruned once its posterior probability of meeting the threshold falls below
    `miss_probability` divided by the number of hash batches.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def hashes(self) -> int:
        return self.batch_hashes * math.ceil(
            self.bands * self.band_rows / self.batch_hashes
        )

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and per-band LSH buckets, one row per set. Rows for empty sets are placeholders.

        Signatures store one byte per minimum hash. Byte collisions can only prevent pruning, never cause it.
        """
        shingle_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        values = mix_hashes(np.concatenate(shingle_sets)).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        multipliers = mix_hashes(np.arange(self.hashes)).astype(np.uint32) | np.uint32(
            1
        )
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )

        buckets = mix_hashes(np.arange(self.bands))
        for row in range(self.band_rows):
            buckets = mix_hashes(
                buckets ^ min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return mix_hashes(min_hashes).astype(np.uint8), buckets.view(np.int64)

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Follows Satuluri and Parthasarathy (2012). With a uniform prior, m matches among n hashes give the similarity
        a Beta(m + 1, n - m + 1) posterior. Its mass above the threshold equals the probability of at most m successes
        in n + 1 trials with the threshold as the success probability.
        """
        log_p = math.log(self.percent / 100)
        log_q = math.log1p(-self.percent / 100)
        batch_miss_probability = self.miss_probability * self.batch_hashes / self.hashes

        def binomial_quantile(trials: int) -> int:
            log_pmf = (
                math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
                for m in range(trials)
            )
            return sum(
                cdf < batch_miss_probability
                for cdf in accumulate(map(math.exp, log_pmf))
            )

        return [
            min(binomial_quantile(n + 1), n)
            for n in range(self.batch_hashes, self.hashes + 1, self.batch_hashes)
        ]

    def linked(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity with `shingles` meets the threshold.

        All sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        values = np.concatenate(candidate_sets)
        is_shared = (
            shingles[np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)]
            == values
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the `pairs` of row indices whose signatures meet `min_matches` after every batch of hashes."""
    match_counts = np.zeros(len(pairs), np.int64)
    for batch, threshold in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        match_counts += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
        pairs = pairs[match_counts >= threshold]
        match_counts = match_counts[match_counts >= threshold]
    return pairs
