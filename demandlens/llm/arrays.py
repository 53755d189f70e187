"""Vectorised helpers for the batches of text that a task works on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds between them: one more than there are strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `values` between neighbouring `bounds`, as one binary value each."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch of `values`, which `bounds` must cover. An empty stretch sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose `text` exceeds `max_bytes` by less than one document. No slice is empty."""
    for batch in batches:
        _, bounds = flatten_to_bytes(batch["text"])
        for start, end in pairwise(find_run_offsets(bounds[:-1] // max_bytes)):
            yield batch.slice(start, end - start)


class EncodedWords(NamedTuple):
    """The words of some texts in order, as `codes` into their `vocabulary`, and the `counts` per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = (words if filled.all() else words.filter(filled)).dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy(),
        sum_segments(filled, parts.offsets.to_numpy()),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values that spreads them evenly."""
    values = values.astype(np.uint64) + ODD_MULTIPLIER
    for _ in range(2):
        values ^= values >> np.uint64(31)
        values *= ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` neighbouring hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= ODD_MULTIPLIER
        combined ^= hashes[step : step + count]
    return combined
