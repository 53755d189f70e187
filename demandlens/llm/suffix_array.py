"""Suffix arrays over a shard of short byte strings, vectorized with NumPy.

The strings are concatenated in `data` and delimited by `offsets`. Each suffix stops at the end of its string, as if
every string had a unique terminator, so common prefixes never cross string boundaries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from demandlens.llm.arrays import is_run_start

# Pack two ranks and a position into one 64-bit sort key, which is several times faster than an indirect sort.
_POSITION_BITS = 20
MAX_BYTES = 1 << _POSITION_BITS
_INITIAL_DEPTH = 5
_STRIDE = 16


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each position as a uint64, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def suffix_array(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each position's rank, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are initially grouped by their first few bytes. Each pass doubles the depth by sorting every group on
    the ranks of the suffixes that start `depth` bytes later. Singleton groups are sorted, so later passes skip them.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    positions = slots = np.arange(len(data))
    lengths = np.minimum(_suffix_lengths(offsets), _INITIAL_DEPTH + 1)
    padding_bits = 8 * np.maximum(_INITIAL_DEPTH - lengths, 0)
    prefixes = (
        read_uint64_windows(data, ">") >> np.uint64(64 - 8 * _INITIAL_DEPTH)
    ).astype(np.int64)
    keys = np.sort(
        ((prefixes >> padding_bits << padding_bits) << 3 | lengths) << _POSITION_BITS
        | positions
    )
    is_group_start = is_run_start(keys >> _POSITION_BITS) | (
        keys >> _POSITION_BITS & 7 <= _INITIAL_DEPTH
    )

    rank = np.empty(len(data), np.int32)
    depth = _INITIAL_DEPTH
    while len(keys):
        suffixes = keys & (MAX_BYTES - 1)
        groups = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        suffixes = suffixes[unsorted]
        slots = slots[unsorted]
        keys = (
            groups[unsorted] << _POSITION_BITS | rank[depth:][suffixes]
        ) << _POSITION_BITS | suffixes
        keys.sort()
        is_group_start = is_run_start(keys >> _POSITION_BITS)
        depth *= 2

    order = np.empty_like(rank)
    order[rank] = positions
    return order, rank


def compute_lcp_array(
    data: np.ndarray,
    offsets: np.ndarray,
    order: np.ndarray,
    rank: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in rank, indexed by position.

    The LCP decreases by at most one between consecutive positions in a string, so each comparison resumes where the
    previous one stopped (Kasai et al., 2001). The loop is vectorized across strings. Suffixes shorter than
    `min_length` are skipped and get 0.
    """
    lengths = _suffix_lengths(offsets)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(_STRIDE, np.uint8)]), _STRIDE
    )
    lcp = np.zeros(len(data), np.int32)
    positions = offsets[:-1][np.diff(offsets) >= min_length]
    n_matched = np.zeros(len(positions), np.int64)
    while len(positions):
        previous = order[rank[positions] - 1]
        limit = np.where(
            rank[positions] > 0, np.minimum(lengths[positions], lengths[previous]), 0
        )
        active = np.flatnonzero(n_matched < limit)
        while len(active):
            mismatches = (
                windows[positions[active] + n_matched[active]]
                != windows[previous[active] + n_matched[active]]
            )
            increment = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), _STRIDE
            )
            n_matched[active] += increment
            active = active[
                (increment == _STRIDE) & (n_matched[active] < limit[active])
            ]
        lcp[positions] = n_matched = np.minimum(n_matched, limit)
        has_next = lengths[positions] > min_length
        positions = positions[has_next] + 1
        n_matched = np.maximum(n_matched[has_next] - 1, 0)
    return lcp


class MergedWindows:
    """Sorted index of the distinct `width`-byte windows in all added shards, each with its smallest owner id."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.windows = np.empty(0, f"S{width}")
        self.owners = np.empty(0, np.int64)

    def add_shard(
        self, data: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Index a shard and return the sorted positions of its windows that also occur under a smaller owner id.

        `owners` holds one id per string, and each string must have at least `width` bytes. No owner id may be smaller
        than any id in a previously added shard.
        """
        order, rank = suffix_array(data, offsets)
        lcp = compute_lcp_array(data, offsets, order, rank, self.width)
        positions = order[(_suffix_lengths(offsets) >= self.width)[order]]
        window_owners = np.repeat(owners, np.diff(offsets))[positions]
        run_starts = np.flatnonzero(lcp[positions] < self.width)
        windows = (
            sliding_window_view(data, self.width)[positions[run_starts]]
            .view(self.windows.dtype)
            .ravel()
        )
        min_owners = self._merge(
            windows, np.minimum.reduceat(window_owners, run_starts)
        )
        return np.sort(
            positions[
                window_owners
                > np.repeat(min_owners, np.diff(run_starts, append=len(positions)))
            ]
        )

    def _merge(self, windows: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Look up sorted windows by binary search, insert the new ones, and return each window's smallest owner id."""
        indices = np.searchsorted(self.windows, windows)
        is_known = indices < len(self.windows)
        is_known[is_known] = self.windows[indices[is_known]] == windows[is_known]
        owners[is_known] = self.owners[indices[is_known]]
        self.windows = np.insert(self.windows, indices[~is_known], windows[~is_known])
        self.owners = np.insert(self.owners, indices[~is_known], owners[~is_known])
        return owners
