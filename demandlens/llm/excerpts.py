"""Split texts into overlapping excerpts so that identical byte windows can be grouped by key.

Each window has an anchor: the half-width substring starting at the position with the minimum hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003). The anchor depends only on the window's bytes, so identical windows have
identical anchors regardless of position. Adjacent windows usually share an anchor, and each such run forms an
excerpt. Every window belongs to exactly one excerpt.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from demandlens.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    split_bytes,
    concat_ranges,
    mix_hashes,
    is_run_start,
)
from demandlens.llm.suffix_array import read_uint64_windows

_POSITION_BITS = 24
_WINDOWS_PER_BATCH = 1 << 15


class Excerpts(NamedTuple):
    """Runs of `windows` windows from offset `start` in the text at index `text`. Identical windows share a `key`."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Excerpts":
        return Excerpts(*(column[selection] for column in self))

    def joined(self) -> "Excerpts":
        """Merge contiguous excerpts of the same text, keeping the first key of each run."""
        run_starts = np.flatnonzero(
            is_run_start(self.start - lengths_to_offsets(self.windows)[:-1])
            | is_run_start(self.text)
        )
        return self.take(run_starts)._replace(
            windows=np.add.reduceat(self.windows, run_starts)
        )


class TextWindows:
    """Sliding windows of `width` bytes over texts concatenated in `data` and delimited by `bounds`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, width: int) -> None:
        self.bounds, self.width = bounds, width
        self._anchor_bytes = (width + 1) // 2
        self._words = read_uint64_windows(data)
        self._ahead = sliding_window_view(
            np.concatenate([data, np.zeros(2 * width, np.uint8)]), 2 * width
        )

    def excerpts(self) -> Excerpts:
        """Group all windows that do not cross a text boundary into excerpts keyed by anchor hash."""
        change_points, anchor_starts = self._anchors()
        start_limits = self.bounds[1:] - self.width + 1
        starts = np.sort(
            np.concatenate(
                [change_points, self.bounds[:-1][self.bounds[:-1] < start_limits]]
            )
        )
        text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        n_windows = (
            np.minimum(
                np.append(starts, self.bounds[-1])[1:], start_limits[text_indices]
            )
            - starts
        )
        text_indices = text_indices[n_windows > 0]
        starts = starts[n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        excerpt_anchors = anchor_starts[
            np.searchsorted(change_points, starts, side="right") - 1
        ]
        return Excerpts(
            text_indices,
            starts,
            n_windows,
            self._hashes(excerpt_anchors, self._anchor_bytes),
        )

    def single_windows(self, excerpts: Excerpts) -> Excerpts:
        """Explode excerpts into one excerpt per window, keyed by the hash of the full window."""
        starts = concat_ranges(excerpts.start, excerpts.windows)
        text_indices = np.repeat(excerpts.text, excerpts.windows)
        return Excerpts(
            text_indices, starts, np.ones_like(starts), self._hashes(starts, self.width)
        )

    def content(self, excerpts: Excerpts) -> pa.Array:
        lengths = excerpts.windows + self.width - 1
        max_length = lengths.max(initial=0)
        return split_bytes(
            self._ahead[excerpts.start, :max_length][
                np.arange(max_length) < lengths[:, None]
            ],
            lengths_to_offsets(lengths),
        )

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, 8):
            hashes = mix_hashes(
                hashes
                ^ (self._words[starts + offset] & _low_byte_mask(length - offset))
            )
        return hashes

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor changes and each new anchor's offset, ignoring text boundaries."""
        n_candidates = self.width - self._anchor_bytes + 1
        positions = np.arange(_WINDOWS_PER_BATCH + n_candidates - 1, dtype=np.uint64)
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        change_points = [np.zeros(0, np.int64)]
        anchor_starts = [np.zeros(0, np.int64)]
        for batch_start in range(
            0, len(self._words) - self.width + 1, _WINDOWS_PER_BATCH
        ):
            words = self._words[
                batch_start : batch_start + len(positions)
            ] & _low_byte_mask(self._anchor_bytes)
            rolling_min = (words * ODD_MULTIPLIER & ~position_mask) | positions[
                : len(words)
            ]
            span = 1
            while span < n_candidates:
                step = min(span, n_candidates - span)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                span = span + step
            run_starts = np.flatnonzero(is_run_start(rolling_min))
            change_points.append(batch_start + run_starts)
            anchor_starts.append(
                batch_start + (rolling_min[run_starts] & position_mask).astype(np.int64)
            )
        return np.concatenate(change_points), np.concatenate(anchor_starts)


def _low_byte_mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * min(n_bytes, 8)) - 1)
