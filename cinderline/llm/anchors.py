"""Content-defined text segmentation, so that identical passages can be shuffled to the same partition.

A window is a sequence of `length` symbols. Its anchor is the lowest hash among its substrings of `anchor_length`
symbols, taking the leftmost on ties (a minimizer; Roberts et al., 2004). Identical windows have the same anchor
regardless of position. A segment is a run of consecutive windows in one text that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cinderline.llm.arrays import GOLDEN_GAMMA, run_offsets

_CHUNK_WINDOWS = 1 << 16
_PERIODIC_WINDOWS = 512


class Segments(NamedTuple):
    """A batch of segments stored as parallel arrays.

    `start` is the first window's offset in its text. `occurrences` counts the positions where the anchor was selected.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Segmenter:
    def __init__(self, length: int, anchor_length: int):
        self.length = length
        self.anchor_length = anchor_length
        size = _CHUNK_WINDOWS + length
        self.powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
        self.inverse_powers = (
            np.cumprod(np.full(size, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64))
            * GOLDEN_GAMMA
            * GOLDEN_GAMMA
        )
        self.places = np.arange(size, dtype=np.uint64)

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        rolling_sums = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return rolling_sums * self.inverse_powers[: len(rolling_sums)]

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Split concatenated texts into segments. Every window of every text belongs to exactly one segment."""
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.union1d(offsets, window_ends)
        for base in range(0, len(data) - self.length + 1, _CHUNK_WINDOWS):
            hashes = self._rolling_hashes(
                data[base : base + _CHUNK_WINDOWS + self.length - 1]
            )
            packed_keys = hashes >> 32 << 32 | self.places[: len(hashes)]
            minimizers = _sliding_minima(
                packed_keys, self.length - self.anchor_length + 1
            )
            boundaries_in_chunk = boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            split_points = np.union1d(
                base + run_offsets(minimizers), boundaries_in_chunk
            )
            text_ids = np.searchsorted(offsets, split_points[:-1], side="right") - 1
            valid_idx = np.flatnonzero(split_points[:-1] < window_ends[text_ids])
            text_ids = text_ids[valid_idx]
            starts = split_points[valid_idx]
            ends = split_points[valid_idx + 1]
            anchors = hashes[minimizers[starts - base].astype(np.uint32)].view(np.int64)
            runs = run_offsets(
                text_ids, anchors, (starts - offsets[text_ids]) // _PERIODIC_WINDOWS
            )
            first, last = runs[:-1], runs[1:] - 1
            relative_starts = starts[first] - offsets[text_ids[first]]
            yield Segments(
                text_ids[first],
                relative_starts,
                ends[last] - starts[first],
                anchors[first],
                np.diff(runs),
            )
