"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is S-type if it is smaller than
the next one and L-type otherwise; a leftmost S-type (LMS) suffix directly follows an L-type suffix. Sorted LMS suffixes
induce the order of the L-type suffixes in one ascending sweep, and those induce the S-type suffixes in a descending
sweep. An initial pair of sweeps names the LMS substrings by rank, and the LMS suffixes are sorted by recursing on the
names. Pending (position, first symbol, LCP) tuples are held in a disk-backed queue, and a sweep loads one bounded batch
at a time.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from cinderline.llm.arrays import run_offsets
from cinderline.llm.spill import BucketQueue, Spill

# Origin of a suffix in a batch. Also the sort order among suffixes with the same first symbol.
_QUEUED, _CHAINED, _SEED = 0, 1, 2


class Suffixes(NamedTuple):
    """Suffix tuples; `common` is each suffix's LCP length with the previous one, capped at a limit."""

    position: np.ndarray
    symbol: np.ndarray
    common: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(self.position[rows], self.symbol[rows], self.common[rows])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.frexp(ends - starts)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


class _LcpInducer:
    """Induces LCP values during a sweep.

    The LCP of two suffixes induced consecutively with the same symbol is 1 + the minimum LCP between their sources.
    """

    def __init__(self, alphabet_size: int, limit: int, spill: Spill):
        self.limit, self.swept = limit, 0
        self.last_source = spill.zeros(alphabet_size, np.int64)
        self.last_at_most = np.zeros(limit + 1, np.int64)

    def induce(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by the batch rows `sources`, which are sorted by `symbols`."""
        runs = run_offsets(symbols)
        first, last = runs[:-1], runs[1:] - 1
        range_starts = np.roll(sources, 1) + 1
        range_starts[first] = 0
        min_lcp = _range_minima(lcp, range_starts, sources + 1)
        prev_sources = self.last_source[symbols[first]]
        min_before_batch = np.searchsorted(
            self.last_at_most, prev_sources, side="right"
        )
        min_lcp[first] = np.where(
            prev_sources > 0, np.minimum(min_lcp[first], min_before_batch), -1
        )

        self.last_source[symbols[first]] = self.swept + sources[last] + 1
        ends = np.searchsorted(
            np.minimum.accumulate(lcp[::-1])[::-1],
            np.arange(self.limit + 1),
            side="right",
        )
        self.last_at_most[ends > 0] = self.swept + ends[ends > 0]
        self.swept += len(lcp)
        return np.minimum(min_lcp + 1, self.limit)


class _RecursionLevel:
    """One level of the recursion. Symbols are grouped into blocks, which serve as the queue priorities.

    An even block holds several symbols and is swept in one batch. An odd block holds one symbol, however frequent.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, limit: int, spill: Spill):
        self.text = text
        self.symbols = alphabet_size
        self.limit = limit
        self.spill = spill
        self.index = np.int32 if len(text) < 1 << 30 else np.int64
        self.dtypes = (
            self.index,
            self.index,
            np.int16 if limit < 1 << 14 else np.int64,
        )
        self.block_of = spill.zeros(alphabet_size, self.index)
        for rows in spill.chunks(len(text)):
            np.add.at(self.block_of, text[rows], self.index(1))
        self.block_sizes = np.zeros(2 * (len(text) // spill.step + 1), np.int64)
        offset = 0
        for rows in spill.chunks(alphabet_size):
            counts = self.block_of[rows].astype(np.int64)
            self.block_of[rows] = 2 * (
                (offset + np.cumsum(counts) - counts) // spill.step
            ) + (counts > spill.step)
            np.add.at(self.block_sizes, self.block_of[rows], counts)
            offset += counts.sum()

    def _tuples(self, position: np.ndarray) -> Suffixes:
        return Suffixes(
            position,
            self.text[position].astype(self.index),
            np.zeros(len(position), self.dtypes[2]),
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute LCPs of distinct suffix pairs directly, up to `max_lcp`. Used for the few that cannot be induced."""
        lcp = np.zeros(len(left), np.int64)
        max_lcp = np.broadcast_to(max_lcp, len(left))
        active = np.flatnonzero((max_lcp > 0) & (left != right))
        depth = 0
        while len(active):
            active = active[
                self.text[left[active] + depth] == self.text[right[active] + depth]
            ]
            lcp[active] = depth = depth + 1
            active = active[max_lcp[active] > depth]
        return lcp

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions, where the symbol value has just decreased and its next change is an increase."""
        pending = np.empty(0, np.int64)
        for rows in self.spill.chunks(len(self.text) - 1):
            changes = np.append(
                pending,
                rows.start + 1 + np.flatnonzero(self.text[1:][rows] != self.text[rows]),
            )
            is_decrease = self.text[changes] < self.text[changes - 1]
            yield changes[:-1][is_decrease[:-1] & ~is_decrease[1:]]
            pending = changes[-1:]
        yield pending

    def _chained(
        self, queued: Suffixes, seeds: Suffixes, block: int, sign: int
    ) -> Suffixes:
        """Return the suffixes that a batch induces within its own block, sorted by prefix doubling along each chain."""
        origin = np.repeat(
            [_QUEUED, _SEED], [len(queued.position), len(seeds.position)]
        )
        position = np.append(queued.position, seeds.position)
        symbol = np.append(queued.symbol, seeds.symbol)
        min_diff, width = origin == _SEED, len(origin)
        positions = [position[:0]]
        keys = []
        successors = []
        total = 0
        while True:
            prev_symbol = self.text[position - 1].astype(np.int64)
            induces = (position > 0) & (sign * (prev_symbol - symbol) >= min_diff)
            active = np.flatnonzero(induces & (self.block_of[prev_symbol] == block))
            if keys:
                successors.append(total - len(position) + active)
            else:
                keys.append(
                    (3 * sign * symbol[active].astype(np.int64) + origin[active])
                    * width
                    + active
                )
                successors = [np.arange(len(active))] * 2
                total = len(active)
            if not len(active):
                break
            position = position[active] - 1
            symbol = prev_symbol[active]
            min_diff = 0
            total = total + len(active)
            positions.append(position)
            keys.append((3 * sign * symbol + _CHAINED) * width)
        key = np.concatenate(keys)
        successor = np.concatenate(successors)
        for _ in range((len(keys) - 1).bit_length()):
            rank = np.unique(key, return_inverse=True)[1]
            key = rank * total + rank[successor]
            successor = successor[successor]
        return self._tuples(np.concatenate(positions)[np.argsort(key[len(keys[0]) :])])

    def _batches(
        self, queue: BucketQueue, seeds: Suffixes, sign: int
    ) -> Iterator[tuple[int, Suffixes, np.ndarray]]:
        """Merge the queue and the seeds into sorted batches, yielding (block, batch, suffix origins)."""
        start, max_rows = 0, 2 * self.spill.step
        for block in np.flatnonzero(self.block_sizes)[::sign].tolist():
            end = bisect_right(
                seeds.symbol,
                sign * block,
                start,
                key=lambda symbol: sign * self.block_of[symbol],
            )
            while queue.holds(block) or start < end:
                queued = Suffixes(*queue.pop(block, max_rows))
                stop = (
                    start
                    if block % 2 and len(queued.position)
                    else min(start + max_rows, end)
                )
                batch_seeds = seeds.take(slice(start, stop))
                start = stop
                chained = (
                    queued.take(slice(0))
                    if block % 2
                    else self._chained(queued, batch_seeds, block, sign)
                )
                parts = (queued, chained, batch_seeds)
                batch = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
                origin = np.repeat(
                    np.int8([_QUEUED, _CHAINED, _SEED]),
                    [len(part.position) for part in parts],
                )
                order = (
                    slice(None) if block % 2 else _stable_argsort(sign * batch.symbol)
                )
                yield block, batch.take(order), origin[order]

    def _sweep(
        self, seeds: Suffixes, sign: int, measure: bool
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield batches of the seeds and the suffixes they induce, each with a mask of the induced rows.

        The order is ascending if `sign` is 1 and descending if it is -1. LCPs are computed only if `measure` is set.
        """
        queue = BucketQueue(self.block_sizes, self.dtypes, self.spill)
        lcp_inducer = (
            _LcpInducer(self.symbols, self.limit, self.spill) if measure else None
        )
        last_position = len(self.text) - 1
        last_origin = _SEED
        for block, batch, origin in self._batches(queue, seeds, sign):
            prev_symbol = self.text[batch.position - 1].astype(self.index)
            induces = (batch.position > 0) & (
                sign * (prev_symbol - batch.symbol) >= (origin == _SEED)
            )
            sources = np.flatnonzero(
                induces
                if block % 2
                else induces & (self.block_of[prev_symbol] != block)
            )
            sources = sources[_stable_argsort(prev_symbol[sources])]
            symbols, lcp = prev_symbol[sources], 0
            if lcp_inducer:
                is_first_seed = (origin == _SEED) & (
                    np.append(last_origin, origin[:-1]) != _SEED
                )
                missing_lcp = np.flatnonzero((origin == _CHAINED) | is_first_seed)
                prev_position = np.where(
                    missing_lcp > 0, batch.position[missing_lcp - 1], last_position
                )
                batch.common[missing_lcp] = self._compare(
                    prev_position, batch.position[missing_lcp], self.limit
                )
                lcp = lcp_inducer.induce(batch.common, sources, symbols)
                last_position = batch.position[-1]
                last_origin = origin[-1]
            queue.push(
                self.block_of[symbols], (batch.position[sources] - 1, symbols, lcp)
            )
            # The sentinel is never induced, so flag it as induced to carry it into the next sweep.
            yield batch, (origin != _SEED) | (batch.symbol == 0)

    def _turned(self, batches: Iterable[Suffixes], capacity: int) -> Suffixes:
        """Materialize a sweep's output and return it in reverse order."""
        stored = Suffixes(
            *(self.spill.zeros(capacity + 1, dtype) for dtype in self.dtypes)
        )
        size = 0
        for batch in batches:
            for column, values in zip(stored, batch, strict=True):
                column[size : size + len(values)] = values
            size += len(batch.position)
        return Suffixes(
            stored.position[:size][::-1],
            stored.symbol[:size][::-1],
            stored.common[size:0:-1],
        )

    def _induce(
        self, lms_suffixes: Suffixes, measure: bool
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Induce all suffixes in descending order, as batches with a mask of the S-type rows."""
        ascending = (
            batch.take(is_induced)
            for batch, is_induced in self._sweep(lms_suffixes, 1, measure)
        )
        return self._sweep(self._turned(ascending, len(self.text)), -1, measure)

    def _names(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct LMS substrings."""
        sizes = np.zeros_like(self.block_sizes)
        lms_index = self.spill.zeros(len(self.text) // 2 + 1, self.index)
        for rows in self.spill.chunks(len(lms)):
            np.add.at(sizes, self.block_of[self.text[lms[rows]]], 1)
            lms_index[lms[rows] // 2] = np.arange(rows.start, rows.stop)
        seed_queue = BucketQueue(sizes, self.dtypes, self.spill)
        for rows in self.spill.chunks(len(lms)):
            seeds = self._tuples(lms[rows][_stable_argsort(self.text[lms[rows]])])
            seed_queue.push(self.block_of[seeds.symbol], seeds)
        batches = self._induce(Suffixes(*seed_queue.columns), measure=False)
        lms_batches = (
            batch.take(is_s & (self.text[batch.position - 1] > batch.symbol))
            for batch, is_s in batches
        )
        sorted_lms = self._turned(lms_batches, len(lms)).position

        names = self.spill.zeros(len(lms), self.index)
        max_rank = 0
        for rows in self.spill.chunks(len(lms) - 1):
            previous, position = sorted_lms[rows], sorted_lms[1:][rows]
            spans = [
                lms.take(lms_index[start // 2] + 1, mode="clip") - start
                for start in (previous, position)
            ]
            is_equal = (
                self._compare(
                    previous, position, np.where(spans[0] == spans[1], spans[1] + 1, 0)
                )
                > spans[1]
            )
            names[lms_index[position // 2]] = ranks = max_rank + np.cumsum(~is_equal)
            max_rank = int(ranks[-1])
        return names, max_rank + 1

    def _sorted_valleys(self) -> Suffixes:
        lms = self.spill.concatenate(self._valleys(), self.index)
        names, n_distinct = self._names(lms)
        if n_distinct < len(names):
            reduced = sort_suffixes(names, n_distinct, self.limit // 2 + 1, self.spill)
        else:
            reduced = Suffixes(
                *(self.spill.zeros(len(names), dtype) for dtype in self.dtypes)
            )
            for rows in self.spill.chunks(len(names)):
                reduced.position[names[rows]] = np.arange(rows.start, rows.stop)
        result = Suffixes(
            *(self.spill.zeros(len(names), dtype) for dtype in self.dtypes)
        )
        result.position[0] = lms[-1]
        for rows in self.spill.chunks(len(names) - 1):
            previous = reduced.position[rows]
            current = reduced.position[1:][rows]
            name_lcp = reduced.common[1:][rows]
            compare_start = lms[current + name_lcp]
            lcp = compare_start - lms[current]
            lcp = lcp + self._compare(
                lms[previous + name_lcp], compare_start, self.limit - lcp
            )
            result.position[1:][rows], result.symbol[1:][rows] = (
                lms[current],
                self.text[lms[current]],
            )
            result.common[1:][rows] = np.minimum(lcp, self.limit)
        return result

    def sort(self) -> Suffixes:
        return self._turned(
            (batch for batch, _ in self._induce(self._sorted_valleys(), measure=True)),
            len(self.text),
        )


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, spill: Spill = Spill()
) -> Suffixes:
    """Return all suffixes in ascending order, with LCP lengths capped at `limit`.

    `text` must have at least two entries, all less than `alphabet_size`, and end with a unique 0 sentinel.
    """
    return _RecursionLevel(text, alphabet_size, limit, spill).sort()
