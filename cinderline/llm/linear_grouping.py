"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Pieces are identified only by their rank in descending length order, and identical sequences are processed in bulk. The
running time and the size of the plan therefore depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

from cinderline.llm.arrays import sizes_to_offsets

# Stop solving the linear programme once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 200
_EPSILON = 1e-7
_WASTE_TOLERANCE = 0.002
_MAX_FINE_GROUPS = 512


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration (counts per size) containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for chunk_start in range(sizes.min(), capacity + 1, sizes.min()):
        space = np.arange(chunk_start, min(chunk_start + sizes.min(), capacity + 1))
        remaining = space[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[space] = candidate_values.max(axis=1).clip(0)
        last_item[space] = np.where(
            best_value[space] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[space] >= 0)):
        added_items = last_item[space[unfilled]]
        configurations[unfilled, added_items] += 1
        space[unfilled] -= sizes[added_items]
    return configurations


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and fractional usage counts that meet `demands` with the fewest sequences.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). The solution stays
    feasible after every pivot, so stopping early only reduces packing efficiency.
    """
    basis = np.diag(np.minimum(capacity // sizes, demands)).astype(float)
    basis_inv = np.diag(1 / basis.diagonal())
    # Groups of equal cardinality cause many ties, so perturb the demands slightly to prevent cycling.
    usage = basis_inv @ (
        demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _best_configurations(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() < 1 + _OPTIMALITY_GAP:
            break
        for candidate in candidates[np.argsort(-candidates @ dual_prices)]:
            if (gain := candidate @ dual_prices - 1) < _OPTIMALITY_GAP / 2:
                continue
            nonzero = np.flatnonzero(candidate)
            direction = basis_inv[:, nonzero] @ candidate[nonzero]
            leaving = np.argmin(
                np.where(direction > _EPSILON, usage / direction.clip(_EPSILON), np.inf)
            )
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            usage -= direction * step
            dual_prices -= gain * pivot_row
            basis[leaving], basis_inv[leaving], usage[leaving] = (
                candidate,
                pivot_row,
                step,
            )
    return basis.astype(int), usage


class _PackingPlan:
    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.rank_offsets = sizes_to_offsets(counts[::-1])
        self.placements: list[Placement] = []
        self.shelves: list[_SequenceRange] = []
        self.sequences = 0

    def length_at(self, rank: int) -> tuple[int, int]:
        """Return the length of the piece at `rank` and the number of pieces of that length from `rank` onwards."""
        index = int(np.searchsorted(self.rank_offsets, rank, side="right"))
        return self.capacity + 1 - index, int(self.rank_offsets[index]) - rank

    def _open(self, n_sequences: int) -> _SequenceRange:
        self.sequences += n_sequences
        return _SequenceRange(self.capacity, self.sequences - n_sequences, n_sequences)

    def _put(
        self, seq_range: _SequenceRange, rank: int, n_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add `per_sequence` equal pieces to each of the first `n_sequences`; return that range and the remainder."""
        length, _ = self.length_at(rank)
        self.placements.append(
            Placement(
                length,
                rank,
                n_sequences * per_sequence,
                per_sequence,
                seq_range.first,
                self.capacity - seq_range.room,
            )
        )
        remainder = _SequenceRange(
            seq_range.room,
            seq_range.first + n_sequences,
            seq_range.sequences - n_sequences,
        )
        return (
            _SequenceRange(
                seq_range.room - length * per_sequence, seq_range.first, n_sequences
            ),
            remainder,
        )

    def substitute(self, first_ranks: list[int], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with actual pieces, starting at its first rank."""
        seq_ranges = [self._open(n_sequences)]
        for rank in first_ranks:
            pending, seq_ranges = seq_ranges, []
            for seq_range in pending:
                while seq_range.sequences:
                    filled, seq_range = self._put(
                        seq_range,
                        rank,
                        min(seq_range.sequences, self.length_at(rank)[1]),
                        1,
                    )
                    seq_ranges.append(filled)
                    rank += filled.sequences
        for seq_range in seq_ranges:
            insort(self.shelves, seq_range)

    def best_fit(self, rank: int, end_rank: int) -> None:
        """Place each piece in `[rank, end_rank)` in the tightest sequence that fits, opening a new one if none does."""
        while rank < end_rank:
            length, n_pieces = self.length_at(rank)
            n_pieces = min(n_pieces, end_rank - rank)
            best_index = bisect_left(self.shelves, (length,))
            if best_index < len(self.shelves):
                seq_range = self.shelves.pop(best_index)
            else:
                seq_range = self._open(-(-n_pieces // (self.capacity // length)))
            per_sequence = min(seq_range.room // length, n_pieces)
            filled, remainder = self._put(
                seq_range,
                rank,
                min(seq_range.sequences, n_pieces // per_sequence),
                per_sequence,
            )
            insort(self.shelves, filled)
            if remainder.sequences:
                insort(self.shelves, remainder)
            rank += filled.sequences * per_sequence


def _plan_by_grouping(
    counts: np.ndarray, groups: int, small_share: float
) -> _PackingPlan:
    """Build a packing plan with one pass of linear grouping.

    Pieces longer than `small_share` of the capacity are split into `groups` of equal cardinality and rounded up to the
    maximum length in their group. The configuration LP is solved for those few sizes, and its slots are filled with the
    actual pieces. Pieces left over from rounding down the fractional solution, then small pieces, are placed by best fit.
    """
    plan = _PackingPlan(counts)
    n_full = int(counts[-1])
    large_end = int(counts[int(small_share * plan.capacity) + 1 :].sum())
    plan.best_fit(0, n_full)
    if large_end > n_full:
        group_starts = range(n_full, large_end, -(-(large_end - n_full) // groups))
        start_by_size = {
            plan.length_at(rank)[0]: rank for rank in reversed(group_starts)
        }
        next_rank = sorted(start_by_size.values())
        group_ends = np.array([*next_rank[1:], large_end])
        sizes = np.array(sorted(start_by_size, reverse=True))
        for configuration, usage in zip(
            *solve_configurations(sizes, group_ends - next_rank, plan.capacity),
            strict=True,
        ):
            used_groups = np.flatnonzero(configuration)
            n_sequences = int(
                min(
                    usage + 0.01,
                    *(
                        (group_ends - next_rank)[used_groups]
                        // configuration[used_groups]
                    ),
                )
            )
            if n_sequences > 0:
                first_ranks = []
                for group in np.repeat(used_groups, configuration[used_groups]):
                    first_ranks.append(next_rank[group])
                    next_rank[group] += n_sequences
                plan.substitute(first_ranks, n_sequences)
        for rank, end_rank in zip(next_rank, group_ends.tolist(), strict=True):
            plan.best_fit(rank, end_rank)
    plan.best_fit(max(n_full, large_end), int(counts[1:].sum()))
    return plan


def plan_packing(counts: np.ndarray, groups: int = 1024) -> list[Placement]:
    """Return placements for `counts[length]` pieces of each length from 1 to the capacity, `len(counts) - 1`.

    The first pass treats only pieces over a third of the capacity as large, which works well when there are enough
    short pieces to fill the gaps left by rounding. If it wastes too much space, a second pass includes far more pieces
    in the configuration LP, and the plan with fewer sequences is used.
    """
    plan = _plan_by_grouping(counts, groups, small_share=1 / 3)
    if (
        plan.sequences - 1
        > (1 + _WASTE_TOLERANCE) * (counts @ np.arange(len(counts))) / plan.capacity
    ):
        finer_plan = _plan_by_grouping(
            counts, min(groups, _MAX_FINE_GROUPS), small_share=1 / 8
        )
        plan = finer_plan if finer_plan.sequences < plan.sequences else plan
    return plan.placements
