"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from cinderline.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets


@dataclass(frozen=True)
class Spill:
    """An allocator that memory-maps arrays of more than `memory_items` elements to temporary files in `folder`, if set.

    Each file is anonymous, private to one task attempt and freed with its array, so a lost executor leaks no files.
    """

    folder: str | None = None
    memory_items: int = 1 << 20

    @property
    def step(self) -> int:
        """The number of elements to process per chunk."""
        return min(self.memory_items, 1 << 15)

    def chunks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.step, size))
            for start in range(0, size, self.step)
        )

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        if self.folder is None or size <= self.memory_items:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate arrays whose total size is not known in advance, spilling to disk if needed."""
        arrays, buffered, size = iter(arrays), [np.empty(0, dtype)], 0
        for array in arrays:
            buffered.append(array)
            if (
                size := size + len(array)
            ) > self.memory_items and self.folder is not None:
                with tempfile.TemporaryFile(dir=self.folder) as file:
                    file.writelines(
                        np.ascontiguousarray(array, dtype)
                        for array in chain(buffered, arrays)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, dtype, "r"))
        return np.concatenate(buffered).astype(dtype, copy=False)


class BucketQueue:
    """A monotone priority queue of tuples with one FIFO bucket per priority, backed by arrays that may spill to disk.

    Buckets are written and read sequentially, so only their head and tail pages need to be in memory.
    """

    def __init__(self, capacities: np.ndarray, dtypes: Sequence[type], spill: Spill):
        self.heads = sizes_to_offsets(capacities)
        self.tails = self.heads.copy()
        self.columns = [spill.zeros(int(self.heads[-1]), dtype) for dtype in dtypes]

    def holds(self, priority: int) -> bool:
        return self.heads[priority] < self.tails[priority]

    def push(self, priorities: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        """Enqueue tuples given in columnar form. Tuples with equal priority must be contiguous."""
        offsets = run_offsets(priorities)
        buckets = priorities[offsets[:-1]]
        sizes = np.diff(offsets)
        indices = concat_ranges(self.tails[buckets], sizes)
        self.tails[buckets] += sizes
        for buffer, column in zip(self.columns, columns, strict=True):
            buffer[indices] = column

    def pop(self, priority: int, max_items: int) -> list[np.ndarray]:
        start = self.heads[priority]
        self.heads[priority] = min(start + max_items, self.tails[priority])
        return [column[start : self.heads[priority]] for column in self.columns]
