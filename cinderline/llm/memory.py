"""Helpers for releasing a task's freed memory to the operating system.

Spark reuses its Python workers, and their allocators retain freed memory. Without an explicit release, every worker
would stay at its peak memory usage, even when idle.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused Arrow memory and, where `malloc_trim` is available, memory freed by NumPy."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(func: BatchMap) -> BatchMap:
    """Wrap a `mapInArrow` function to release freed memory before each batch and when the task finishes."""

    def release_before_each(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield batch

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(release_before_each(batches))
        release_memory()

    return wrapper
