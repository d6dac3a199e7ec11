"""Split Arrow text columns into size-bounded slices and words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinderline.llm.arrays import (
    sliding_uint64,
    group_sums,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

SPACE = 0x20
SLICE_BYTES = 1 << 21

# Translation tables for `split_words`. Both map ASCII whitespace to spaces; LOWER_CASE also lowercases A-Z.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = KEEP_CASE.lower()

# Bit masks that select the lowest 0 to 8 bytes of an integer.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with roughly `target_bytes` of text each. Longer texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(lengths)[:-1] // target_bytes).tolist()
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly `target_bytes` of `text` each, to bound per-task array sizes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch["text"], target_bytes)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Word spans for a batch of texts. Text `i` contains words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values as bytes and each word's dictionary index."""
        word_bytes = self.data.tobytes().translate(None, b" ")
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        hashes = splitmix64(
            chunks[self.starts] & BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            chunks[self.starts[word_ids] + offsets]
            & BYTE_MASKS[np.minimum(self.lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += group_sums(
            splitmix64(splitmix64(tails) + offsets.view(np.uint64)),
            sizes_to_offsets(tail_counts),
        )
        return splitmix64(hashes)


def split_words(texts: pa.Array, translation_table: bytes = LOWER_CASE) -> Words:
    """Apply `translation_table` to each text's bytes, then split on runs of spaces."""
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends - starts, np.searchsorted(starts, offsets))
