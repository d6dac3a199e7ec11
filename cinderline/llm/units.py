"""Units for measuring duplicate spans. Each encodes text as a sequence of integer symbols of `width` bytes."""

import numpy as np
import pyarrow as pa

from cinderline.llm.texts import KEEP_CASE, split_words, text_bytes


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([data[start:end].tobytes() for start, end in bounds], pa.binary())


class ByteUnit:
    """Treats each UTF-8 byte as a symbol. `dtype` is wide enough for all symbols plus a few text separators."""

    width, dtype = 1, np.uint16

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols and per-text offsets."""
        return text_bytes(texts)

    def excerpts(
        self,
        texts: pa.Array,
        row_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Array:
        """Extract the bytes covered by each symbol span from the texts at `row_indices`."""
        data, offsets = text_bytes(texts)
        return _slice_bytes(
            data, offsets[row_indices] + starts, offsets[row_indices] + ends
        )

    def numbered(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols to order-preserving integers small enough to use as array indices."""
        return symbols


class WordUnit:
    """Treats each word's case-sensitive 63-bit hash as a symbol. ASCII whitespace only delimits words."""

    width, dtype = 8, np.uint64

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, KEEP_CASE)
        return words.hashes() >> 1, words.offsets

    def excerpts(
        self,
        texts: pa.Array,
        row_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Array:
        words = split_words(texts, KEEP_CASE)
        first_word = words.offsets[row_indices] + starts
        last_word = words.offsets[row_indices] + ends - 1
        return _slice_bytes(
            words.data,
            words.starts[first_word],
            words.starts[last_word] + words.lengths[last_word],
        )

    def numbered(self, symbols: np.ndarray) -> np.ndarray:
        return np.unique(symbols, return_inverse=True)[1]


Unit = ByteUnit | WordUnit
