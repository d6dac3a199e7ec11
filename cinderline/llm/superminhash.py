"""Word shingling, SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cinderline.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    splitmix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_starts,
)
from cinderline.llm.texts import split_words

_UNSET = np.iinfo(np.uint64).max
_RANK_SHIFT = 48


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(count)) | np.uint64(1)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_size` words produces
    a single shingle containing all of them; a text with no words produces none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingle_starts = concat_ranges(
        sizes_to_offsets(word_counts + shingle_size - 1)[:-1], shingle_counts
    )
    hashes = sum(
        padded_hashes[i:][shingle_starts] * factor
        for i, factor in enumerate(_hash_multipliers(shingle_size))
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_starts(hashes, sizes_to_group_ids(shingle_counts))
    return hashes[distinct_mask], sizes_to_offsets(
        group_sums(distinct_mask, offsets, np.int64)
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of `length` slots for each set.

    The probability that two sets match in a slot equals their Jaccard similarity. Each element draws its own random
    permutation of the slots, and its candidate value for the slot at rank j is j plus a random fraction. An element
    therefore supplies the minimum for only a few slots, which reduces variance. All elements advance one rank per
    Fisher-Yates step. A set stops early once all its slots are filled, since later ranks cannot give smaller values.
    """
    signatures = np.full((len(offsets) - 1, length), _UNSET)
    rng_state = hashes.copy()
    set_ids = sizes_to_group_ids(np.diff(offsets))
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length - 1)), len(hashes)
    )
    row_offsets = np.arange(len(hashes)) * length
    for rank in range(length):
        random_bits = splitmix64(rng_state)
        swap_indices = (
            row_offsets
            + rank
            + ((random_bits >> 32) * np.uint64(length - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        candidates = splitmix64(random_bits) >> (64 - _RANK_SHIFT) | np.uint64(
            rank << _RANK_SHIFT
        )
        np.minimum.at(signatures.reshape(-1), set_ids * length + slots, candidates)
        active = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])
        if not len(active):
            break
        rng_state = rng_state[active] + GOLDEN_GAMMA
        set_ids = set_ids[active]
        row_offsets = row_offsets[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Identical slot values in different bands produce different keys."""
    num_rows, length = signatures.shape
    return (
        (splitmix64(signatures) * _hash_multipliers(length))
        .reshape(num_rows, bands, length // bands)
        .sum(axis=2)
        .view(np.int64)
    )
