"""A linear-chain conditional random field that labels each word with a language (Lafferty et al., 2001)."""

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
    sizes_to_group_ids,
    concat_ranges,
)
from cinderline.llm.texts import BYTE_MASKS, SPACE, Words, split_words, text_bytes

CHAIN_WORDS = 128

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()
_FEATURE_BITS = 18
_LEXICON_BITS = 20
_LEXICON_MIN_COUNT = 3
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (1, 2, 3)

_STEPS = 80
_WORDS_PER_STEP = 4096
_TRAINING_CHAIN_WORDS = 32
_MEAN_SPAN_WORDS = 40
_LEARNING_RATE = 0.05
_TRANSITION_RATE = 0.5


class Tokens(NamedTuple):
    """A tokenized batch of texts, limited to words that contain a letter.

    Holds the vocabulary, each token's vocabulary index and byte range, and the token offsets of each text.
    """

    vocabulary: pa.Array
    index: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts, _LETTERS_ONLY)
    vocabulary, index = words.distinct()
    vocabulary = pc.utf8_lower(vocabulary.cast(pa.string()))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)[
            index
        ]
    )
    offsets = np.searchsorted(valid_rows, words.offsets)
    return Tokens(
        vocabulary,
        index[valid_rows],
        words.starts[valid_rows],
        words.lengths[valid_rows],
        offsets,
    )


def _vocabulary_to_words(vocabulary: pa.Array) -> Words:
    data, offsets = text_bytes(vocabulary)
    return Words(data, offsets[:-1], np.diff(offsets), np.arange(len(offsets)))


def _lexicon_slots(words: Words) -> np.ndarray:
    return words.hashes() >> (64 - _LEXICON_BITS)


def _extract_features(
    vocabulary: pa.Array, lexicon: np.ndarray
) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """Return hashed word-level and byte-level features, each as a (feature columns, rows per word) pair."""
    words = _vocabulary_to_words(vocabulary)
    windows = sliding_uint64(words.data)
    ends = words.starts + words.lengths
    slots = _lexicon_slots(words)
    per_word = [slots, lexicon[slots].astype(np.uint64)]
    for size in _AFFIX_BYTES:
        size = np.minimum(words.lengths, size)
        per_word += [
            windows[words.starts] & BYTE_MASKS[size],
            windows[ends - size] & BYTE_MASKS[size],
        ]
    word_windows = (
        windows
        & BYTE_MASKS[
            np.minimum(np.repeat(ends, words.lengths) - np.arange(len(windows)), 8)
        ]
    )
    per_byte = [word_windows & BYTE_MASKS[size] for size in _GRAM_BYTES]
    hashed = [
        (
            splitmix64(values | np.uint64(feature_type << 56)) >> (64 - _FEATURE_BITS)
        ).view(np.int64)
        for feature_type, values in enumerate(per_word + per_byte)
    ]
    return [
        (hashed[: len(per_word)], np.ones_like(words.lengths)),
        (hashed[len(per_word) :], words.lengths),
    ]


def _compute_potentials(
    features: list[tuple[list[np.ndarray], np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    scores = sum(
        group_sums(
            sum(weights.take(column, axis=0) for column in columns),
            sizes_to_offsets(sizes),
        )
        for columns, sizes in features
    )
    return np.exp((scores - scores.max(axis=1, keepdims=True)).clip(-30))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for concatenated chains.

    All chains are processed in lockstep, longest first, so each time step works on one contiguous block of rows.
    """
    starts = sizes_to_offsets(sizes)[np.argsort(-sizes, kind="stable")]
    n_active = np.cumsum(np.bincount(sizes)[:0:-1])[::-1]
    order = starts[concat_ranges(0, n_active)] + sizes_to_group_ids(n_active)
    steps = [
        slice(start, end)
        for start, end in pairwise(sizes_to_offsets(n_active).tolist())
    ]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(steps)
    ]

    exp_transitions = np.exp(transitions)
    potentials = potentials.take(order, axis=0)
    forward = _normalize_rows(potentials)
    backward = np.ones_like(potentials)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in step_pairs:
        forward[curr] = _normalize_rows(
            forward[prev] @ exp_transitions * potentials[curr]
        )
    for prev, curr in reversed(step_pairs):
        weighted_backward = backward[curr] * potentials[curr]
        message = weighted_backward @ exp_transitions.T
        normalizer = np.einsum("wl,wl->w", forward[prev], message)[:, None]
        backward[prev] = message / normalizer
        expected += (forward[prev] / normalizer).T @ weighted_backward
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(inverse_order, axis=0), expected * exp_transitions


def chain_sizes(word_counts: np.ndarray, max_words: int = CHAIN_WORDS) -> np.ndarray:
    """Return the sizes that split each text as evenly as possible into the fewest chains of up to `max_words` words."""
    n_chains = -(-word_counts // max_words)
    text_ids = sizes_to_group_ids(n_chains)
    chain_index = concat_ranges(0, n_chains)
    return (word_counts[text_ids] + chain_index) // n_chains[text_ids]


class LanguageModel(NamedTuple):
    """`lexicon` maps a word hash to its dominant language (1-based); `weights` has one row per hashed feature."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its context."""
        potentials = _compute_potentials(
            _extract_features(tokens.vocabulary, self.lexicon), self.weights
        ).take(tokens.index, axis=0)
        return forward_backward(
            potentials, self.transitions, chain_sizes(np.diff(tokens.offsets))
        )[0]


def _build_lexicon(tokens: Tokens, labels: np.ndarray, n_languages: int) -> np.ndarray:
    """Build a hashed lookup table of the words that occur frequently and predominantly in one language."""
    pairs, counts = np.unique(
        tokens.index.astype(np.int64) * n_languages + labels, return_counts=True
    )
    word, label = np.divmod(pairs, max(n_languages, 1))
    is_dominant = (counts >= _LEXICON_MIN_COUNT) & (
        counts > 0.75 * np.bincount(tokens.index)[word]
    )
    lexicon = np.zeros(1 << _LEXICON_BITS, np.uint16)
    lexicon[
        _lexicon_slots(_vocabulary_to_words(tokens.vocabulary))[word[is_dominant]]
    ] = (label[is_dominant] + 1)
    return lexicon


def fit(texts: pa.Array, langs: list[str], seed: int = 0) -> LanguageModel:
    """Maximize the conditional likelihood with AdaGrad on chains of concatenated spans from the labelled texts.

    Labels are per document, so language switches are learned from the span boundaries. Languages are sampled uniformly.
    """
    tokens = tokenize(texts)
    word_counts = np.diff(tokens.offsets)
    languages, text_labels = np.unique(
        np.array(langs, object)[word_counts > 0], return_inverse=True
    )
    labels = np.repeat(text_labels, word_counts[word_counts > 0])
    weights = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages),) * 2, np.float32)
    model = LanguageModel(
        tuple(languages),
        _build_lexicon(tokens, labels, len(languages)),
        weights,
        transitions,
    )
    if len(languages) < 2:
        return model

    rng = np.random.default_rng(seed)
    by_language = tokens.index[np.argsort(labels, kind="stable")]
    totals = np.bincount(labels)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    for _ in range(_STEPS * -(-len(languages) // 8)):
        span_lengths = rng.geometric(
            1 / _MEAN_SPAN_WORDS, _WORDS_PER_STEP // _MEAN_SPAN_WORDS
        )
        targets = np.repeat(
            rng.integers(len(languages), size=len(span_lengths)), span_lengths
        )
        positions = (
            concat_ranges(rng.integers(1 << 40, size=len(span_lengths)), span_lengths)
            % totals[targets]
        )
        vocab_ids, index = np.unique(
            by_language[sizes_to_offsets(totals)[targets] + positions],
            return_inverse=True,
        )
        features = _extract_features(tokens.vocabulary.take(vocab_ids), model.lexicon)
        sizes = chain_sizes(np.array([len(targets)]), _TRAINING_CHAIN_WORDS)
        marginals, expected = forward_backward(
            _compute_potentials(features, weights)[index], transitions, sizes
        )

        errors = np.zeros((len(vocab_ids), len(languages)))
        np.add.at(errors, index, np.eye(len(languages))[targets] - marginals)
        feature_ids = np.concatenate(
            [column for columns, _ in features for column in columns]
        )
        word_ids = np.concatenate(
            [
                np.tile(sizes_to_group_ids(n_rows), len(columns))
                for columns, n_rows in features
            ]
        )
        active_ids = np.flatnonzero(np.bincount(feature_ids))
        gradient = np.stack(
            [
                np.bincount(feature_ids, error[word_ids])[active_ids]
                for error in errors.T
            ],
            axis=1,
        )
        weight_sq_grads[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_ids])
        )

        transition_ends = np.flatnonzero(concat_ranges(0, sizes))
        np.subtract.at(
            expected, (targets[transition_ends - 1], targets[transition_ends]), 1
        )
        transition_sq_grads += expected**2
        transitions -= _TRANSITION_RATE * expected / np.sqrt(transition_sq_grads)
    return model
