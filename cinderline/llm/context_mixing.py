"""A bitwise context-mixing model of text (Mahoney, 2005).

Each bit is predicted from its counts under several hashed contexts: the last one to four bytes, and the current word
prefix. A mixer sums the predictions' logits, with weights selected by the frequency of the longest contexts. A second
stage refines the result, with weights selected by the preceding bits of the byte and the mixed prediction itself.
Both stages are trained online.

An event is a byte with all its contexts, packed into 64 bits. From the least significant byte, it holds the four
preceding bytes, the byte itself, and a 24-bit hash of the word prefix. Identical events are deduplicated for counting
and prediction.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cinderline.llm.arrays import sliding_uint64, splitmix64
from cinderline.llm.texts import BYTE_MASKS, LOWER_CASE, SPACE, text_bytes

END_OF_TEXT = 0x0A

# Bitmasks that select each predictor's context from an event: orders one to four, then the word prefix.
_CONTEXT_MASKS = (0xFF000000, 0xFFFF0000, 0xFFFFFF00, 0xFFFFFFFF, 0xFFFFFF00_FF000000)
TABLE_BITS = (17, 19, 20, 20, 22)

_ORDER = 4
_COUNT_LEVELS = 16
_LOGIT_LEVELS = 8
_PRIOR_COUNT = 0.2
_MAX_LOGIT = 14
_MAX_STEP_SIZE = 0.1
_LETTER_CODES = splitmix64(np.arange(1 << 12)).astype(np.uint32)


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the per-text offsets.

    Each text is normalized to its words, with A-Z lowercased and one space after each, then an end-of-text marker.
    """
    data, offsets = text_bytes(texts)
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(LOWER_CASE), np.uint8),
        offsets[1:].repeat(2),
        SPACE,
    )
    in_word = padded != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    end_positions = offsets[1:] + 2 * np.arange(1, len(offsets)) - 1
    padded[end_positions], keep_mask[end_positions] = END_OF_TEXT, True
    stream = padded[keep_mask]
    offsets = np.append(0, np.flatnonzero(stream == END_OF_TEXT) + 1)

    word_offsets = np.append(
        0, np.flatnonzero((stream == SPACE) | (stream == END_OF_TEXT)) + 1
    )
    word_start = np.repeat(word_offsets[:-1], np.diff(word_offsets))
    byte_hashes = _LETTER_CODES[
        (np.arange(len(stream)) - word_start & 15) << 8 | stream
    ]
    prefix_sums = np.cumsum(byte_hashes, dtype=np.uint32) - byte_hashes
    events = (
        sliding_uint64(np.append(np.zeros(_ORDER, np.uint8), stream))[: len(stream)]
        & BYTE_MASKS[_ORDER + 1]
    )
    events |= (prefix_sums - prefix_sums[word_start]).astype(np.uint64) << 40
    for position in range(_ORDER):
        events[offsets[:-1][np.diff(offsets) > position] + position] &= ~BYTE_MASKS[
            _ORDER - position
        ]
    return events, offsets


class EventBits(NamedTuple):
    """Per-bit data for a batch of events, with eight bits per event.

    `value` is the bit, `node` is the byte's preceding bits prefixed with a 1, and `slots` indexes the count table.
    """

    value: np.ndarray
    node: np.ndarray
    slots: np.ndarray


def table_size(table_bits: tuple[int, ...]) -> int:
    return sum((1 << bits) + 256 for bits in table_bits)


def extract_event_bits(events: np.ndarray, table_bits: tuple[int, ...]) -> EventBits:
    bit_prefixes = (
        (events >> 32 & 0xFF | 0x100).astype(np.int64) >> np.arange(7, -1, -1)[:, None]
    ).reshape(-1)
    slots = np.empty((len(_CONTEXT_MASKS), 8, len(events)), np.int64)
    for index, (mask, bits) in enumerate(zip(_CONTEXT_MASKS, table_bits, strict=True)):
        slots[index] = (splitmix64(events & np.uint64(mask)) >> (64 - bits)).view(
            np.int64
        ) + table_size(table_bits[:index])
    slots = slots.reshape(len(_CONTEXT_MASKS), -1)
    slots += bit_prefixes >> 1
    return EventBits(bit_prefixes & 1, bit_prefixes >> 1, slots)


def count_bits(counts: np.ndarray, bits: EventBits, frequencies: np.ndarray) -> None:
    """Add events, weighted by `frequencies`, to `counts` in place. Each row counts one slot's zeros and ones."""
    for slots in bits.slots:
        np.add.at(
            counts.reshape(-1),
            2 * slots + bits.value,
            np.tile(frequencies.astype(counts.dtype), 8),
        )


class GatedMixer:
    """A set of logistic regressions trained with online Newton steps. A gate selects one model for each bit."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.curvature = np.tile(8 * np.eye(weights.shape[1]), (len(weights), 1, 1))

    def logits(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        mixed_logits = sum(
            row * weights.take(gates)
            for row, weights in zip(inputs, self.weights.T, strict=True)
        )
        return mixed_logits.clip(-_MAX_LOGIT, _MAX_LOGIT)

    def learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        labels: np.ndarray,
        frequencies: np.ndarray,
    ) -> np.ndarray:
        """Update the selected weights with one Newton step and return the logits predicted before the update."""
        logits = self.logits(inputs, gates)
        probs = 1 / (1 + np.exp(-logits))
        errors = labels - probs
        # Floor the curvature at the squared error so that confident mispredictions do not make the step overshoot.
        weighted_inputs = inputs * (
            frequencies * np.maximum(probs * (1 - probs), errors**2)
        )
        for row, col in zip(*np.triu_indices(len(inputs)), strict=True):
            self.curvature[:, row, col] += np.bincount(
                gates, weighted_inputs[row] * inputs[col], len(self.weights)
            )
            self.curvature[:, col, row] = self.curvature[:, row, col]
        active_gates = np.flatnonzero(np.bincount(gates))
        gradient = np.stack(
            [
                np.bincount(gates, row * frequencies * errors)[active_gates]
                for row in inputs
            ],
            axis=1,
        )
        steps = np.linalg.solve(self.curvature[active_gates], gradient[..., None])[
            ..., 0
        ]
        self.weights[active_gates] += steps / np.maximum(
            np.abs(steps).max(axis=1, keepdims=True) / _MAX_STEP_SIZE, 1
        )
        return logits


def initial_weights() -> list[np.ndarray]:
    """Return the initial weights: uniform over the predictors for the mixer, and the identity for the refiner."""
    return [
        np.full((_COUNT_LEVELS**2, len(_CONTEXT_MASKS)), 0.22),
        np.tile([1.0, 0.0], (256 * _LOGIT_LEVELS, 1)),
    ]


class Predictor:
    def __init__(
        self, counts: np.ndarray, table_bits: tuple[int, ...], weights: list[np.ndarray]
    ):
        self.counts, self.table_bits = counts, table_bits
        self.mixer, self.refiner = map(GatedMixer, weights)

    def _evidence(
        self, bits: EventBits, leave_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        slot_counts = self.counts.take(bits.slots, axis=0)
        zero_counts = slot_counts[..., 0] + _PRIOR_COUNT
        one_counts = slot_counts[..., 1] + _PRIOR_COUNT
        if leave_out:
            zero_counts = zero_counts - (bits.value == 0)
            one_counts = one_counts - (bits.value == 1)
        count_levels = (
            np.log(zero_counts[-2:] + one_counts[-2:] + 1)
            .astype(np.int64)
            .clip(max=_COUNT_LEVELS - 1)
        )
        return (
            np.log(one_counts / zero_counts),
            count_levels[0] * _COUNT_LEVELS + count_levels[1],
        )

    @staticmethod
    def _mixed_evidence(
        bits: EventBits, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logit_levels = (
            (logits / 2 + _LOGIT_LEVELS / 2).clip(0, _LOGIT_LEVELS - 1).astype(np.int64)
        )
        return (
            np.stack([logits, np.ones_like(logits)]),
            bits.node * _LOGIT_LEVELS + logit_levels,
        )

    def learn(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        """Run one online training step with leave-one-out predictions. The events must already be in the counts."""
        bits = extract_event_bits(events, self.table_bits)
        frequencies = np.tile(frequencies, 8)
        logits = self.mixer.learn(
            *self._evidence(bits, leave_out=True), bits.value, frequencies
        )
        self.refiner.learn(*self._mixed_evidence(bits, logits), bits.value, frequencies)

    def cost(self, events: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode each event's byte."""
        bits = extract_event_bits(events, self.table_bits)
        logits = self.mixer.logits(*self._evidence(bits, leave_out=False))
        error_logits = self.refiner.logits(*self._mixed_evidence(bits, logits)) * (
            1 - 2 * bits.value
        ).astype(np.float32)
        return np.log1p(np.exp(error_logits)).reshape(8, -1).sum(
            axis=0, dtype=np.float64
        ) / np.log(2)
