"""Latent semantic analysis of passages using a distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix has one row per corpus passage and one column per hashed term. It is never materialized: one pass
multiplies it by a sparse random matrix to find a basis, and a second projects it onto that basis. The product stays
distributed, split into stripes of terms; only its small Gram matrix and the final half-precision basis are collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinderline.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from cinderline.llm.memory import with_memory_release
from cinderline.llm.sums import (
    STRIPE_SCHEMA,
    collect_stripes,
    iter_stripes,
    sum_over_tasks,
    aggregate_stripes,
)
from cinderline.llm.tables import store
from cinderline.llm.texts import SPACE, slice_batches, split_words
from cinderline.sources.scratch import drop_materialized

SLICE_BYTES = 1 << 18
PASSAGE_WORDS = 32

_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_OVERSAMPLING = 8
_SIGNS_PER_ROW = 2
_TERMS_PER_CHUNK = 1024


class Terms(NamedTuple):
    """The 64-bit word hashes for a batch of texts, with each text's offset into them."""

    hashes: np.ndarray
    offsets: np.ndarray

    def rows(
        self, width: int, columns: int, echoes: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed term IDs in rows of `width`, and each text's row offset. A text's last row is padded with 0.

        Unless `echoes` is set, a term repeated within `PASSAGE_WORDS` words in the same text is also replaced with 0.
        This damps term frequencies so that a heavily repeated word does not dominate.
        """
        counts = np.diff(self.offsets)
        term_ids = ((self.hashes >> 32) * (columns - 1) >> 32).view(np.int64) + 1
        if not echoes:
            sorted_keys = np.sort(term_ids << 32 | np.arange(len(term_ids)))
            text_ids = sizes_to_group_ids(counts)
            repeats = np.flatnonzero(np.diff(sorted_keys) <= PASSAGE_WORDS)
            earlier = sorted_keys[repeats] & 0xFFFFFFFF
            later = sorted_keys[repeats + 1] & 0xFFFFFFFF
            term_ids[later[text_ids[earlier] == text_ids[later]]] = 0
        offsets = sizes_to_offsets(-(-counts // width))
        rows = np.zeros((offsets[-1], width), np.int32)
        rows.reshape(-1)[concat_ranges(offsets[:-1] * width, counts)] = term_ids
        return rows, offsets


def extract_terms(texts: pa.Array) -> Terms:
    """Lowercase the texts, split them into runs of Unicode letters and digits, and hash each word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = split_words(normalized, _ALPHANUMERIC)
    return Terms(words.hashes(), words.offsets)


def embed(rows: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each row as the sum of its term vectors."""
    total = term_vectors.take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        total += term_vectors.take(column, axis=0)
    return total


def _iter_passages(
    batch: pa.RecordBatch, columns: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a batch's passages in chunks of (side, term ID rows), where `side` is 0 for corpus and 1 for focus."""
    for side in (0, 1):
        for chunk in slice_batches(
            [batch.filter(pc.equal(batch["side"], side))], SLICE_BYTES
        ):
            yield side, extract_terms(chunk["text"]).rows(PASSAGE_WORDS, columns)[0]


def _compute_sketch(texts: DataFrame, columns: int, width: int) -> DataFrame:
    """Compute a random projection of the term counts and materialize it as stripes.

    Each term and side has its counts multiplied by a random sign matrix, followed by the number of passages that
    contain the term. Term 0, the padding term, holds the total passage count.
    """

    def add_passages(sketch: np.ndarray, batch: pa.RecordBatch) -> None:
        for side, rows in _iter_passages(batch, columns):
            acc = sketch.T[side]
            rows = np.sort(rows)
            signs_per_row = width if side else _SIGNS_PER_ROW
            doc_freq = np.bincount(
                rows[np.diff(rows, prepend=0) > 0], minlength=columns
            )
            doc_freq[0] = len(rows)
            acc[width] += doc_freq
            hashes = splitmix64(rows).sum(axis=1)
            scale = np.float32(signs_per_row**-0.5)
            for band in np.array_split(np.arange(width), signs_per_row):
                hashes = splitmix64(hashes)
                indices = rows + band[hashes % len(band), None] * columns
                np.add.at(
                    acc.reshape(-1),
                    indices.ravel(),
                    np.where(hashes >> 63, scale, -scale).repeat(PASSAGE_WORDS),
                )

    return store(
        aggregate_stripes(
            texts, add_passages, (columns, width + 1, 2), np.float32, order="F"
        )
    )


def _compute_basis(
    texts: DataFrame, columns: int, width: int, focus_weight: float
) -> tuple[np.ndarray, float]:
    """Return an orthonormal basis of the sketch with each term's row scaled by IDF, and the weight per focus passage."""
    sketch = _compute_sketch(texts, columns, width)
    shape = (columns, width + 1, 2)
    head = sketch.filter("start = 0").collect()
    passage_counts = (
        np.frombuffer(head[0].stripe, np.float32).reshape(-1, 2)[width].tolist()
        if head
        else [0, 0]
    )
    weight = (
        focus_weight * max(passage_counts[0], 1) / max(passage_counts[1], 1)
    ) ** 0.5

    def iter_weighted_stripes(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for start, stripe in iter_stripes(batch, shape, np.float32):
            idf = np.log(
                (sum(passage_counts) + 2)
                / (stripe[:, width].sum(axis=1, keepdims=True) + 1)
            )
            idf[0] *= start > 0
            yield start, idf, idf * (stripe[:, :width] @ [1, weight])

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        gram += sum(rows.T @ rows for _, _, rows in iter_weighted_stripes(batch))

    eigenvalues, axes = np.linalg.eigh(
        sum_over_tasks(sketch, accumulate_gram, (width, width), np.float64)
    )
    axes /= np.sqrt(eigenvalues.clip(1e-10 * max(eigenvalues[-1], 1)))

    def orthonormalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, idf, rows in iter_weighted_stripes(batch):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "stripe": [(idf * rows @ axes).astype(np.float16).tobytes()],
                    }
                )

    basis = collect_stripes(
        sketch.mapInArrow(with_memory_release(orthonormalise), STRIPE_SCHEMA),
        (columns, width),
        np.float16,
    )
    drop_materialized(sketch)
    return basis, weight


def _compute_gram_matrices(texts: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Return the Gram matrices of the corpus and focus passages after projecting them onto the basis."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis)

    def add_passages(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = broadcast_basis.value.astype(np.float32)
        for side, rows in _iter_passages(batch, len(vectors)):
            projected = embed(rows, vectors)
            acc[side] += projected.T @ projected

    grams = sum_over_tasks(
        texts, add_passages, (2, basis.shape[1], basis.shape[1]), np.float64
    )
    broadcast_basis.destroy()
    return grams


def fit_term_vectors(
    corpus: DataFrame,
    focus: DataFrame,
    rank: int = 128,
    columns: int = 1 << 15,
    focus_weight: float = 1.0,
) -> np.ndarray:
    """Fit vectors that project term counts onto the top `rank` singular vectors. Both inputs need a `text` column.

    `focus` holds the query texts. Its passages have a combined weight of `focus_weight` times that of the corpus, so
    they remain distinguishable in the latent space regardless of corpus size. Directions with above-average corpus
    variance are damped; otherwise a passage's language would outweigh its content.
    """
    texts = corpus.selectExpr("text", "0 AS side").union(
        focus.selectExpr("text", "1 AS side")
    )
    basis, weight = _compute_basis(texts, columns, rank + _OVERSAMPLING, focus_weight)
    corpus_gram, focus_gram = _compute_gram_matrices(texts, basis)
    components = np.linalg.eigh(corpus_gram + weight**2 * focus_gram).eigenvectors[
        :, -rank:
    ]
    variances, axes = np.linalg.eigh(components.T @ corpus_gram @ components)
    damping = np.sqrt(np.maximum(variances / max(variances.mean(), 1e-9), 1))
    rotation = components @ axes / damping
    for chunk in np.array_split(basis, -(-columns // _TERMS_PER_CHUNK)):
        chunk[:, :rank] = chunk @ rotation
    return basis[:, :rank].copy()
