"""Benchmark decontamination: detect documents that contain a verbatim or paraphrased benchmark item.

Sliding windows over each document are compared with benchmark passages by cosine similarity in a latent semantic space.
Candidates are then verified by word-level longest common subsequence (LCS) and by whether the item's answer is nearby.
Windows advance in strides of eight words. A single stride with the same SimHash as any 8-gram of a passage is also a
candidate, so 15 consecutive matching words are detected regardless of context. Long items are split into overlapping
passages, so that every such run falls within one passage. Items too short for an LCS ratio use exact matching.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from cinderline.llm.latent_space import (
    SLICE_BYTES,
    Terms,
    embed,
    fit_term_vectors,
    extract_terms,
)
from cinderline.llm.memory import with_memory_release
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.llm.texts import slice_batches
from cinderline.operators.joins import with_join_hint
from cinderline.sources.scratch import drop_materialized

_MATCH_SCHEMA = "doc_id long, item_id long, first_word long, cosine double, lcs_share double, answer_found boolean"
_STRIDE = 8
_SLACK_WORDS = 16
_MAX_PASSAGE_WORDS = 64
_TRAILING_WORDS = 3
_PASSAGES_PER_MATMUL = 512


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding whether a document leaks a passage of a benchmark item.

    A window with a similarity of at least `cosine` is a candidate. It is a leak if its LCS covers `share` of the
    passage's words, or `share_with_answer` when the item's answer is also present. Both cases require at least
    `min_words` matching words. A verbatim match of `run_words` consecutive words is also a leak.

    An item shorter than `min_words` words must match exactly, with its answer nearby. If it has no answer, its last
    three words serve as the answer, provided that at least one word precedes them as a prompt.
    """

    cosine: float = 0.5
    share: float = 0.7
    share_with_answer: float = 0.5
    min_words: int = 8
    run_words: int = 15


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel algorithm (Hyyrö, 2004)."""
    masks: dict[int, int] = {}
    for position, word in enumerate(left):
        masks[word] = masks.get(word, 0) | 1 << position
    row = all_ones = (1 << len(left)) - 1
    for mask in filter(None, map(masks.get, right)):
        row = (row + (row & mask) | row & ~mask) & all_ones
    return len(left) - row.bit_count()


def _longest_aligned_match(query: np.ndarray, words: np.ndarray, start: int) -> int:
    """Return the longest matching run length with `query` aligned to `words` at `start`, which may be out of bounds."""
    positions = np.arange(max(start, 0), min(start + len(query), len(words)))
    mismatches = np.flatnonzero(query[positions - start] != words[positions])
    return int(np.diff(mismatches, prepend=-1, append=len(positions)).max()) - 1


def _get_word_hashes(terms: Terms, row: int) -> np.ndarray:
    return terms.hashes[terms.offsets[row] : terms.offsets[row + 1]]


class _Passages:
    """Index of overlapping benchmark passages, each with its `item` row, unit vector and width in `strides`."""

    def __init__(self, items: Terms, term_vectors: np.ndarray, overlap: int):
        counts = np.diff(items.offsets)
        max_words = max(_MAX_PASSAGE_WORDS, 2 * overlap)
        n_chunks = np.where(
            counts > max_words,
            -(-(counts - overlap) // (max_words - overlap)),
            counts > 0,
        )
        self.item = sizes_to_group_ids(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        low, high = (
            (counts[self.item] - overlap) * i // n_chunks[self.item]
            for i in (chunk_idx, chunk_idx + 1)
        )
        sizes = high - low + overlap
        self.terms = Terms(
            items.hashes[concat_ranges(items.offsets[self.item] + low, sizes)],
            sizes_to_offsets(sizes),
        )
        self.strides = -(-(sizes + _STRIDE // 4) // _STRIDE)
        self.vectors = embed(
            self.terms.rows(max_words, len(term_vectors))[0], term_vectors
        )
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True) + 1e-9

        self._hyperplanes = np.ascontiguousarray(term_vectors[:, -64:])
        rows, _ = self.terms.rows(max_words, len(term_vectors), echoes=True)
        spans = np.maximum(sizes - _STRIDE + 1, 0)
        passage = sizes_to_group_ids(spans)
        start = concat_ranges(0, spans)
        keys = np.empty(spans.sum(), np.uint64)
        for offset in range(spans.max(initial=0)):
            keys[start == offset] = self._directions(
                rows[spans > offset, offset : offset + _STRIDE]
            )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_passage = passage[order]
        self._key_start = start[order]

    def _directions(self, rows: np.ndarray) -> np.ndarray:
        """Compute a 64-bit SimHash per row. Only vectors with a cosine similarity near 1 agree on every bit."""
        return (
            np.packbits(embed(rows, self._hyperplanes) > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )

    def parallel_to(
        self, strides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match strides to passage spans by SimHash and return the stride indices, passage indices and span offsets."""
        keys = self._directions(strides)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        spans = concat_ranges(low, high - low)
        return (
            sizes_to_group_ids(high - low),
            self._key_passage[spans],
            self._key_start[spans],
        )


def _find_candidates(
    docs: Terms, passages: _Passages, term_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield (document, word offset, passage, cosine) for each window similar to a passage or to one of its spans."""
    rows, offsets = docs.rows(_STRIDE, len(term_vectors))
    stride_vectors = embed(rows, term_vectors)
    doc = sizes_to_group_ids(np.diff(offsets))
    position = np.arange(len(rows)) - offsets[doc]
    remaining = offsets[doc + 1] - np.arange(len(rows))
    stride, passage, start = passages.parallel_to(
        docs.rows(_STRIDE, len(term_vectors), echoes=True)[0]
    )
    hits = (
        doc[stride],
        position[stride] * _STRIDE - start,
        passage,
        np.ones(len(stride)),
    )
    yield from set(zip(*(column.tolist() for column in hits), strict=True))

    windows = np.zeros_like(stride_vectors)
    for width in range(1, passages.strides.max(initial=0) + 1):
        shifted = stride_vectors[width - 1 :]
        windows[: len(shifted)] += shifted
        past_doc_end = np.flatnonzero(remaining[: len(shifted)] < width)
        windows[past_doc_end] -= shifted[past_doc_end]
        same_width = np.flatnonzero(passages.strides == width)
        if not len(same_width):
            continue
        norms = np.sqrt(np.einsum("wd,wd->w", windows, windows)) + 1e-3
        norms[(remaining < width) & (position > 0)] = np.inf
        for chunk in np.array_split(
            same_width, -(-len(same_width) // _PASSAGES_PER_MATMUL)
        ):
            products = passages.vectors[chunk] @ windows.T
            passage, window = np.divmod(
                np.flatnonzero(products >= min_cosine * norms), max(len(rows), 1)
            )
            hits = (
                doc[window],
                position[window] * _STRIDE,
                chunk[passage],
                products[passage, window] / norms[window],
            )
            yield from zip(*(column.tolist() for column in hits), strict=True)


def _answers(items: pa.RecordBatch, terms: Terms) -> list[bytes]:
    """Return each answer's word hashes as bytes. Items without one are completion tasks and use their last words."""
    answer_terms = extract_terms(items["answer"])
    return [
        answer_terms.hashes[start:end].tobytes()
        or terms.hashes[low:high][-_TRAILING_WORDS:].tobytes()
        for (start, end), (low, high) in zip(
            pairwise(answer_terms.offsets), pairwise(terms.offsets), strict=True
        )
    ]


class _ShortItemIndex:
    """Exact-match hash index of items shorter than `min_words` words that have both a prompt and an answer."""

    def __init__(self, items: Terms, answers: Terms, min_words: int):
        self._items = items
        self._answers = answers
        counts = np.diff(items.offsets)
        prompt_lengths = counts - np.where(
            np.diff(answers.offsets) > 0, 0, _TRAILING_WORDS
        )
        is_short = (counts < min_words) & (prompt_lengths > 0)
        self._by_size = {}
        for size in np.unique(counts[is_short]).tolist():
            rows = np.flatnonzero(is_short & (counts == size))
            keys = self._run_keys(items.hashes, size)[items.offsets[rows]]
            self._by_size[size] = np.sort(keys), rows[np.argsort(keys)]

    @staticmethod
    def _run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
        keys = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            keys = splitmix64(keys ^ hashes[offset : offset + len(keys)])
        return keys

    def leaks_in(self, docs: Terms) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, word offset) for each exact match with the item's explicit answer, if any, nearby."""
        for size, (keys, rows) in self._by_size.items():
            ngram_keys = self._run_keys(docs.hashes, size)
            low, high = (
                np.searchsorted(keys, ngram_keys, side) for side in ("left", "right")
            )
            positions = sizes_to_group_ids(high - low)
            items = rows[concat_ranges(low, high - low)]
            doc_rows = np.searchsorted(docs.offsets, positions, "right") - 1
            starts = positions - docs.offsets[doc_rows]
            for doc, item, start in zip(
                doc_rows.tolist(), items.tolist(), starts.tolist(), strict=True
            ):
                words, answer, end = (
                    _get_word_hashes(docs, doc),
                    _get_word_hashes(self._answers, item),
                    start + size,
                )
                margin = _STRIDE + _SLACK_WORDS + len(answer)
                contexts = (
                    words[max(start - margin, 0) : start],
                    words[end : end + margin],
                )
                is_exact_match = np.array_equal(
                    words[start:end], _get_word_hashes(self._items, item)
                )
                if is_exact_match and any(
                    answer.tobytes() in context.tobytes() for context in contexts
                ):
                    yield doc, item, start


def _find_leaks_in_batches(
    batches: Iterator[pa.RecordBatch],
    items: pa.RecordBatch,
    term_vectors: np.ndarray,
    thresholds: LeakThresholds,
) -> Iterator[pa.RecordBatch]:
    item_terms = extract_terms(items["text"])
    passages = _Passages(item_terms, term_vectors, thresholds.run_words - 1)
    answers = _answers(items, item_terms)
    short_items = _ShortItemIndex(
        item_terms, extract_terms(items["answer"]), thresholds.min_words
    )
    for batch in slice_batches(batches, SLICE_BYTES):
        docs = extract_terms(batch["text"])
        best = {
            (doc, item): (1.0, True, 1.0, start)
            for doc, item, start in short_items.leaks_in(docs)
        }
        for doc, start, passage, cosine in _find_candidates(
            docs, passages, term_vectors, thresholds.cosine
        ):
            query = _get_word_hashes(passages.terms, passage)
            words, item = _get_word_hashes(docs, doc), int(passages.item[passage])
            low = max(start - _SLACK_WORDS, 0)
            high = start + len(query) + _STRIDE + _SLACK_WORDS
            lcs = lcs_length(query.tolist(), words[low:high].tolist())
            has_answer = (
                answers[item]
                in words[low : high + len(answers[item]) // words.itemsize].tobytes()
            )
            min_share = thresholds.share_with_answer if has_answer else thresholds.share
            quoted = (
                lcs >= thresholds.run_words
                and _longest_aligned_match(query, words, start) >= thresholds.run_words
            )
            if quoted or lcs >= max(min_share * len(query), thresholds.min_words):
                match = (lcs / len(query), has_answer, cosine, max(start, 0))
                best[doc, item] = max(best.get((doc, item), match), match)
        if best:
            (doc, item), (share, has_answer, cosine, start) = zip(
                *best, strict=True
            ), zip(*best.values(), strict=True)
            columns = [
                batch["doc_id"].take(doc),
                items["item_id"].take(item),
                start,
                cosine,
                share,
                has_answer,
            ]
            yield pa.record_batch(
                columns,
                [
                    "doc_id",
                    "item_id",
                    "first_word",
                    "cosine",
                    "lcs_share",
                    "answer_found",
                ],
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Return a materialized table with the best match for each document and each benchmark item it leaks.

    `benchmark` has `item_id`, `text` and, optionally, `answer`. It is split into blocks of about `block_bytes`, each
    broadcast for one pass over the documents. The output has `doc_id`, `item_id` and the match's `first_word`,
    `cosine`, `lcs_share` and `answer_found`. Null and empty texts never match. Duplicate documents are matched
    separately, benchmark items are deduplicated, and other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    text = F.make_valid_utf8("text").alias("text")
    answer = F.make_valid_utf8("answer") if "answer" in benchmark.columns else F.lit("")
    items = store(
        benchmark.select(
            F.col("item_id").cast("long"), text, answer.alias("answer")
        ).distinct()
    )
    texts = documents.select(F.col("doc_id").cast("long"), text)
    term_vectors = sc.broadcast(fit_term_vectors(texts, items))

    def find_block_leaks(block: DataFrame) -> DataFrame:
        block_bc = sc.broadcast(block.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_batch = pa.record_batch(
                [col.combine_chunks() for col in block_bc.value],
                block_bc.value.column_names,
            )
            return _find_leaks_in_batches(
                batches, item_batch, term_vectors.value.astype(np.float32), thresholds
            )

        matches = store(
            texts.mapInArrow(with_memory_release(search_partition), _MATCH_SCHEMA)
        )
        block_bc.destroy()
        return matches

    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 256)
        ).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    leaks = [
        find_block_leaks(items.filter(F.pmod(F.xxhash64(*items), n_blocks) == block))
        for block in range(n_blocks)
    ]
    term_vectors.destroy()
    drop_materialized(items)
    return reduce(DataFrame.union, leaks)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Filter out documents that leak a benchmark item. Rows sharing an id, even null, are kept or dropped together."""
    leak_ids = store(
        find_leaks(documents, benchmark, thresholds).select("doc_id").distinct()
    )
    return documents.join(
        with_join_hint(leak_ids),
        documents["doc_id"].eqNullSafe(leak_ids["doc_id"]),
        "left_anti",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, number of leaked benchmark items and best match."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        ensure_parallelism(documents), read_table(spark, data_dir, "benchmark")
    )
    best = F.max(
        F.struct(
            "lcs_share", "answer_found", "item_id", F.round("cosine", 3).alias("cosine")
        )
    ).alias("best")
    summary = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), best)
    n_items = F.coalesce("n_items", F.lit(0))
    return (
        documents.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            (n_items > 0).alias("contaminated"),
            n_items.alias("n_items"),
            "best.*",
        )
    )
