"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinderline.llm.arrays import (
    group_sums,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from cinderline.llm.memory import release_memory, with_memory_release
from cinderline.llm.texts import KEEP_CASE, slice_batches, split_words

_REMEMBERED_WORDS = 1_500_000
_MAX_CACHED_IDS = 12_000_000
_SPLITS_PER_TASK = 8
_WHITESPACE_PROBE = " Two  words,\tit's 42\nNAÏVE\r\n(end) .\v-\f1 "


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the vocabularies"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A tokenizer for text columns. Caches token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = np.array_equal(
            self._ids([_WHITESPACE_PROBE])[0], self._ids(_WHITESPACE_PROBE.split())[0]
        )
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, "<u4")
        self.sizes = np.empty(0, np.int32)

    def _ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, "<u4")], []
        for batch in batched(texts, 4096):
            encoded = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            sizes += map(len, encoded)
        return np.concatenate(ids), np.array(sizes, np.int32)

    def _remember(self, vocabularies: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache new words, and return the cache indices for each vocabulary.

        The earliest entries, which include the frequent words, are never evicted. Entries beyond the cache limits
        are evicted on the next call.
        """
        num_retained = min(
            _REMEMBERED_WORDS, np.searchsorted(np.cumsum(self.sizes), _MAX_CACHED_IDS)
        )
        # Build the hash table from this batch's words only, and probe it with the much larger cache.
        batch_words = pa.concat_arrays(vocabularies).dictionary_encode()
        cache_to_batch = (
            pc.index_in(self.words[:num_retained], batch_words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        release_memory()
        cache_indices = np.full(len(batch_words.dictionary), -1, np.int32)
        cache_indices[cache_to_batch[cache_to_batch >= 0]] = np.flatnonzero(
            cache_to_batch >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = num_retained + np.arange(len(cache_misses))
        new_words = batch_words.dictionary.take(cache_misses)
        ids, sizes = self._ids(new_words.cast(pa.string()).to_pylist())
        self.words = pa.concat_arrays([self.words[:num_retained], new_words])
        self.ids = np.concatenate([self.ids[: self.sizes[:num_retained].sum()], ids])
        self.sizes = np.concatenate([self.sizes[:num_retained], sizes])
        return np.split(
            cache_indices[batch_words.indices.to_numpy()],
            np.cumsum([len(words) for words in vocabularies[:-1]]),
        )

    def encode(
        self, columns: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each column."""
        if not (self.by_word and columns):
            yield from (self._ids(texts.fill_null("").to_pylist()) for texts in columns)
            return
        column_words = [
            (*words.distinct(), words.offsets)
            for words in (split_words(texts, KEEP_CASE) for texts in columns)
        ]
        column_cache_indices = self._remember(
            [vocabulary for vocabulary, _, _ in column_words]
        )
        starts = sizes_to_offsets(self.sizes)
        for (_, word_ids, offsets), cache_indices in zip(
            column_words, column_cache_indices, strict=True
        ):
            sizes = self.sizes[cache_indices][word_ids]
            yield self.ids[
                concat_ranges(starts[cache_indices][word_ids], sizes)
            ], group_sums(sizes, offsets, np.int64)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = sizes_to_group_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths * ids.itemsize)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids` (packed
    little-endian 32-bit integers). Rows are encoded independently, including duplicates and rows with a null id. A
    null or empty text produces one piece containing only `eos_id`. Other columns are ignored. `tokenizer_file` only
    needs to be readable on the driver.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            chunks = list(slice_batches([batch]))
            for chunk, (ids, sizes) in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                yield _split_into_pieces(
                    chunk["doc_id"],
                    np.insert(ids, np.cumsum(sizes), eos_id),
                    sizes + np.int64(1),
                    capacity,
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Fewer, larger tasks improve the word cache hit rate.
    num_partitions = max(
        sc.defaultParallelism, texts.rdd.getNumPartitions() // _SPLITS_PER_TASK
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.coalesce(num_partitions).mapInArrow(
        with_memory_release(tokenize), schema
    )
