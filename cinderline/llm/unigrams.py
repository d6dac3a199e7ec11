"""Baseline language model: a smoothed unigram model built from exact corpus word counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.llm.arrays import coalesce_batches, group_sums, list_array
from cinderline.llm.memory import release_memory, with_memory_release
from cinderline.llm.tables import store
from cinderline.llm.texts import slice_bounds, slice_batches, split_words
from cinderline.operators.joins import lookup

_SMOOTHING = 0.5
_COMMON_WORD_BYTES = 24
_COMBINER_WORDS = 1_000_000
_SLICE_BYTES = 1 << 22


class UnigramModel(NamedTuple):
    """Unigram counts: frequent words in `common`, a size-bounded Arrow table, and other training words in `rare`."""

    common: pa.Table
    rare: DataFrame
    ends: int
    tokens: int
    distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        vocabulary, word_ids = words.distinct()
        train_counts = np.bincount(
            word_ids[np.repeat(is_training, np.diff(words.offsets))],
            minlength=len(vocabulary),
        )
        # The empty string represents the end-of-text token.
        columns = {
            "word": pa.concat_arrays([vocabulary, pa.array([b""])]),
            "uses": np.append(np.bincount(word_ids), len(batch)),
            "count": np.append(train_counts, is_training.sum()),
        }
        return pa.record_batch(columns)

    for batch in coalesce_batches(
        map(count_batch, slice_batches(batches)), _COMBINER_WORDS
    ):
        sums = (
            pa.table(batch)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum"), ("count", "sum")])
        )
        yield from sums.rename_columns(
            {"uses_sum": "uses", "count_sum": "count"}
        ).to_batches()


def count_unigrams(
    documents: DataFrame, is_training: Column, max_common_words: int = 400_000
) -> UnigramModel:
    """Count words and one end-of-text token per training row, collecting at most `max_common_words` to the driver."""
    texts = documents.select(
        "text", F.coalesce(is_training, F.lit(False)).alias("training")
    )
    by_word = texts.mapInArrow(
        with_memory_release(_count_words), "word binary, uses long, count long"
    ).groupBy("word")
    level = F.when(
        F.length("word") <= _COMMON_WORD_BYTES, F.floor(4 * F.log2(F.sum("uses")))
    ).otherwise(-1)
    word_counts = store(
        by_word.agg(F.sum("count").alias("count"), level.alias("level"))
    )
    histogram = word_counts.groupBy("level").agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.count_if(F.col("count") > 0).alias("distinct"),
        F.sum(F.when(F.length("word") == 0, F.col("count")).otherwise(0)).alias("ends"),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    free_slots = max_common_words - np.cumsum([row.words for row in histogram])
    max_rare_level = max(
        [
            -1,
            *(
                row.level
                for row, slots in zip(histogram, free_slots, strict=True)
                if slots < 0
            ),
        ]
    )
    return UnigramModel(
        word_counts.filter(F.col("level") > max_rare_level)
        .select("word", "count")
        .toArrow()
        .combine_chunks(),
        word_counts.filter(
            (F.col("level") <= max_rare_level) & (F.col("count") > 0)
        ).select("word", "count"),
        *(
            sum(row[name] for row in histogram)
            for name in ("ends", "tokens", "distinct")
        ),
    )


def score_unigrams(
    documents: DataFrame, model: UnigramModel, *passthrough_columns: Column | str
) -> DataFrame:
    """Score each row, returning `passthrough_columns`, `n_tokens`, `n_known` and `base_score` (log10 probability).

    `n_known` counts the tokens seen in training. Common words are looked up in a broadcast table. Only rare words are
    shuffled, so the join has no hot keys.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model.common)
    eos_count = model.ends

    def score_common_words(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        vocabulary, word_ids = words.distinct()
        counts = (
            broadcast.value["count"]
            .take(pc.index_in(vocabulary, broadcast.value["word"]))
            .fill_null(-1)
            .to_numpy()
        )
        log_counts = np.log10(np.where(counts >= 0, counts + _SMOOTHING, 1))
        rare_indices = np.flatnonzero((counts < 0)[word_ids])
        columns = {
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": group_sums((counts > 0)[word_ids], words.offsets, np.int64)
            + (eos_count > 0),
            "logs": group_sums(log_counts[word_ids], words.offsets)
            + np.log10(eos_count + _SMOOTHING),
            "rare": list_array(
                vocabulary.take(word_ids[rare_indices]),
                np.searchsorted(rare_indices, words.offsets),
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf("n_tokens long, n_known long, logs double, rare array<binary>")
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.concat_arrays(
            [
                score_common_words(texts[rows])
                for rows in slice_bounds(texts, _SLICE_BYTES)
            ]
        )
        release_memory()
        return scores

    scored = documents.select(
        F.struct(*passthrough_columns).alias("carried"), score("text").alias("common")
    )
    common_scores = store(
        scored.select(
            F.monotonically_increasing_id().alias("row_id"), "carried", "common.*"
        )
    )
    rare_counts = lookup(
        common_scores.select("row_id", F.explode("rare").alias("word")),
        model.rare,
        ["word"],
    )
    rare_gain = F.sum(F.log10(F.col("count") / _SMOOTHING + 1))
    rare_scores = rare_counts.groupBy("row_id").agg(
        F.count("*").alias("rare_known"), rare_gain.alias("rare_gain")
    )
    log_numerator = (
        F.col("logs")
        + F.size("rare") * float(np.log10(_SMOOTHING))
        + F.coalesce("rare_gain", F.lit(0.0))
    )
    log_denominator = float(np.log10(model.tokens + _SMOOTHING * (model.distinct + 1)))
    return common_scores.join(rare_scores, "row_id", "left").select(
        "carried.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_numerator - F.col("n_tokens") * log_denominator).alias("base_score"),
    )
