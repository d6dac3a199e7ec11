"""Score document predictability with a context-mixing model of the corpus; junk text takes more bits to encode."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm import context_mixing
from cinderline.llm.arrays import coalesce_batches, group_sums, run_offsets
from cinderline.llm.context_mixing import TABLE_BITS, Predictor, extract_events
from cinderline.llm.memory import release_memory, with_memory_release
from cinderline.llm.sums import sum_over_tasks
from cinderline.llm.tables import (
    in_held_out_fold,
    read_table,
    ensure_parallelism,
    store,
)
from cinderline.llm.texts import slice_bounds, slice_batches
from cinderline.llm.unigrams import count_unigrams, score_unigrams
from cinderline.sources.scratch import drop_materialized

_SLICE_BYTES = 1 << 18
_COMBINER_BYTES = 1 << 22
_COMBINER_EVENTS = 2_000_000
_EVENTS_PER_CHUNK = 2048
_EVENTS_PER_STREAM = 2_000_000
_MIN_STEPS = 64


class BroadcastCounts:
    """The bit count table, broadcast in compressed form because every worker keeps a copy on disk."""

    def __init__(self, spark: SparkSession, counts: np.ndarray):
        self._bytes = counts.nbytes
        self._packed = spark.sparkContext.broadcast(
            pa.compress(counts, "zstd", asbytes=True)
        )

    @property
    def value(self) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(self._packed.value, self._bytes, "zstd"), np.float32
        ).reshape(-1, 2)


class MixingModel(NamedTuple):
    """A trained model: broadcast bit `counts`, sized by `table_bits`, and the mixer and refiner `weights`."""

    counts: BroadcastCounts
    table_bits: tuple[int, ...]
    weights: list[np.ndarray]


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        events = np.concatenate(
            [
                extract_events(chunk["text"])[0]
                for chunk in slice_batches([batch], _SLICE_BYTES)
            ]
        )
        events.sort()
        offsets = run_offsets(events)
        return pa.record_batch(
            {"event": events[offsets[:-1]].view(np.int64), "times": np.diff(offsets)}
        )

    for batch in coalesce_batches(
        map(count_batch, slice_batches(batches, _COMBINER_BYTES)), _COMBINER_EVENTS
    ):
        event_counts = (
            pa.table(batch)
            .group_by("event", use_threads=False)
            .aggregate([("times", "sum")])
        )
        yield from event_counts.rename_columns({"times_sum": "times"}).to_batches()


def _iter_minibatches(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    events = batch["event"].to_numpy().view(np.uint64)
    frequencies = batch["times"].to_numpy()
    return (
        (events[start : start + size], frequencies[start : start + size])
        for start in range(0, len(batch), size)
    )


def _learn_weights(
    events: DataFrame, counts: BroadcastCounts, table_bits: tuple[int, ...]
) -> list[np.ndarray]:
    """Train online on each shuffled partition of the events, then average the weights across partitions.

    Each gate's weights are averaged in proportion to the curvature it accumulated in each partition.
    """
    num_events = events.count()
    minibatch_size = min(_EVENTS_PER_CHUNK, num_events // _MIN_STEPS + 1)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(
            counts.value, table_bits, context_mixing.initial_weights()
        )
        mixers = (predictor.mixer, predictor.refiner)
        priors = [mixer.curvature[:, 0, 0].copy() for mixer in mixers]
        for batch in batches:
            for minibatch, frequencies in _iter_minibatches(batch, minibatch_size):
                predictor.learn(minibatch, frequencies)
        for stage, (mixer, prior) in enumerate(zip(mixers, priors, strict=True)):
            curvature_delta = np.repeat(
                mixer.curvature[:, 0, 0] - prior, mixer.weights.shape[1]
            )
            indices = np.flatnonzero(curvature_delta > 0)
            columns = [
                np.full(len(indices), stage),
                indices,
                mixer.weights.ravel()[indices],
                curvature_delta[indices],
            ]
            yield pa.record_batch(columns, ["stage", "place", "weight", "seen"])

    shuffled = events.repartition(
        num_events // _EVENTS_PER_STREAM + 2, "event"
    ).sortWithinPartitions(F.xxhash64("event"))
    partition_weights = shuffled.mapInArrow(
        with_memory_release(train_partition),
        "stage long, place long, weight float, seen double",
    )
    weights = context_mixing.initial_weights()
    for stage, index, mean in (
        partition_weights.groupBy("stage", "place")
        .agg(F.expr("sum(weight * seen) / sum(seen)"))
        .collect()
    ):
        weights[stage].reshape(-1)[index] = mean
    return weights


def train_mixing_model(
    documents: DataFrame, table_bits: tuple[int, ...] = TABLE_BITS
) -> MixingModel:
    """Train a context-mixing model on every byte of the `text` column, treating null as empty.

    Each predictor's table takes 8 * 2**bits bytes. Identical events are aggregated within and then across tasks, so
    frequent text costs no more to train on than rare text. On empty input, the model predicts 0.5 for every bit.
    """
    partial_counts = documents.select("text").mapInArrow(
        with_memory_release(_count_events), "event long, times long"
    )
    events = store(partial_counts.groupBy("event").agg(F.sum("times").alias("times")))

    def add_events(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for minibatch, frequencies in _iter_minibatches(batch, _EVENTS_PER_CHUNK):
            context_mixing.count_bits(
                counts,
                context_mixing.extract_event_bits(minibatch, table_bits),
                frequencies,
            )

    shape = (context_mixing.table_size(table_bits), 2)
    counts = BroadcastCounts(
        documents.sparkSession, sum_over_tasks(events, add_events, shape, np.float32)
    )
    weights = _learn_weights(events, counts, table_bits)
    drop_materialized(events)
    return MixingModel(counts, table_bits, weights)


def _compute_encoded_sizes(predictor: Predictor, texts: pa.Array) -> pa.StructArray:
    events, offsets = zip(
        *(extract_events(texts[rows]) for rows in slice_bounds(texts, _SLICE_BYTES)),
        strict=True,
    )
    encoded = pa.chunked_array(events).dictionary_encode().chunks
    del events
    release_memory()
    distinct_events = encoded[-1].dictionary.to_numpy()
    split_points = [
        *range(0, len(distinct_events), _EVENTS_PER_CHUNK),
        len(distinct_events),
    ]
    costs = np.concatenate(
        [
            predictor.cost(distinct_events[start:end])
            for start, end in pairwise(split_points)
        ]
    )
    chunks = zip(encoded, offsets, strict=True)
    bits = np.concatenate(
        [
            group_sums(costs[chunk.indices.to_numpy()], bounds)
            for chunk, bounds in chunks
        ]
    )
    sizes = np.concatenate([np.diff(bounds) for bounds in offsets])
    return pa.StructArray.from_arrays([bits, bits / sizes], ["bits", "bits_per_byte"])


def encoded_size(text: Column, model: MixingModel) -> Column:
    """Return a struct of the `bits` and `bits_per_byte` needed to encode a text, including its end-of-text marker.

    A null or empty text encodes only the marker. The result depends only on the text, so duplicates score the same.
    """

    def compute_sizes(texts: pa.Array) -> pa.Array:
        predictor = Predictor(model.counts.value, model.table_bits, model.weights)
        chunks = (texts[rows] for rows in slice_bounds(texts, _COMBINER_BYTES))
        return pa.concat_arrays(
            [_compute_encoded_sizes(predictor, chunk) for chunk in chunks]
        )

    @F.arrow_udf("bits double, bits_per_byte double")
    def measure(texts: pa.Array) -> pa.Array:
        sizes = compute_sizes(texts)
        release_memory()
        return sizes

    return measure(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the mixing model (`score`) and a unigram model (`base_score`).

    Both models are trained on all documents except the 20% marked `held_out`; `train_tokens` is the training token
    count. Each row is scored independently, regardless of its id. Columns other than `doc_id` and `text` are ignored.
    """
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    held_out = in_held_out_fold(5)
    unigrams = count_unigrams(documents, ~held_out)
    size = encoded_size(F.col("text"), train_mixing_model(documents.filter(~held_out)))
    return score_unigrams(
        documents, unigrams, "doc_id", held_out.alias("held_out"), size.alias("size")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("size.bits") * -float(np.log10(2))).alias("score"),
        "size.bits_per_byte",
    )
