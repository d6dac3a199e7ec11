"""Exact substring deduplication with suffix arrays (Lee et al., 2022): remove every long passage that is duplicated.

The corpus is sharded by content: windows that could match share an anchor (see `anchors`), and each anchor maps to one
shard. The per-shard suffix arrays, built by external induced sorting, therefore find exactly the same matches as a
global suffix array. Segments with a unique anchor cannot repeat and are filtered out before their text is shuffled, and
identical segments are deduplicated. A hot anchor that still has too much text for one shard is split using longer
anchors, up to the full window length.

Lengths and offsets are measured in the symbols of a unit (see `units`), so the same search handles bytes and words.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cinderline.llm.anchors import Segmenter
from cinderline.llm.arrays import (
    list_array,
    merge_spans,
    sizes_to_offsets,
    sizes_to_group_ids,
    run_offsets,
)
from cinderline.llm.induced_sorting import sort_suffixes
from cinderline.llm.memory import with_memory_release
from cinderline.llm.spill import Spill
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.llm.texts import slice_batches, text_bytes
from cinderline.llm.units import ByteUnit, Unit, WordUnit
from cinderline.operators.joins import (
    selective_join,
    lookup,
    bloom_prefilter,
    with_join_hint,
)
from cinderline.sources.folders import get_shared_folder
from cinderline.sources.scratch import drop_materialized

# A piece is keyed by its document id, a text hash that distinguishes rows sharing that id, and its offset in the text.
_PIECE_KEY = ["doc_id", "version", "origin"]
_PIECE_SCHEMA = "doc_id long, version long, origin long"
_SEGMENT_SCHEMA = f"{_PIECE_SCHEMA}, start long, windows long, anchor long, occurrences long, digest long"
_SPAN_SCHEMA = "doc_id long, version long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_SCHEMA = f"removed {_SPANS_TYPE}, kept_bytes binary, kept_text string"

_END_MARK, _SEPARATOR, _FIRST_SYMBOL = 0, 1, 2
_HOT_KEY_ROUTE = -1
_NEIGHBOURHOOD_BYTES = 8192


def _segment_batches(
    batches: Iterator[pa.RecordBatch], unit: Unit, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    segmenter = Segmenter(length, anchor_length)
    for batch in slice_batches(batches):
        data, offsets = unit.symbols(batch["text"])
        if segments := list(segmenter.cut(data, offsets)):
            text_idx, start, windows, anchor, occurrences = map(
                np.concatenate, zip(*segments, strict=True)
            )
            view, bounds = memoryview(data), zip(
                (offsets[text_idx] + start).tolist(), windows.tolist(), strict=True
            )
            digests = [
                xxh3_64_intdigest(view[offset : offset + count + length - 1])
                for offset, count in bounds
            ]
            columns = [
                start,
                windows,
                anchor,
                occurrences,
                np.array(digests, np.uint64).view(np.int64),
            ]
            names = [*_PIECE_KEY, "start", "windows", "anchor", "occurrences", "digest"]
            yield pa.record_batch(
                [*batch.select(_PIECE_KEY).take(text_idx).columns, *columns], names
            )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], unit: Unit, length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in each piece's `wanted` column, merging adjacent segments with the same route."""
    for batch in slice_batches(batches):
        route, start, windows = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        piece_idx = sizes_to_group_ids(batch["wanted"].value_lengths().to_numpy())
        runs = run_offsets(piece_idx, route, start - sizes_to_offsets(windows)[:-1])
        run_starts = runs[:-1]
        ends = (start + windows)[runs[1:] - 1] + length - 1
        piece_idx = piece_idx[run_starts]
        start = start[run_starts]
        texts = unit.excerpts(batch["text"], piece_idx, start, ends)
        columns = [
            batch["origin"].to_numpy()[piece_idx] + start,
            route[run_starts],
            texts,
        ]
        yield pa.record_batch(
            [*batch.select(_PIECE_KEY[:2]).take(piece_idx).columns, *columns],
            [*_PIECE_KEY, "route", "text"],
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], unit: Unit, length: int, spill: Spill
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that share a `length`-symbol prefix with an adjacent suffix array entry."""
    piece_batches = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, spill.memory_items):
            data, offsets = unit.symbols(batch["text"])
            piece_batches.append(
                batch.select(_PIECE_KEY)
                .take(np.arange(len(batch)))
                .append_column("size", np.diff(offsets))
            )
            yield np.insert(data + np.uint16(_FIRST_SYMBOL), offsets[1:], _SEPARATOR)
        yield np.uint16([_END_MARK])

    text = unit.numbered(spill.concatenate(iter_symbols(), unit.dtype))
    if not piece_batches:
        return
    suffixes = sort_suffixes(text, int(text.max()) + 1, length, spill)
    is_repeated = spill.zeros(len(text), bool)
    for chunk in spill.chunks(len(text)):
        matches = chunk.start + np.flatnonzero(suffixes.common[chunk] == length)
        is_repeated[suffixes.position[matches]] = is_repeated[
            suffixes.position[matches - 1]
        ] = True

    pieces = pa.concat_batches(piece_batches)
    offsets = sizes_to_offsets(pieces["size"].to_numpy() + 1)
    shifts = pieces["origin"].to_numpy() - offsets[:-1]
    for chunk in spill.chunks(len(text)):
        starts = chunk.start + np.flatnonzero(is_repeated[chunk])
        piece_idx = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + length < offsets[piece_idx + 1]
        starts = starts[in_bounds]
        piece_idx = piece_idx[in_bounds]
        runs = run_offsets(starts - np.arange(len(starts)))
        piece_idx = piece_idx[runs[:-1]]
        spans = [
            starts[runs[:-1]] + shifts[piece_idx],
            starts[runs[1:] - 1] + shifts[piece_idx] + length,
        ]
        yield pa.record_batch(
            [*pieces.select(_PIECE_KEY[:2]).take(piece_idx).columns, *spans],
            [*_PIECE_KEY[:2], "start", "end"],
        )


def _build_shards(
    pieces: DataFrame, unit: Unit, length: int, anchor_length: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the spans of duplicate segments and the excerpts to search, with `route` as shard key."""
    segment_fn = with_memory_release(
        partial(_segment_batches, unit=unit, length=length, anchor_length=anchor_length)
    )
    segments = store(pieces.mapInArrow(segment_fn, _SEGMENT_SCHEMA))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = store(anchor_counts.filter("occurrences > 1").select("anchor"))
    candidates = store(
        lookup(
            bloom_prefilter(segments, repeated_anchors, ["anchor"]),
            repeated_anchors,
            ["anchor"],
            "left_semi",
        )
    )
    drop_materialized(segments, repeated_anchors)

    first_values = (
        F.first(name).alias(name)
        for name in (*_PIECE_KEY, "start", "windows", "occurrences")
    )
    distinct_segments = store(
        candidates.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), *first_values
        )
    )
    duplicate_keys = distinct_segments.filter("copies > 1").select("anchor", "digest")
    duplicates = lookup(candidates, duplicate_keys, duplicate_keys.columns, "left_semi")
    start = F.col("origin") + F.col("start")
    size = F.col("windows") + length - 1
    duplicate_spans = store(
        duplicates.select(
            "doc_id", "version", start.alias("start"), (start + size).alias("end")
        )
    )

    # Co-locate small anchor groups by their first document, so adjacent segments of near-duplicates can be merged.
    locality_key = F.xxhash64(
        F.min("doc_id"),
        F.floor(F.min_by("start", "doc_id") * unit.width / _NEIGHBOURHOOD_BYTES),
    )
    group_bytes = F.sum(size) * unit.width
    shard_key = F.shiftrightunsigned(
        F.when(group_bytes <= shard_bytes // 32, locality_key).otherwise(
            F.col("anchor")
        ),
        1,
    )
    route = F.when(group_bytes <= shard_bytes, shard_key).otherwise(_HOT_KEY_ROUTE)
    needs_search = (F.sum("occurrences") > 1) & (F.min("copies") == 1)
    routes = store(
        distinct_segments.groupBy("anchor")
        .agg(F.when(needs_search, route).alias("route"))
        .dropna()
    )
    requested_segments = F.sort_array(
        F.collect_list(F.struct("route", "start", "windows"))
    ).alias("wanted")
    requests = store(
        lookup(distinct_segments, routes, ["anchor"])
        .groupBy(*_PIECE_KEY)
        .agg(requested_segments)
    )
    requested_pieces = selective_join(pieces, requests, _PIECE_KEY)
    extract_fn = with_memory_release(
        partial(_extract_excerpts, unit=unit, length=length)
    )
    excerpts = store(
        requested_pieces.mapInArrow(
            extract_fn, f"{_PIECE_SCHEMA}, route long, text binary"
        )
    )
    drop_materialized(candidates, distinct_segments, routes, requests)
    return duplicate_spans, excerpts


def _find_repeated_spans(
    pieces: DataFrame, unit: Unit, length: int, shard_bytes: int, spill: Spill
) -> DataFrame:
    """Materialize and return the `spans` of each text that contains repeated windows. Spans may overlap."""
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    span_dfs = []
    excerpt_dfs = []
    for anchor_length in sorted({length // 3 + 1, length - length // 16, length}):
        duplicate_spans, excerpts = _build_shards(
            pieces, unit, length, anchor_length, shard_bytes
        )
        needs_split = (F.col("route") == _HOT_KEY_ROUTE) & F.lit(anchor_length < length)
        stats = excerpts.agg(
            F.sum(F.when(~needs_split, F.length("text"))), F.count_if(needs_split)
        ).first()
        shards = excerpts.filter(~needs_split).repartition(
            max(parallelism, (stats[0] or 0) // shard_bytes), "route"
        )
        search_fn = with_memory_release(
            partial(_search_shard, unit=unit, length=length, spill=spill)
        )
        span_dfs += [duplicate_spans, store(shards.mapInArrow(search_fn, _SPAN_SCHEMA))]
        excerpt_dfs.append(excerpts)
        if not stats[1]:
            break
        pieces = excerpts.filter(needs_split).drop("route")
    spans_by_text = reduce(DataFrame.union, span_dfs).groupBy("doc_id", "version")
    spans = store(
        spans_by_text.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    drop_materialized(*span_dfs, *excerpt_dfs)
    return spans


def _merge_overlapping_spans(spans: pa.Array) -> pa.Array:
    # Space the base offsets wider than any text, so spans from different texts are never merged.
    base_offsets = np.arange(len(spans) + 1) << 32
    shifts = base_offsets[
        sizes_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    starts, ends = merge_spans(
        *(field.to_numpy() + shifts for field in spans.flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, base_offsets)
    shifts = base_offsets[sizes_to_group_ids(np.diff(span_offsets))]
    return list_array(
        pa.StructArray.from_arrays([starts - shifts, ends - shifts], ["start", "end"]),
        span_offsets,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    (data, offsets), removed = text_bytes(texts), _merge_overlapping_spans(spans)
    span_bounds = np.stack(
        [field.to_numpy() for field in removed.flatten().flatten()], axis=1
    )
    span_offsets = removed.offsets.to_numpy()
    kept_bytes = []
    kept_texts = []
    for (text_start, text_end), (first_span, end_span) in zip(
        pairwise(offsets.tolist()), pairwise(span_offsets.tolist()), strict=True
    ):
        text, split_points = data[text_start:text_end].tobytes(), [
            0,
            *span_bounds[first_span:end_span].ravel().tolist(),
            None,
        ]
        parts = [
            text[start:stop]
            for start, stop in zip(split_points[::2], split_points[1::2], strict=True)
        ]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    columns = [
        removed,
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept_bytes", "kept_text"])


def create_shared_spill(spark: SparkSession) -> Spill:
    """Create a `Spill` backed by the shared folder if it is locally mounted.

    Object stores cannot be memory-mapped, so shards stay in memory in that case.
    """
    folder = get_shared_folder(spark)
    folder.create()
    file_system, path = folder.hadoop_path()
    uri = urlparse(file_system.makeQualified(path).toUri().toString())
    return Spill(unquote(uri.path) if uri.scheme == "file" else None)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 21,
    spill: Spill | None = None,
    mark_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs at more than one position in the input.

    All occurrences are removed, including those within a single text; matches never cross text boundaries. Returns each
    input `row` as a struct, with its maximal `removed` byte spans, `kept_bytes`, and `kept_text`, which also drops any
    partial UTF-8 characters left at span boundaries. A null text is treated as empty, and its `kept_text` is null.
    Duplicate rows count as repeats of each other; ids may be null or non-unique.

    A long run of repeated words is missed if the words are short or the whitespace differs. Setting `mark_words` runs a
    second, word-level search and adds `repeated_words`: the maximal spans, as zero-based word offsets into the input
    text, covered by repeated runs of that many words. This does not affect what is removed.
    """
    key_columns = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]
    pieces = documents.select(
        *key_columns,
        F.lit(0).cast("long").alias("origin"),
        F.col("text").cast("binary"),
    )
    spill = spill or create_shared_spill(documents.sparkSession)
    byte_spans = _find_repeated_spans(pieces, ByteUnit(), min_bytes, shard_bytes, spill)

    annotated = documents.select(*key_columns, F.struct("*").alias("row")).join(
        with_join_hint(byte_spans), _PIECE_KEY[:2], "left"
    )
    extra_columns = {}
    if mark_words:
        word_spans = with_join_hint(
            _find_repeated_spans(pieces, WordUnit(), mark_words, shard_bytes, spill)
        )
        annotated = annotated.join(
            word_spans.withColumnRenamed("spans", "runs"), _PIECE_KEY[:2], "left"
        )
        extra_columns["repeated_words"] = F.arrow_udf(
            _merge_overlapping_spans, _SPANS_TYPE
        )("runs")
    has_repeats = F.col("spans").isNotNull()
    text = F.col("row.text")
    removal = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()(
        F.when(has_repeats, text.cast("binary")), "spans"
    )
    return annotated.withColumns({"cut": removal, **extra_columns}).select(
        "row",
        "cut.removed",
        F.when(has_repeats | text.isNull(), F.col("cut.kept_bytes"))
        .otherwise(text.cast("binary"))
        .alias("kept_bytes"),
        F.when(has_repeats, F.col("cut.kept_text")).otherwise(text).alias("kept_text"),
        *extra_columns,
    )


def deduplicate_substrings(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated substrings from `text` and update `n_chars` if that column exists.

    Documents left empty or whitespace-only by the removal are dropped. Rows without repeats are returned unchanged.
    """
    is_unchanged = F.size("removed") == 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(n_chars)
        )
    deduplicated = remove_repeats(documents, min_bytes)
    return (
        deduplicated.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for repeats of at least 400 bytes, with a SHA-256 digest of the remaining bytes.

    `n_repeated_words` counts the words in repeats of over 50 words, whether or not those are long enough to be removed.
    """
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    n_words = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(documents, mark_words=51).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )
