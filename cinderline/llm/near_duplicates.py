"""Near-duplicate detection: SuperMinHash LSH for candidates, exact Jaccard verification, and union-find clustering.

Candidate pairs are never materialized. Identical shingle sets are deduplicated first. Each remaining document is then
compared within the pool of the pivot it shares the most bands with, which resolves a cluster of any size in linear time.
Only buckets that still span multiple components are compared exhaustively, in tiles of bounded size, skipping pairs
within their largest component. Buckets that would need many tiles are first pruned by counting shared shingles, which
removes documents that only have a passage in common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cinderline.llm.arrays import (
    group_sums,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from cinderline.llm.memory import with_memory_release
from cinderline.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.llm.texts import slice_batches
from cinderline.llm.union_find import union_find
from cinderline.operators.joins import (
    selective_join,
    lookup,
    bloom_prefilter,
    with_join_hint,
)
from cinderline.sources.scratch import drop_materialized

_SKETCH_SLICE_BYTES = 1 << 19
_SHINGLES_PER_DOCUMENT = 200
_SMALL_BUCKET_SIZE = 64
# Counting a pool's shingles costs about as much as shuffling each of its texts to this many tiles.
_PRUNING_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose `shingle_words`-word shingles have at least `percent` Jaccard similarity.

    With the default bands, the LSH false negative probability is 5e-8 at exactly 80% similarity and 6e-11 at 85%.
    `block_shingles` limits the size of a block (half a tile) and does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 4
    block_shingles: int = 300_000

    def reached(self, intersection: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * (size_sum - intersection)

    def share_of_block(self) -> Column:
        return F.least(
            (F.col("n_shingles") + _SHINGLES_PER_DOCUMENT) / self.block_shingles,
            F.lit(1),
        )


def _sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SKETCH_SLICE_BYTES):
            hashes, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            band_keys = compute_band_keys(
                compute_signatures(
                    hashes, offsets, similarity.bands * similarity.band_slots
                ),
                similarity.bands,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "buckets": list_array(
                    band_keys.ravel(), np.arange(len(offsets)) * similarity.bands
                ),
            }
            yield pa.record_batch(columns)

    return documents.mapInArrow(
        with_memory_release(sketch_batches),
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def merge_similar(
    hashes: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> None:
    """Merge the labels of similar sets in place, skipping sets already merged or with too few shared shingles."""
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    n_shared = group_sums(is_shared, sizes_to_offsets(sizes), np.int64)
    offsets = sizes_to_offsets(n_shared)
    in_current = np.zeros(len(counts), bool)
    candidates = np.flatnonzero(similarity.reached(n_shared, sizes + n_shared))
    for position, current in enumerate(candidates[:-1], 1):
        others = candidates[position:]
        can_match = similarity.reached(
            np.minimum(n_shared[current], n_shared[others]),
            sizes[current] + sizes[others],
        )
        others = others[can_match & (labels[others] != labels[current])]
        if not len(others):
            continue
        current_shingles = shingle_ids[offsets[current] : offsets[current + 1]]
        in_current[current_shingles] = True
        intersection = group_sums(
            in_current[shingle_ids[concat_ranges(offsets[others], n_shared[others])]],
            sizes_to_offsets(n_shared[others]),
            np.int64,
        )
        in_current[current_shingles] = False
        matched_labels = np.append(
            labels[
                others[similarity.reached(intersection, sizes[current] + sizes[others])]
            ],
            labels[current],
        )
        labels[np.isin(labels, matched_labels)] = matched_labels.min()


def _confirm(
    pooled: DataFrame, texts: DataFrame, similarity: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Verify the candidates in each pool and return edges between the components of similar documents.

    `pooled` is a materialized table that this function drops. It has `pool`, `node`, `n_shingles`, `component` and
    `core`, which flags members known to be connected. Core and non-core members are split into blocks. Each non-core
    block is paired with each core block in a tile; if `exhaustive`, non-core blocks are also paired with each other.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(slice_batches(batches), "tile"):
            hashes, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            old_labels = batch["component"].to_numpy()
            sizes = np.diff(offsets)
            new_labels = old_labels.copy()
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
                merge_similar(
                    hashes[offsets[start] : offsets[end]],
                    sizes[start:end],
                    new_labels[start:end],
                    similarity,
                )
            yield pa.record_batch(
                [old_labels, new_labels], ["node", "component"]
            ).filter(old_labels != new_labels)

    is_core = F.col("core")
    n_core_blocks = F.col("cores")
    n_other_blocks = F.col("others")
    block_counts = (
        F.ceil(F.coalesce(F.sum(F.when(side, similarity.share_of_block())), F.lit(1)))
        for side in (is_core, ~is_core)
    )
    pools = store(
        pooled.groupBy("pool").agg(*block_counts).toDF("pool", "cores", "others")
    )
    block_id = F.when(
        is_core, n_other_blocks + F.pmod(F.xxhash64("node"), n_core_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), n_other_blocks))
    first_partner = F.when(is_core | F.lit(exhaustive), 0).otherwise(n_other_blocks)
    partner_blocks = F.array_remove(
        F.sequence(
            first_partner,
            F.when(is_core, n_other_blocks).otherwise(n_other_blocks + n_core_blocks)
            - 1,
        ),
        block_id,
    )
    tile_id = F.xxhash64(
        "pool", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    with_text = lookup(pooled, pools, ["pool"]).join(texts.hint("merge"), "node")
    replicated = with_text.withColumn("partner", F.explode(partner_blocks)).select(
        tile_id.alias("tile"), "component", "text"
    )
    tiles = replicated.repartition("tile").sortWithinPartitions("tile", "component")
    edges = store(
        tiles.mapInArrow(with_memory_release(find_edges), "node long, component long")
    )
    drop_materialized(pooled, pools)
    return edges


def _build_star_pools(members: DataFrame) -> DataFrame:
    """Pool each document with the most frequent pivot (lowest node id) across its buckets."""
    pivot_counts = (
        members.filter("node <> pivot").groupBy("node", "n_shingles", "pivot").count()
    )
    best_pivot = F.max_by("pivot", F.struct("count", F.bitwise_not("pivot")))
    star_edges = pivot_counts.groupBy("node", "n_shingles").agg(
        best_pivot.alias("pool")
    )
    endpoints = F.array(
        F.struct("node", "n_shingles"),
        F.struct(F.col("pool").alias("node"), F.expr("0L AS n_shingles")),
    )
    pooled = star_edges.select("pool", F.inline(endpoints)).distinct()
    return pooled.withColumns(
        {"component": F.col("node"), "core": F.col("node") == F.col("pool")}
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(with_join_hint(components), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with each bucket's `largest` component and total `size`."""
    component_counts = labelled.groupBy("bucket", "component").count()
    largest = F.max_by(
        "component", F.struct("count", F.bitwise_not("component"))
    ).alias("largest")
    buckets = component_counts.groupBy("bucket").agg(
        largest, F.sum("count").alias("size"), F.count("*").alias("parts")
    )
    return buckets.filter("parts > 1").drop("parts")


def _find_linkable_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the materialized `node` ids of members that share enough shingles with all other components combined.

    The remaining members cannot match any single document in another component, so pruning them loses no edges.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            yield batch.drop_columns(["text"]).append_column(
                "shingles", list_array(hashes.view(np.int64), offsets)
            )

    with_text = members.join(texts, "node").select(
        "node", F.xxhash64("text").alias("version"), "component", "text"
    )
    schema = "node long, version long, component long, shingles array<long>"
    shingle_sets = store(
        with_text.mapInArrow(with_memory_release(extract_shingles), schema)
    )
    shingles = shingle_sets.withColumn("size", F.size("shingles")).withColumn(
        "shingles", F.explode("shingles")
    )
    shingles = shingles.withColumnRenamed("shingles", "shingle")
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("bridges")
    )
    shared_shingles = store(shingle_flags.filter("bridges").select("shingle"))
    shared_rows = lookup(
        bloom_prefilter(shingles, shared_shingles, ["shingle"]),
        shared_shingles,
        ["shingle"],
        "left_semi",
    )
    shared_counts = shared_rows.groupBy("node", "version", "size").count()
    linkable_nodes = store(
        shared_counts.filter(
            100 * F.col("count") >= similarity.percent * F.col("size")
        ).select("node")
    )
    drop_materialized(shingle_sets, shared_shingles)
    return linkable_nodes


def _build_candidate_pools(
    labelled: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build pools from multi-component buckets. Overlapping buckets share a pool to avoid reshuffling the same text."""
    mixed_buckets = store(_find_multi_component_buckets(labelled))
    is_large = (F.col("size") > _SMALL_BUCKET_SIZE).alias("large")
    pool_id = F.xxhash64("largest", F.when(~is_large, F.col("pivot"))).alias("pool")
    is_core = (F.col("component") == F.col("largest")).alias("core")
    members = lookup(labelled, mixed_buckets, ["bucket"]).select(
        pool_id, "node", "n_shingles", "component", is_core, is_large
    )
    pooled = store(members.distinct())
    drop_materialized(mixed_buckets)
    block_counts = (
        pooled.filter("large AND NOT core")
        .groupBy("pool")
        .agg(F.sum(similarity.share_of_block()).alias("blocks"))
    )
    oversized_pools = store(
        block_counts.filter(F.col("blocks") > _PRUNING_THRESHOLD_BLOCKS)
    )
    if oversized_pools.isEmpty():
        return pooled
    flagged = store(lookup(pooled, oversized_pools, ["pool"], "left"))
    oversized_members = flagged.filter(F.isnotnull("blocks"))
    linkable_nodes = _find_linkable_nodes(
        oversized_members.select("node", "component").distinct(), texts, similarity
    )
    pruned = store(
        flagged.filter(F.isnull("blocks")).unionByName(
            selective_join(oversized_members, linkable_nodes, ["node"], "left_semi")
        )
    )
    drop_materialized(pooled, oversized_pools, flagged, linkable_nodes)
    return pruned


def _find_connected_components(
    distinct_sketches: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    banded = distinct_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_bounds = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    buckets = store(bucket_bounds.filter("pivot < last").drop("last"))
    members = store(
        lookup(bloom_prefilter(banded, buckets, ["bucket"]), buckets, ["bucket"])
    )
    candidate_nodes = store(members.select("node").distinct())
    texts = store(
        selective_join(
            documents.toDF("node", "text"), candidate_nodes, ["node"], "left_semi"
        )
    )
    star_edges = _confirm(
        store(_build_star_pools(members)), texts, similarity, exhaustive=False
    )
    initial_components = union_find(star_edges)

    labelled = store(_with_component(members, initial_components))
    remaining_edges = _confirm(
        _build_candidate_pools(labelled, texts, similarity),
        texts,
        similarity,
        exhaustive=True,
    )
    components = union_find(initial_components.union(remaining_edges))
    drop_materialized(
        buckets,
        members,
        candidate_nodes,
        texts,
        star_edges,
        initial_components,
        labelled,
        remaining_edges,
    )
    return components


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (lowest connected id) and `kept` (the ids are equal).

    Texts that are null or have no words match nothing. Rows with the same id form one graph node, but each produces an
    output row. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    sketches = store(_sketch_documents(texts, similarity))
    agg_exprs = (
        F.min("doc_id").alias("node"),
        *(F.any_value(name).alias(name) for name in ("n_shingles", "buckets")),
    )
    distinct_sketches = store(
        sketches.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs)
    )
    components = _find_connected_components(distinct_sketches, texts, similarity)
    digest_components = store(
        _with_component(distinct_sketches.select("digest", "node"), components).select(
            "digest", "component"
        )
    )
    drop_materialized(distinct_sketches, components)
    component_id = F.coalesce("component", "doc_id")
    return lookup(
        sketches.drop("buckets"), digest_components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the lowest id and breaking ties by the lowest text."""
    canonical_ids = store(
        group_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        with_join_hint(canonical_ids), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity on four-word shingles."""
    return group_near_duplicates(
        ensure_parallelism(read_table(spark, data_dir, "documents")),
        SimilarityConfig(shingle_words=4),
    )
