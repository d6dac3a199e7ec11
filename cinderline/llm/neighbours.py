"""Approximate nearest neighbours: greedy beam search over an NN-descent graph, implemented with Spark joins."""

import logging
from collections.abc import Iterator
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cinderline.llm.arrays import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    run_offsets,
    sorted_distinct,
)
from cinderline.llm.nn_descent import descend, build_neighbourhoods
from cinderline.llm.node_blocks import (
    MIN_TASKS,
    block_count,
    cogroup_by_block,
    assign_blocks,
)
from cinderline.llm.tables import adaptive_execution_disabled, read_table, store
from cinderline.operators.joins import lookup
from cinderline.operators.ordering import assign_sequential_ids, top_per_group
from cinderline.session import get_parallelism
from cinderline.sources.scratch import drop_materialized

_log = logging.getLogger(__name__)

_NUM_ENTRY_POINTS = 16
_NUM_PROBES = 256
_QUERIES_PER_TASK = 64
_LINKS_PER_TASK = 1 << 23
_FEW_STEPS = 200_000
_BEAM_FIELDS = {"node": "long", "distance": "double", "waiting": "boolean"}
_STATE_SCHEMA = (
    "query_id long, query array<double>, frontier array<long>, "
    + ", ".join(f"{name} array<{dtype}>" for name, dtype in _BEAM_FIELDS.items())
)
_VISIT_SCHEMA = (
    "block int, seeker long, query array<double>, radius double, node array<long>"
)
_DISTANCE_SCHEMA = "seeker long, node array<long>, distance array<double>"


class GraphIndex(NamedTuple):
    """Materialized tables with one `node` per distinct vector: its `vector`, its `links` and each member's `vec_id`."""

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    size: int
    dimension: int


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < np.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def build_index(
    embeddings: DataFrame, degree: int = 24, passes: int | None = None
) -> GraphIndex:
    """Build a graph index from `vec_id` and `embedding`. Duplicate vectors share a node, so they do not grow the graph.

    A row is skipped if its id or vector is null, or if the vector is all zeros, contains a null or non-finite value, or
    does not have the most common dimension. Duplicate rows count once, and other columns are ignored. NN-descent runs
    until convergence unless `passes` is given.
    """
    valid_embeddings = store(_filter_valid_embeddings(embeddings))
    dimension = (
        valid_embeddings.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
        or 0
    )
    rows = valid_embeddings.filter(F.size("vector") == dimension)
    distinct_vectors = store(
        rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    )
    # Number nodes in order of their lowest vec_id, so that breaking ties by node agrees with breaking ties by id.
    nodes = assign_sequential_ids(distinct_vectors, "node", ["first_id"], first=0).drop(
        "first_id"
    )
    n_nodes = nodes.count()
    members = store(lookup(rows, nodes, ["vector"]).select("node", "vec_id").distinct())
    graph = descend(nodes, n_nodes, degree, passes)
    # An edge to the next node keeps the graph connected and lets the search escape dense clusters.
    ring_edges = nodes.select(
        F.col("node").alias("pivot"),
        ((F.col("node") + 1) % max(n_nodes, 1)).alias("node"),
    )
    edges = build_neighbourhoods(graph, 2 * degree).drop("fresh").union(ring_edges)
    links = store(
        edges.groupBy("pivot")
        .agg(F.collect_set("node").alias("links"))
        .toDF("node", "links")
    )
    drop_materialized(valid_embeddings, distinct_vectors, graph)
    return GraphIndex(nodes, links, members, n_nodes, dimension)


def _expand_frontier(
    state: pa.Table, adjacency: pa.Table, beam: int, blocks: int
) -> pa.Table:
    """Return one query's frontier neighbours that are not in its beam, by block, with the distance cutoff to enter."""
    beam_nodes = flatten_lists(state["node"])[0]
    distances = flatten_lists(state["distance"])[0]
    candidates = sorted_distinct(flatten_lists(adjacency["links"])[0])
    candidates = candidates[~np.isin(candidates, beam_nodes, assume_unique=True)]
    candidates = candidates[np.argsort(candidates % blocks)]
    offsets = run_offsets(candidates % blocks)
    query_rows = state.select(["query_id", "query"]).take(
        np.zeros(len(offsets) - 1, int)
    )
    radius = np.full(
        len(query_rows), distances[-1] if len(beam_nodes) >= beam else np.inf
    )
    columns = [
        (candidates[offsets[:-1]] % blocks).astype(np.int32),
        *query_rows.columns,
        radius,
        list_array(candidates, offsets),
    ]
    return pa.table(columns, ["block", "seeker", "query", "radius", "node"])


def _compute_visit_distances(
    nodes: pa.Table, visits: pa.Table, blocks: int
) -> pa.Table:
    """Return the candidate nodes within the radius of each visit to one block, with their distances."""
    vectors = flatten_lists(nodes.sort_by("node")["vector"])[0].reshape(len(nodes), -1)
    matched_nodes = [np.empty(0, np.int64)]
    matched_distances = [np.empty(0)]
    for query, radius, candidates in zip(
        visits["query"], visits["radius"].to_numpy(), visits["node"], strict=True
    ):
        node_ids = candidates.values.to_numpy()
        diffs = vectors.take(node_ids // blocks, axis=0) - query.values.to_numpy()
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        matched_nodes.append(node_ids[distances <= radius])
        matched_distances.append(distances[distances <= radius])
    offsets = sizes_to_offsets([len(node_ids) for node_ids in matched_nodes])[1:]
    list_columns = [
        list_array(np.concatenate(chunks), offsets)
        for chunks in (matched_nodes, matched_distances)
    ]
    return pa.table([visits["seeker"], *list_columns], ["seeker", "node", "distance"])


def _advance_beam(
    state: pa.Table, candidates: pa.Table, beam: int, width: int
) -> pa.Table:
    """Merge candidates into one query's beam and select the nearest unexpanded nodes as its next frontier."""
    node_ids, distances, unexpanded = (
        flatten_lists(state[name])[0] for name in _BEAM_FIELDS
    )
    new_node_ids = flatten_lists(candidates["node"])[0]
    new_distances = flatten_lists(candidates["distance"])[0]
    node_ids, distances = np.append(node_ids, new_node_ids), np.append(
        distances, new_distances
    )
    best = np.lexsort((node_ids, distances))[:beam]
    node_ids, distances, unexpanded = (
        node_ids[best],
        distances[best],
        np.append(unexpanded, np.ones(len(new_node_ids), bool))[best],
    )
    to_expand = np.flatnonzero(unexpanded)[:width]
    unexpanded[to_expand] = False
    list_columns = [
        list_array(pa.array(values), [0, len(values)])
        for values in (node_ids[to_expand], node_ids, distances, unexpanded)
    ]
    return pa.table(
        [state["query_id"], state["query"], *list_columns], state.column_names
    )


def _init_search_states(index: GraphIndex, queries: DataFrame) -> DataFrame:
    """Materialize each query's initial state: an empty beam, with its entry points as the frontier."""
    entry_points = (
        F.pmod(F.xxhash64("vec_id", F.lit(seed)), max(index.size, 1))
        for seed in range(_NUM_ENTRY_POINTS)
    )
    states = lookup(queries, index.nodes, ["vector"], "left").select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").cast("array<double>").alias("query"),
        F.array_compact(F.array("node", *entry_points)).alias("frontier"),
        *(
            F.array().cast(f"array<{dtype}>").alias(name)
            for name, dtype in _BEAM_FIELDS.items()
        ),
    )
    return store(states)


def _run_beam_search(
    index: GraphIndex, states: DataFrame, beam: int, width: int
) -> DataFrame:
    """Run beam search until no query has unexpanded nodes, and return the materialized final states.

    Queries are shuffled to the blocks that hold their candidate nodes, and only distances are returned. If one task
    would compute too many distances, each block is replicated and the queries are salted across the replicas.
    """
    spark = states.sparkSession
    is_active = F.size("frontier") > 0
    blocks = block_count(spark, index.size, index.dimension)
    mean_degree = index.links.agg(F.avg(F.size("links"))).first()[0] or 0

    def expand(state: pa.Table, adjacency: pa.Table) -> pa.Table:
        return _expand_frontier(state, adjacency, beam, blocks)

    def advance(state: pa.Table, candidates: pa.Table) -> pa.Table:
        return _advance_beam(state, candidates, beam, width)

    def get_workload(states: DataFrame) -> Row:
        with adaptive_execution_disabled(spark):
            return states.agg(
                F.count_if(is_active).alias("queries"),
                F.sum(F.size("frontier")).alias("steps"),
            ).first()

    while (workload := get_workload(states)).queries:
        n_tasks = max(
            min(get_parallelism(spark), workload.queries // _QUERIES_PER_TASK + 1),
            MIN_TASKS,
        )
        use_broadcast = workload.steps <= _FEW_STEPS
        n_replicas = int(workload.steps * mean_degree) // (blocks * _LINKS_PER_TASK) + 1
        active_states = (
            states.filter(is_active)
            .repartition(n_tasks, "query_id")
            .groupBy("query_id")
        )
        frontier = states.select(
            F.col("query_id").alias("seeker"), F.explode("frontier").alias("node")
        )
        frontier = frontier.hint("broadcast" if use_broadcast else "merge")
        adjacency = (
            index.links.join(frontier, "node")
            .select("seeker", "links")
            .repartition(n_tasks, "seeker")
        )
        visits = active_states.cogroup(adjacency.groupBy("seeker")).applyInArrow(
            expand, _VISIT_SCHEMA
        )
        first_replica = F.col("block") * n_replicas
        visits = visits.withColumn(
            "block", first_replica + F.pmod(F.hash("seeker"), n_replicas)
        )
        all_replicas = F.explode(
            F.sequence(first_replica, first_replica + (n_replicas - 1))
        )
        nodes = assign_blocks(index.nodes, blocks).withColumn("block", all_replicas)
        distances = cogroup_by_block(
            nodes,
            visits,
            blocks * n_replicas,
            partial(_compute_visit_distances, blocks=blocks),
            _DISTANCE_SCHEMA,
        )
        candidates = distances.repartition(n_tasks, "seeker").groupBy("seeker")
        next_states = active_states.cogroup(candidates).applyInArrow(
            advance, _STATE_SCHEMA
        )
        # Keep AQE enabled for the shuffle join, so that a skewed node shared by many queries is split across tasks.
        with adaptive_execution_disabled(spark) if use_broadcast else nullcontext():
            previous_states, states = states, store(
                next_states.union(states.filter(~is_active))
            )
        drop_materialized(previous_states)
    return states


def _brute_force_search(index: GraphIndex, probes: pa.Table, k: int) -> DataFrame:
    """Return each partition's `k` nearest nodes for every probe, computing all distances one batch at a time."""
    query_ids = probes["vec_id"].to_pylist()
    query_vectors = (
        flatten_lists(probes["vector"])[0]
        .reshape(len(query_ids), index.dimension)
        .astype(np.float64)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = dict.fromkeys(query_ids, (np.empty(0, np.int64), np.empty(0)))
        for batch in filter(len, batches):
            batch_nodes = batch["node"].to_numpy()
            vectors = flatten_lists(batch["vector"])[0].reshape(len(batch), -1)
            for query_id, query in zip(query_ids, query_vectors, strict=True):
                (node_ids, distances), batch_distances = nearest[query_id], np.sqrt(
                    np.square(vectors - query).sum(axis=1)
                )
                in_top_k = batch_distances <= np.sort(batch_distances)[:k][-1]
                node_ids = np.append(node_ids, batch_nodes[in_top_k])
                distances = np.append(distances, batch_distances[in_top_k])
                best = np.lexsort((node_ids, distances))[:k]
                nearest[query_id] = node_ids[best], distances[best]
        for query_id, (node_ids, distances) in nearest.items():
            yield pa.record_batch(
                {
                    "query_id": np.full(len(node_ids), query_id),
                    "node": node_ids,
                    "distance": distances,
                }
            )

    return index.nodes.mapInArrow(
        scan_partition, "query_id long, node long, distance double"
    )


def _rank_top_k(nearest: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return the top `k` members of each query's nearest nodes, excluding the query's own id."""
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        .alias("rank")
    )
    neighbours = lookup(nearest, members, ["node"]).filter("vec_id <> query_id")
    return neighbours.select(
        "query_id", rank, "vec_id", F.col("distance").alias("score")
    ).filter(F.col("rank") <= k)


def _compute_recall(results: DataFrame, ground_truth: list[Row]) -> float:
    """Return the recall on the probe queries. A result tied with the farthest true neighbour counts as a hit."""
    if not ground_truth:
        return 1.0
    radius_by_query = {
        row.query_id: row.score * (1 + 1e-12) for row in sorted(ground_truth)
    }
    probe_results = results.filter(F.col("query_id").isin(*radius_by_query)).collect()
    return sum(
        row.score <= radius_by_query[row.query_id] for row in probe_results
    ) / len(ground_truth)


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 288,
    width: int = 192,
    target_recall: float = 0.95,
) -> DataFrame:
    """Return the `k` nearest rows found for each query, excluding its own id: `query_id`, `rank`, `vec_id`, `score`.

    The score is the double-precision Euclidean distance, with ties broken by the lower id. Each query keeps the `beam`
    nearest nodes seen so far and expands `width` of them per iteration. It starts from random nodes, plus its own
    vector's node if there is one. Queries have the same schema and validation rules as indexed rows; if several share
    an id, the lowest vector is used.

    Up to 256 random queries are also searched by brute force to provide ground truth. Until their recall reaches
    `target_recall`, all queries continue with `beam` and `width` doubled. The search is exact if the beam holds every node.
    """
    valid_queries = _filter_valid_embeddings(queries).filter(
        F.size("vector") == index.dimension
    )
    distinct_queries = store(
        valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    top_members = store(
        top_per_group(index.members, ["node"], ["vec_id"], k + 1).select(
            "node", "vec_id"
        )
    )
    probes = (
        distinct_queries.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(_NUM_PROBES)
        .toArrow()
    )
    exact_nearest = store(_brute_force_search(index, probes, k + 1))
    ground_truth = _rank_top_k(exact_nearest, top_members, k).collect()
    beam = max(beam, k + 1)
    beams = _run_beam_search(
        index, _init_search_states(index, distinct_queries), beam, width
    )
    while True:
        nearest = beams.select(
            "query_id", F.inline(F.slice(F.arrays_zip("node", "distance"), 1, k + 1))
        )
        results = _rank_top_k(nearest, top_members, k)
        measured_recall = _compute_recall(results, ground_truth)
        _log.info(
            "recall %.3f on %d probes with a beam of %d among %d nodes",
            measured_recall,
            len(probes),
            beam,
            index.size,
        )
        if measured_recall >= target_recall or beam >= index.size:
            drop_materialized(distinct_queries, exact_nearest)
            return results
        beam, width = 2 * beam, 2 * width
        previous_beams = beams
        beams = _run_beam_search(
            index, beams.withColumn("frontier", F.col("node")), beam, width
        )
        drop_materialized(previous_beams)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0)
    )
