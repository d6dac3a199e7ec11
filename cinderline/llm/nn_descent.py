"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each pass fetches the vectors of every
node's forward and reverse neighbours, compares them pairwise (the local join), and keeps each node's best candidates.
Reverse neighbours are capped and candidates are combined before the shuffle, so hub nodes do not cause skew. Nodes are
partitioned into blocks, and a vector is shuffled once to each block that needs it, regardless of the number of edges.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cinderline.llm.arrays import (
    flatten_lists,
    list_array,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from cinderline.llm.node_blocks import (
    PAYLOAD_SCHEMA,
    block_count,
    cogroup_by_block,
    assign_blocks,
    serialize_records,
    find_node_indices,
    records,
    deserialize_records,
)
from cinderline.llm.tables import adaptive_execution_disabled, store
from cinderline.sources.scratch import drop_materialized

GRAPH_SCHEMA = (
    "node long, other array<long>, distance array<float>, fresh array<boolean>"
)

_EDGE_FIELDS = ("other", "distance", "fresh")
_EDGE = np.dtype(
    [("node", "<i8"), ("other", "<i8"), ("distance", "<f4"), ("fresh", "?")]
)
_MEMBER = np.dtype([("pivot", "<i8"), ("node", "<i8"), ("fresh", "?")])
_CANDIDATES_PER_MEMBER = 4
_NEIGHBOURHOODS_PER_CHUNK = 32
_COMBINER_NEIGHBOURHOODS = 8192


def _limit_edges_per_node(
    order: np.ndarray, src_ids: np.ndarray, degree: int
) -> np.ndarray:
    """Return the first `degree` edge indices per node from `order`, which must be grouped by source node."""
    offsets = run_offsets(src_ids[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), degree))]


def _select_nearest_distinct_edges(edges: np.ndarray, degree: int) -> np.ndarray:
    """Deduplicate edges and return the `degree` shortest per node, sorted by distance.

    An edge stays fresh only if all of its duplicates are fresh.
    """
    src, dst = (
        pa.array(edges[field]).dictionary_encode().indices.to_numpy().astype(int)
        for field in ("node", "other")
    )
    order = np.argsort((src << 31 | dst) << 1 | edges["fresh"])
    order = order[run_offsets(src[order], dst[order])[:-1]]
    order = order[
        np.argsort(src[order] << 32 | edges["distance"][order].view(np.int32))
    ]
    return edges.take(_limit_edges_per_node(order, src, degree))


def _select_shortest_edges(edges: np.ndarray, degree: int) -> np.ndarray:
    """Return the `degree` shortest edges per node, unsorted. Edges must be distinct; the lowest `other` breaks ties."""
    src = pa.array(edges["node"]).dictionary_encode().indices.to_numpy()
    over_limit = np.bincount(src)[src] > degree
    order = np.flatnonzero(over_limit)[
        np.lexsort(
            (edges["other"][over_limit], edges["distance"][over_limit], src[over_limit])
        )
    ]
    return edges.take(
        np.append(
            np.flatnonzero(~over_limit), _limit_edges_per_node(order, src, degree)
        )
    )


def _graph_to_edges(graph: pa.Table | pa.RecordBatch) -> np.ndarray:
    (other, sizes), (distance, _), (fresh, _) = (
        flatten_lists(graph[name]) for name in _EDGE_FIELDS
    )
    return records(
        _EDGE, np.repeat(graph["node"].to_numpy(), sizes), other, distance, fresh
    )


def _reverse_edges(
    batches: Iterator[pa.RecordBatch], degree: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    for edges in map(_graph_to_edges, batches):
        reversed_edges = records(
            _EDGE, edges["other"], edges["node"], edges["distance"], edges["fresh"]
        )
        reversed_edges = _select_shortest_edges(reversed_edges, degree)
        yield from serialize_records(
            reversed_edges, reversed_edges["node"] % blocks
        ).to_batches()


def _get_neighbourhood_members(
    graph: pa.Table, reverse: pa.Table, degree: int, blocks: int
) -> pa.Table:
    """Return the neighbourhood members of a block's nodes, as defined by `build_neighbourhoods`.

    Neighbourhoods without a fresh member are skipped because they cannot produce new candidates.
    """
    pivots = graph["node"].to_numpy()
    self_loops = records(_EDGE, pivots, pivots, 0, False)
    edges = np.concatenate(
        [
            self_loops,
            _graph_to_edges(graph),
            _select_shortest_edges(deserialize_records(reverse, _EDGE), degree),
        ]
    )
    edges = edges[np.isin(edges["node"], edges["node"][edges["fresh"]])]
    return serialize_records(
        records(_MEMBER, edges["node"], edges["other"], edges["fresh"]),
        edges["node"] % blocks,
    )


def _build_vector_requests(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield requests for the members' vectors, each encoded as `node * blocks + requesting_block`."""
    for batch in batches:
        members = deserialize_records(batch, _MEMBER)
        requests = sorted_distinct(members["node"] * blocks + members["pivot"] % blocks)
        yield from serialize_records(requests, requests // blocks % blocks).to_batches()


def _answers(
    located: pa.Table, requests: pa.Table, blocks: int, point: np.dtype
) -> pa.Table:
    """Serialize the vector and radius of each requested node for the blocks that requested it.

    `located` has two rows per node: one with its vector and one with its radius.
    """
    requested_ids, requesting_blocks = np.divmod(
        sorted_distinct(deserialize_records(requests, np.int64)), blocks
    )
    nodes, radii = (
        located.select(["node", name]).drop_null() for name in ("vector", "radius")
    )
    node_ids = nodes["node"].to_numpy()
    vectors = flatten_lists(nodes["vector"])[0].reshape(len(nodes), -1)
    points = records(
        point,
        node_ids,
        radii["radius"].to_numpy()[
            find_node_indices(node_ids, radii["node"].to_numpy())
        ],
        vectors,
    )
    point_indices = find_node_indices(requested_ids, points["node"])
    chunks = np.array_split(
        np.argsort(requesting_blocks), len(requested_ids) // len(points) + 1
    )
    return pa.concat_tables(
        serialize_records(points.take(point_indices[chunk]), requesting_blocks[chunk])
        for chunk in chunks
    )


def _generate_candidate_edges(
    members: np.ndarray, located: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield candidate edges from each neighbourhood member to the nearest other members within its radius.

    Only pairs with at least one fresh member are considered.
    """
    members = members.take(
        np.argsort(members["pivot"] << 1 | (members["node"] != members["pivot"]))
    )
    node_ids = members["node"].copy()
    fresh = members["fresh"].copy()
    point_indices = find_node_indices(members["node"], located["node"])
    vectors = located["vector"]
    radii = located["radius"][point_indices]
    offsets = run_offsets(members["pivot"])
    slots = np.arange(np.diff(offsets).max())
    for chunk_start in range(0, len(offsets) - 1, _NEIGHBOURHOODS_PER_CHUNK):
        bounds = offsets[chunk_start : chunk_start + _NEIGHBOURHOODS_PER_CHUNK + 1]
        is_valid = slots < np.diff(bounds)[:, None]
        rows = bounds[:-1, None] + slots * is_valid
        centred = (
            vectors[point_indices[rows]].astype(np.float64)
            - vectors[point_indices[rows[:, :1]]]
        )
        squared_norms = np.einsum("gmd,gmd->gm", centred, centred)
        distances = (
            centred @ (-2 * centred).transpose(0, 2, 1)
            + np.where(is_valid, squared_norms, np.inf)[:, None, :]
        )
        left, right = rows[:, :, None], rows[:, None, :]
        np.putmask(
            distances,
            (node_ids[left] == node_ids[right]) | ~(fresh[left] | fresh[right]),
            np.inf,
        )
        group, member = np.nonzero(is_valid)
        distances = distances[group, member]
        candidates = []
        for _ in range(_CANDIDATES_PER_MEMBER):
            nearest = (np.arange(len(group)), distances.argmin(axis=1))
            distance = np.sqrt(
                np.abs(distances[nearest] + squared_norms[group, member])
            )
            # Require a strict improvement at the stored float32 precision, so ties cannot prevent convergence.
            distance = distance.clip(max=3e38).astype(np.float32)
            distances[nearest] = np.inf
            in_radius = distance < radii[rows[group, member]]
            group = group[in_radius]
            member = member[in_radius]
            distances = distances[in_radius]
            candidates.append(
                (
                    node_ids[rows[group, member]],
                    node_ids[rows[group, nearest[1][in_radius]]],
                    distance[in_radius],
                )
            )
        yield records(_EDGE, *map(np.concatenate, zip(*candidates, strict=True)), True)


def _run_local_joins(
    members: pa.Table, answers: pa.Table, degree: int, blocks: int, point: np.dtype
) -> pa.Table:
    candidates = _generate_candidate_edges(
        deserialize_records(members, _MEMBER), deserialize_records(answers, point)
    )
    groups = itertools.batched(
        candidates, _COMBINER_NEIGHBOURHOODS // _NEIGHBOURHOODS_PER_CHUNK
    )
    combined = (
        _select_nearest_distinct_edges(np.concatenate(group), degree)
        for group in groups
    )
    return pa.concat_tables(
        serialize_records(edges, edges["node"] % blocks) for edges in combined
    )


def _merge_candidate_edges(graph: pa.Table, offers: pa.Table, degree: int) -> pa.Table:
    existing_edges = _graph_to_edges(graph)
    existing_edges["fresh"] = False
    edges = _select_nearest_distinct_edges(
        np.concatenate([existing_edges, deserialize_records(offers, _EDGE)]), degree
    )
    offsets = run_offsets(edges["node"])
    list_columns = [
        list_array(pa.array(edges[name].copy()), offsets) for name in _EDGE_FIELDS
    ]
    return pa.table(
        [edges["node"][offsets[:-1]], *list_columns], ["node", *_EDGE_FIELDS]
    )


def _refine_graph(
    graph: DataFrame, nodes: DataFrame, degree: int, blocks: int, point: np.dtype
) -> DataFrame:
    """Run one NN-descent pass and return the materialized graph. `point` is the (node, radius, vector) record dtype."""
    blocked_graph = assign_blocks(graph, blocks)
    reversed_edges = graph.mapInArrow(
        partial(_reverse_edges, degree=degree, blocks=blocks), PAYLOAD_SCHEMA
    )
    members = store(
        cogroup_by_block(
            blocked_graph,
            reversed_edges,
            blocks,
            partial(_get_neighbourhood_members, degree=degree, blocks=blocks),
        )
    )
    radius = F.coalesce(F.get("distance", degree - 1), F.lit(np.inf)).alias("radius")
    node_attributes = assign_blocks(
        nodes.unionByName(graph.select("node", radius), allowMissingColumns=True),
        blocks,
    )
    requests = members.mapInArrow(
        partial(_build_vector_requests, blocks=blocks), PAYLOAD_SCHEMA
    )
    responses = cogroup_by_block(
        node_attributes, requests, blocks, partial(_answers, blocks=blocks, point=point)
    )
    candidates = cogroup_by_block(
        members,
        responses,
        blocks,
        partial(_run_local_joins, degree=degree, blocks=blocks, point=point),
    )
    refined_graph = store(
        cogroup_by_block(
            blocked_graph,
            candidates,
            blocks,
            partial(_merge_candidate_edges, degree=degree),
            GRAPH_SCHEMA,
        )
    )
    drop_materialized(members)
    return refined_graph


def build_neighbourhoods(graph: DataFrame, reverse_degree: int) -> DataFrame:
    """Return a row per `pivot` and member `node`: the pivot, its neighbours and its nearest reverse neighbours."""
    edges = graph.select("node", F.inline(F.arrays_zip(*_EDGE_FIELDS)))
    distance_rank = F.row_number().over(
        Window.partitionBy("other").orderBy("distance", "node")
    )
    incoming_edges = edges.withColumn("nearness", distance_rank).filter(
        F.col("nearness") <= reverse_degree
    )
    return (
        graph.select(F.col("node").alias("pivot"), "node", F.lit(False).alias("fresh"))
        .union(edges.select("node", "other", "fresh"))
        .union(incoming_edges.select("other", "node", "fresh"))
    )


def _build_random_graph(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    """Initialize each node with neighbours at distinct random id offsets, using infinity as a placeholder distance."""
    num_neighbours = min(degree, num_nodes - 1)
    stride = (num_nodes - 1) // max(num_neighbours, 1)
    offsets = (
        1 + i * stride + F.pmod(F.xxhash64("node", F.lit(i)), stride)
        for i in range(num_neighbours)
    )
    neighbours = (
        F.array(*((F.col("node") + offset) % num_nodes for offset in offsets))
        .cast("array<long>")
        .alias("other")
    )
    distances = F.array_repeat(
        F.lit(np.inf).cast("float"), max(num_neighbours, 0)
    ).alias("distance")
    return nodes.select(
        "node",
        neighbours,
        distances,
        F.array_repeat(F.lit(True), max(num_neighbours, 0)).alias("fresh"),
    )


def descend(
    nodes: DataFrame,
    num_nodes: int,
    degree: int,
    passes: int | None = None,
    convergence_threshold: float = 0.02,
) -> DataFrame:
    """Run NN-descent and return the materialized nearest-neighbour graph.

    `nodes` must be materialized, with columns `node` (0 to `num_nodes` - 1) and `vector`. Iteration stops when the
    fraction of edges updated in a pass is at most `convergence_threshold`. Setting `passes` can stop it earlier, at the
    cost of a less accurate graph and therefore a slower search.
    """
    graph = _build_random_graph(nodes, num_nodes, degree)
    (dimension,) = nodes.select(F.size("vector")).first() or (0,)
    element_dtype = (
        "<f4" if nodes.schema["vector"].dataType.elementType == FloatType() else "<f8"
    )
    point_dtype = np.dtype(
        [("node", "<i8"), ("radius", "<f4"), ("vector", element_dtype, (dimension,))]
    )
    blocks = block_count(nodes.sparkSession, num_nodes, dimension)
    for _ in itertools.islice(itertools.count(), passes):
        with adaptive_execution_disabled(nodes.sparkSession):
            previous_graph, graph = graph, _refine_graph(
                graph, nodes, degree, blocks, point_dtype
            )
            num_updated = (
                graph.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
            )
        drop_materialized(previous_graph)
        if num_updated <= convergence_threshold * num_nodes * degree:
            break
    return graph
