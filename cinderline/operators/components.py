"""Connected components for spatial graphs whose edges connect nearby nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinderline.operators.joins import lookup
from cinderline.sources.scratch import materialize

_BLOCK_GROWTH_FACTOR = 16


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges `src[i]`-`dst[i]` and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((edge_roots := parent[endpoints])[0] != edge_roots[1]).any():
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def _contract_block(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(
        edges["node"].to_numpy(), edges["other"].to_numpy()
    )
    return pa.table(
        {
            "node": nodes,
            "root": roots,
            "block": pa.repeat(edges["block"][0], len(nodes)),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` that has an edge to its `component`, the smallest reachable node id.

    `edges` has bigint endpoints `node` and `other`, plus `block`, the indices of a spatial tile containing a bounded
    number of edges. Each block is contracted independently, leaving only cross-block edges. Those are contracted in
    blocks 16 times as wide, and so on. The number of iterations is logarithmic in the grid width, not in path length.
    """
    levels = []
    while True:
        contracted = edges.groupBy("block").applyInArrow(
            _contract_block, "node long, root long, block array<long>"
        )
        roots = materialize(
            contracted.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(roots.select("node", "component").distinct())
        cross_block_edges = roots.filter("root <> component")
        if cross_block_edges.isEmpty():
            break
        parent_block_expr = (
            f"transform(block, index -> index div {_BLOCK_GROWTH_FACTOR}) AS block"
        )
        edges = cross_block_edges.selectExpr(
            "root AS node", "component AS other", parent_block_expr
        ).distinct()

    components = levels.pop()
    for level in reversed(levels):
        component_mapping = materialize(
            components.selectExpr("node AS component", "component AS merged")
        )
        relabelled = lookup(level, component_mapping, ["component"], "left")
        components = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def with_component(nodes: DataFrame, edges: DataFrame, output_column: str) -> DataFrame:
    """Add the component id of each distinct `node` as `output_column`. An isolated node is its own component."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn(output_column, F.coalesce("component", "node")).drop(
        "component"
    )
