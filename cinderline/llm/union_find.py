"""Distributed connected components for graphs of any shape and size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderline.llm.arrays import coalesce_batches
from cinderline.llm.tables import store
from cinderline.operators.components import find_component_roots
from cinderline.operators.joins import lookup
from cinderline.sources.scratch import drop_materialized


def union_find(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return a materialized table mapping each non-root `node` to its `component`, the smallest reachable node id.

    `edges` is a materialized table with bigint endpoints `node` and `component`. In each iteration, tasks use
    union-find to contract bounded batches of edges into stars. Each node is then reassigned to its smallest root, and
    on to that root's own root (pointer jumping). The number of iterations is logarithmic in the longest path. If all
    edges fit in one task, the reassignment step is skipped.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_per_task):
            nodes, roots = find_component_roots(
                batch["node"].to_numpy(), batch["component"].to_numpy()
            )
            yield pa.record_batch([nodes, roots], ["node", "component"]).filter(
                nodes != roots
            )

    num_partitions = edges.count() // edges_per_task + 1
    reassigned = None
    while True:
        star_edges = store(
            edges.coalesce(num_partitions).mapInArrow(
                contract_edges, "node long, component long"
            )
        )
        if num_partitions == 1:
            return star_edges
        min_roots = store(
            star_edges.groupBy("node").agg(F.min("component").alias("component"))
        )
        if reassigned is not None:
            drop_materialized(reassigned)
        next_roots = lookup(
            star_edges.toDF("node", "root"),
            min_roots.toDF("root", "onward"),
            ["root"],
            "left",
        ).join(min_roots, "node")
        reassigned = store(
            next_roots.select(
                "node", "component", F.coalesce("onward", "root").alias("onward")
            )
        )
        conflicts = reassigned.filter("component <> onward")
        if conflicts.isEmpty():
            drop_materialized(star_edges, reassigned)
            return min_roots
        drop_materialized(star_edges, min_roots)
        min_label = F.least("component", "onward").alias("component")
        edges = reassigned.select("node", min_label).union(
            conflicts.select(F.greatest("component", "onward"), min_label).distinct()
        )
