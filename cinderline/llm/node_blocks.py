"""Partition graph nodes into bounded-size blocks, so data shared by a block's nodes is shuffled to it only once.

Blocks exchange NumPy records. Records with the same target block are serialized together in the binary `parcel` column.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.arrays import run_offsets

PAYLOAD_SCHEMA = "block int, parcel binary"
# Avoid a single partition, which Spark may reshuffle across all shuffle partitions before a cogroup.
MIN_TASKS = 2

_MIN_NODES_PER_BLOCK = 1 << 10
_MOST_NODES = 1 << 15
_MAX_VALUES_PER_BLOCK = 1 << 21
_PAYLOAD_BYTES = 1 << 21


def block_count(spark: SparkSession, num_nodes: int, dimension: int) -> int:
    """Return the number of blocks needed to meet the size limits, with at least one per core unless they'd be tiny."""
    max_nodes = min(_MOST_NODES, _MAX_VALUES_PER_BLOCK // max(dimension, 1) + 1)
    return max(
        -(-num_nodes // max_nodes),
        min(
            spark.sparkContext.defaultParallelism, num_nodes // _MIN_NODES_PER_BLOCK + 1
        ),
    )


def assign_blocks(nodes: DataFrame, blocks: int) -> DataFrame:
    """Add a `block` column, computed as `node` modulo `blocks`."""
    return nodes.withColumn("block", (F.col("node") % blocks).cast("int"))


def cogroup_by_block(
    left: DataFrame,
    right: DataFrame,
    blocks: int,
    func: Callable[..., pa.Table],
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Cogroup two DataFrames by `block` and apply `func` to each pair of groups, with one task per block."""
    left, right = (
        df.repartitionById(max(blocks, MIN_TASKS), "block").groupBy("block")
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def records(dtype: np.dtype, *columns: np.ndarray | float) -> np.ndarray:
    rows = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        rows[name] = column
    return rows


def serialize_records(rows: np.ndarray, block_ids: np.ndarray) -> pa.Table:
    """Serialize records into bounded-size binary payloads, grouped by target block."""
    order = np.argsort(block_ids, kind="stable")
    max_records = _PAYLOAD_BYTES // rows.itemsize + 1
    offsets = run_offsets(block_ids[order], np.arange(len(rows)) // max_records)
    payloads = pa.array(
        (rows.take(order[start:end]).tobytes() for start, end in pairwise(offsets)),
        pa.binary(),
    )
    return pa.table(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int32), "parcel": payloads}
    )


def deserialize_records(
    payloads: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Deserialize all payloads into a single array of records."""
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in payloads["parcel"]), dtype
    )


def find_node_indices(lookup_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in `node_ids`, which must contain all of them."""
    return pc.index_in(pa.array(lookup_ids), pa.array(node_ids)).to_numpy()
