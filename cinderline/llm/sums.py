"""Sum fixed-size arrays across tasks with tree aggregation, where each task computes a partial sum of its own rows."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderline.llm.memory import with_memory_release

STRIPE_SCHEMA = "start long, stripe binary"

_STRIPE_ITEMS = 1 << 16
_SPLITS_PER_TASK = 8
_FAN_IN = 64

AddRows = Callable[[np.ndarray, pa.RecordBatch], None]


def aggregate_stripes(
    df: DataFrame,
    add_rows: AddRows,
    shape: tuple[int, ...],
    dtype: type,
    order: str = "C",
) -> DataFrame:
    """Aggregate a materialized DataFrame into an array and return it as a DataFrame of stripes.

    Each task calls `add_rows` to add its batches to a zero-initialized accumulator with memory layout `order`. A
    `stripe` holds the bytes of consecutive array rows beginning at `start`; a task's all-zero stripes are omitted.
    Stripes are summed by tree aggregation, so no task receives more than a few megabytes at once.
    """
    rows_per_stripe = max(_STRIPE_ITEMS // prod(shape[1:]), 1)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype, order)
        for batch in batches:
            add_rows(total, batch)
        for start in range(0, len(total), rows_per_stripe):
            if (stripe := total[start : start + rows_per_stripe]).any():
                yield pa.record_batch({"start": [start], "stripe": [stripe.tobytes()]})

    def sum_stripes(partial_sums: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(stripe.as_buffer(), dtype)
            for stripe in partial_sums["stripe"]
        )
        return partial_sums.slice(0, 1).set_column(1, "stripe", [[total.tobytes()]])

    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    stripes = df.coalesce(num_tasks).mapInArrow(
        with_memory_release(accumulate), STRIPE_SCHEMA
    )
    stripes = stripes.withColumn("branch", F.spark_partition_id())
    while True:
        num_tasks = -(-num_tasks // _FAN_IN)
        branches = stripes.withColumn("branch", F.col("branch") % num_tasks).groupBy(
            "start", "branch"
        )
        stripes = branches.applyInArrow(sum_stripes, f"{STRIPE_SCHEMA}, branch int")
        if num_tasks == 1:
            return stripes.select("start", "stripe")


def iter_stripes(
    batch: pa.RecordBatch, shape: tuple[int, ...], dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and deserialized rows of each stripe in a batch."""
    for start, stripe in zip(batch["start"].to_pylist(), batch["stripe"], strict=True):
        yield start, np.frombuffer(stripe.as_buffer(), dtype).reshape(-1, *shape[1:])


def collect_stripes(
    stripes: DataFrame, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Collect the stripes to the driver and assemble them into one array."""
    total = np.zeros(shape, dtype)
    for start, stripe in stripes.collect():
        rows = np.frombuffer(stripe, dtype).reshape(-1, *shape[1:])
        total[start : start + len(rows)] = rows
    return total


def sum_over_tasks(
    df: DataFrame, add_rows: AddRows, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Return the result of `aggregate_stripes` as an array. Only the final sum is collected, not the partial sums."""
    return collect_stripes(aggregate_stripes(df, add_rows, shape, dtype), shape, dtype)
