"""Sorting, top-k, row numbering and running totals, without moving a large table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderline.operators.aggregates import group_sum
from cinderline.operators.joins import with_join_hint
from cinderline.sources.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33
# Positions that differ only in this many low bits share a block; null positions go in a block that sorts last.
_BLOCK_BITS = 14
_LAST_BLOCK = 1 << (63 - _BLOCK_BITS)


def sort_keys(*names: str) -> list[Column]:
    """Build sort expressions that treat null as the largest value. Prefix a name with `-` to sort descending."""
    return [
        F.desc_nulls_first(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]


def sort_rows(df: DataFrame, by: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """Sort on `by`, with `ties` as tie-breakers. Both use the `sort_keys` syntax."""
    return df.orderBy(*sort_keys(*by, *ties))


def add_row_number_small(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend `row_no` to a DataFrame of small, bounded size. Otherwise, use `add_row_number_large`."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("long").alias("row_no"), "*"
    )


def top_rows(df: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return the top `k` rows ordered by `sort_keys(*by)`, with `row_no`. Each task emits only its local top `k`."""
    return add_row_number_small(sort_rows(df, by).limit(k), sort_keys(*by))


def top_groups(
    df: DataFrame, keys: Sequence[str], measure: str, k: int = 5, name: str = "total"
) -> DataFrame:
    """Return the `k` groups with the largest sum of `measure`, breaking ties by ascending keys."""
    return top_rows(group_sum(df, keys, measure, name), [f"-{name}", *keys], k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, num_salts: int = 256
) -> DataFrame:
    """Return the top `k` rows of each group, with `row_no`.

    Each group is first salted into `num_salts` buckets that keep `k` rows each, so no task ranks a whole skewed group.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    for partition_keys in ([*keys, salt], keys):
        ranked = df.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
        )
        df = ranked.filter(F.col("row_no") <= k)
    return df.withColumn("row_no", F.col("row_no").cast("long"))


def assign_sequential_ids(
    df: DataFrame, name: str, order_by: Order, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at `first`. `order_by` must uniquely order the rows.

    Rows are range-partitioned, sorted, indexed within each partition and materialized, which keeps the partitions
    stable across retries. Each ID is the row's index plus its partition's offset. Only the row counts, one per shuffle
    partition, are collected to the driver. The result is a scan, so it is cheap to reuse.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed.select(
        (partition_offset + F.col("_place") % (1 << _ROW_BITS)).alias(name), *df.columns
    )


def assign_ids_by_position(df: DataFrame, name: str, position_col: str) -> DataFrame:
    """Assign consecutive IDs ordered by the integer `position_col`, nulls last.

    Use this instead of `assign_sequential_ids` when the result is read once and is not worth materializing. Only
    per-block counts and offsets are materialized. Rows are shuffled by block on every read and are sorted only within
    a block. `df` must be deterministic.
    """
    rows = df.withColumn(
        "_block",
        F.coalesce(F.shiftright(position_col, _BLOCK_BITS), F.lit(_LAST_BLOCK)),
    )
    block_counts = add_running_totals(
        materialize(rows.groupBy("_block").count()), [], ["_block"], ["count"]
    )
    offsets = materialize(
        block_counts.select(
            "_block", (F.col("count_through") - F.col("count")).alias("_before")
        )
    )
    indexed = rows.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy("_block").orderBy(position_col)),
    )
    row_id = (F.col("_before") + F.col("_place")).alias(name)
    return indexed.join(with_join_hint(offsets), "_block").select(row_id, *df.columns)


def add_row_number_large(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend `row_no` to a DataFrame of any size and sort by it."""
    return assign_sequential_ids(df, "row_no", order_by).orderBy("row_no")


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_through` (inclusive running total per group) and `<measure>_total` for each measure.

    `order_by` must uniquely order the rows of a group. Rows are evenly range-partitioned on (keys, order_by), so a
    large group spans many tasks. Each partition computes its own running totals, starting from an offset row that
    holds the sum of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_rows = partitioned.groupBy("_range", *keys).agg(
        F.lit(True).alias("_opening"),
        *(F.sum(F.sum(name)).over(preceding_window).alias(name) for name in measures),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in measures
        ),
    )
    partition_window = Window.partitionBy("_range", *keys).orderBy(
        F.desc("_opening"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {f"{name}_through": F.sum(name).over(running_window) for name in measures}
    totals |= {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in measures
    }
    with_totals = partitioned.unionByName(
        offset_rows, allowMissingColumns=True
    ).withColumns(totals)
    return with_totals.filter(F.isnull("_opening")).select(*df.columns, *totals)
