"""As-of joins, trailing window aggregates and run collapsing (gaps and islands) for keyed time series.

Partitioning a window by key alone would send a hot key's entire history to one task. To avoid that skew, these
operators partition by key and hourly bucket (`_slot`). State is carried across buckets through a summary with one row
per bucket, whose size per key is bounded by the time range.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderline.functions.clock import MICROS_PER_HOUR, epoch_period_index
from cinderline.functions.numbers import floor_divide
from cinderline.operators.joins import lookup
from cinderline.sources.scratch import materialize

AggregateKind = Literal["sum", "min", "max"]

# Maps each aggregate kind to its aggregate function and a null-safe function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def _slot() -> Column:
    return floor_divide(F.col("_at"), MICROS_PER_HOUR).alias("_slot")


def as_of_join(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with the latest reading for each row's key at or before `time_col`, or null.

    `order_cols` lists the readings' timestamp column followed by any tiebreakers. Keys must not be null. Both inputs
    are scanned more than once, so they should be materialized.
    """
    value_cols = [
        column for column in readings.columns if column not in (*keys, *order_cols)
    ]
    df = df.withColumn("_at", F.unix_micros(time_col))
    candidates = readings.select(
        *keys,
        F.unix_micros(order_cols[0]).alias("_at"),
        F.struct(*order_cols, *value_cols).alias("_reading"),
    )
    events = candidates.unionByName(
        df.select(*keys, "_at"), allowMissingColumns=True
    ).select("*", _slot())

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = events.groupBy(*keys, "_slot").agg(
        F.max(F.max("_reading")).over(preceding_buckets).alias("_carried")
    )
    by_timestamp = events.groupBy(*keys, "_slot", "_at").agg(
        F.max("_reading").alias("_reading"),
        F.bool_or(F.isnull("_reading")).alias("_asked"),
    )
    latest_in_bucket = F.max("_reading").over(
        Window.partitionBy(*keys, "_slot").orderBy("_at")
    )
    matches = (
        by_timestamp.withColumn("_reading", latest_in_bucket)
        .filter("_asked")
        .join(carried_forward.hint("merge"), [*keys, "_slot"])
        .select(*keys, "_at", F.coalesce("_reading", "_carried").alias(output_col))
        .filter(F.isnotnull(output_col))
    )
    return lookup(df, materialize(matches), [*keys, "_at"], "left").drop("_at")


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: int,
    aggregates: Mapping[str, tuple[AggregateKind, Column]],
) -> DataFrame:
    """Add per-key aggregates over the trailing window (t - `hours`, t], where t is the row's timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, each window is split into
    three parts that are computed once: the tail of its oldest bucket, the full buckets in between, and the head of the
    current bucket. `df` is scanned more than once, so it should be materialized.
    """
    df = df.withColumn("_at", F.unix_micros(time_col))
    agg_funcs = {
        name: _AGGREGATE_FUNCTIONS[kind][0] for name, (kind, _) in aggregates.items()
    }
    agg_exprs = [
        agg_funcs[name](value).alias(name) for name, (_, value) in aggregates.items()
    ]

    # Emit two events per timestamp: one when it enters the window, and one `hours` later when it leaves.
    events = (
        df.groupBy(*keys, "_at")
        .agg(*agg_exprs)
        .withColumn("_role", F.explode(F.array(F.lit("enters"), F.lit("leaves"))))
        .withColumn(
            "_at",
            F.col("_at")
            + F.when(F.col("_role") == "leaves", hours * MICROS_PER_HOUR).otherwise(0),
        )
    )
    if hours > 1:
        full_buckets = (
            Window.partitionBy(*keys).orderBy("_slot").rangeBetween(1 - hours, -1)
        )
        bucket_aggs = df.groupBy(*keys, _slot()).agg(*agg_exprs)
        events = events.unionByName(
            bucket_aggs.select(
                *keys,
                (F.col("_slot") * MICROS_PER_HOUR).alias("_at"),
                *(
                    agg_func(name).over(full_buckets).alias(name)
                    for name, agg_func in agg_funcs.items()
                ),
                F.lit("between").alias("_role"),
            )
        )

    bucket_window = Window.partitionBy(*keys, "_slot")
    head_window = bucket_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    tail_window = bucket_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_exit_event = F.col("_role") == "leaves"

    def build_window_aggregate(name: str, kind: AggregateKind) -> Column:
        agg_func, merge_func = _AGGREGATE_FUNCTIONS[kind]
        recent_agg = agg_func(F.when(~is_exit_event, F.col(name))).over(head_window)
        oldest_agg = agg_func(F.when(is_exit_event, F.col(name))).over(tail_window)
        return merge_func(recent_agg, oldest_agg)

    window_exprs = {
        name: build_window_aggregate(name, kind)
        for name, (kind, _) in aggregates.items()
    }
    windowed = events.select("*", _slot()).withColumns(window_exprs)
    trailing_aggs = windowed.filter(F.col("_role") == "enters").select(
        *keys, "_at", *aggregates
    )
    return lookup(df, materialize(trailing_aggs), [*keys, "_at"]).drop("_at")


def _compute_run_boundaries(
    flagged: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compute the metadata needed to merge runs across buckets, with one row per key and bucket.

    `opens` is true if the bucket's first row starts a run. `rows_before` and `runs_before` count the rows and runs in
    earlier buckets. `next_time` and `next_place` are the timestamp and row number of the first run start in a later
    bucket.
    """
    bucket_stats = flagged.groupBy(*keys, "_slot").agg(
        F.count("*").alias("size"),
        F.count_if("changed").alias("changes"),
        F.min(time_col).alias("first_time"),
        F.min_by("state", time_col).alias("first_state"),
        F.max_by("state", time_col).alias("last_state"),
        F.min(F.when(F.col("changed"), F.col(time_col))).alias("change_time"),
        F.min(F.when(F.col("changed"), F.col("place"))).alias("change_place"),
    )
    key_window = Window.partitionBy(*keys)
    preceding_buckets = key_window.orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_buckets = key_window.orderBy(F.desc("_slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_run = F.col("opens")
    rows_before = F.col("rows_before")
    start_time = F.when(starts_run, F.col("first_time")).otherwise(F.col("change_time"))
    start_row_number = rows_before + F.when(starts_run, 1).otherwise(
        F.col("change_place")
    )
    return (
        bucket_stats.withColumn(
            "opens",
            ~F.col("first_state").eqNullSafe(
                F.lag("last_state").over(key_window.orderBy("_slot"))
            ),
        )
        .withColumn(
            "rows_before", F.coalesce(F.sum("size").over(preceding_buckets), F.lit(0))
        )
        .select(
            *keys,
            "_slot",
            starts_run,
            rows_before,
            F.coalesce(
                F.sum(F.col("changes") + starts_run.cast("long")).over(
                    preceding_buckets
                ),
                F.lit(0),
            ).alias("runs_before"),
            F.min(start_time).over(following_buckets).alias("next_time"),
            F.coalesce(
                F.min(start_row_number).over(following_buckets),
                F.sum("size").over(key_window) + 1,
            ).alias("next_place"),
        )
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `state_cols` into one row per run.

    Each run has `run_no`, `valid_from`, `valid_to` and `run_rows`; `valid_to` is null for a key's last run. Keys must
    not be null, and `time_col` must be unique within each key.
    """
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(time_col)
    flagged = materialize(
        df.select(
            *keys,
            time_col,
            epoch_period_index(time_col, MICROS_PER_HOUR).alias("_slot"),
            F.struct(*state_cols).alias("state"),
        )
        .withColumn("place", F.row_number().over(bucket_window).cast("long"))
        .withColumn("changed", F.col("state") != F.lag("state").over(bucket_window))
    )
    boundaries = _compute_run_boundaries(flagged, keys, time_col)
    # `changed` is null for a bucket's first row, so fall back to `opens`, which compares it with the previous bucket.
    run_starts = flagged.join(boundaries.hint("merge"), [*keys, "_slot"]).filter(
        F.coalesce("changed", "opens")
    )
    row_number = F.col("rows_before") + F.col("place")
    return run_starts.select(
        *keys,
        (F.col("runs_before") + F.row_number().over(bucket_window)).alias("run_no"),
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(bucket_window), "next_time").alias("valid_to"),
        (
            F.coalesce(F.lead(row_number).over(bucket_window), "next_place")
            - row_number
        ).alias("run_rows"),
        "state.*",
    )
