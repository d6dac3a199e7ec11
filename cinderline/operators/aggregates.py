"""Grouped aggregations, all partially aggregated before the shuffle. Null keys form a group; null values are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.numbers import percent, rate_percent, rounded_mean
from cinderline.sources.scratch import materialize


def group_by_expressions(
    df: DataFrame, keys: Sequence[Column | str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by columns or aliased expressions, aliasing each aggregate with its key in `aggregates`."""
    return df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def group_count(
    df: DataFrame,
    keys: Sequence[str],
    column: str | None = None,
    name: str = "row_count",
) -> DataFrame:
    """Count the rows in each group, or the non-null values of `column` if given."""
    return group_by_expressions(df, keys, {name: F.count(column or "*")})


def group_sum(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "total"
) -> DataFrame:
    """Sum a column in each group."""
    return group_by_expressions(df, keys, {name: F.sum(column)})


def group_mean(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], digits: int = 1
) -> DataFrame:
    """Compute each column's exact mean per group as `mean_<column>`, rounding only the final result."""
    return group_by_expressions(
        df, keys, {f"mean_{name}": rounded_mean(name, digits) for name in columns}
    )


def group_min_max(
    df: DataFrame, keys: Sequence[str], lowest: Sequence[str], highest: Sequence[str]
) -> DataFrame:
    """Compute per-group `min_<column>` for the columns in `lowest` and `max_<column>` for those in `highest`."""
    aggregates = {f"min_{name}": F.min(name) for name in lowest} | {
        f"max_{name}": F.max(name) for name in highest
    }
    return group_by_expressions(df, keys, aggregates)


def event_rate(
    df: DataFrame, keys: Sequence[str], flag_column: str, name: str = "rate_pct"
) -> DataFrame:
    """Compute how often a 0/1 flag is set in each group, as a percentage rounded to one decimal place."""
    return group_by_expressions(df, keys, {name: rate_percent(flag_column)})


def share_of_total(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute each group's `row_count`, its percentage of all rows (`share_pct`) and any additional `aggregates`.

    The total is summed from the materialized groups, because a window would move them all to a single partition.
    """
    groups = materialize(
        group_by_expressions(df, keys, {"row_count": F.count("*"), **aggregates})
    )
    (total,) = groups.agg(F.sum("row_count")).first()
    return groups.withColumn(
        "share_pct", percent(F.col("row_count"), F.lit(total).cast("long"))
    )
