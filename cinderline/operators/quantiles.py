"""Exact medians, quantiles and ranks.

Unlike Spark's built-in `median` and `percentile`, these do not hold a group's distinct values in one task's memory.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cinderline.operators.ordering import add_running_totals

_NUM_LINEAR_BINS = 4096


def _log_bin_sql(name: str) -> str:
    """Build SQL for logarithmic bins about 0.5% wide that cover every double.

    The log of the smallest positive double is just above -745, hence the offset of 746.
    """
    return f"coalesce(signum(`{name}`) * rint((ln(abs(`{name}`)) + 746) * 200), 0)"


def _linear_bin_sql(name: str, low: float, high: float) -> str:
    """Build SQL for equal-width bins from `low` to `high`, plus an underflow and an overflow bin."""
    in_range_sql = f"rint((`{name}` - {low!r}D) / {high - low!r}D * {_NUM_LINEAR_BINS})"
    return f"CASE WHEN `{name}` < {low!r}D THEN -1 WHEN `{name}` > {high!r}D THEN {_NUM_LINEAR_BINS + 1} ELSE {in_range_sql} END"


def _find_median_bins(
    df: DataFrame, bin_exprs: Mapping[str, str]
) -> dict[str, list[Row]]:
    """Return the one or two bins holding each non-empty column's middle values, with their `low` and `high` bounds."""
    names = list(bin_exprs)
    stack_args = ", ".join(
        f"{index}, double(`{name}`), {bin_exprs[name]}"
        for index, name in enumerate(names)
    )
    column_window = Window.partitionBy("column")
    median_bins = (
        df.selectExpr(f"stack({len(names)}, {stack_args}) AS (column, value, bin)")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("column", "bin")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "through": F.sum("n").over(column_window.orderBy("bin")),
                "total": F.sum("n").over(column_window),
            }
        )
        .filter("total BETWEEN 2 * (through - n) AND 2 * through")
    )
    bins_by_column = defaultdict(list)
    for row in sorted(median_bins.collect()):
        bins_by_column[names[row.column]].append(row)
    return bins_by_column


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column, ignoring null and NaN. For an even count, average the two middle values.

    Each pass builds a bounded-size histogram of every column, and the next pass refines only the bin containing the
    median. Input rows are never shuffled. Fixed-precision readings take two passes; the worst case is six.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    bin_exprs = {name: _log_bin_sql(name) for name in columns}
    while bin_exprs:
        median_bins = _find_median_bins(df, bin_exprs)
        bin_exprs = {}
        for name, (lower_bin, *upper_bins) in median_bins.items():
            if upper_bins:
                medians[name] = lower_bin.high / 2 + upper_bins[0].low / 2
            elif lower_bin.low == lower_bin.high:
                medians[name] = lower_bin.low
            else:
                bin_exprs[name] = _linear_bin_sql(name, lower_bin.low, lower_bin.high)
    return medians


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the count `n`, cumulative count `n_through` and group size `n_total` per group and distinct value.

    If `weight` is given, that column is used as each row's frequency weight.
    """
    count_expr = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count_expr.alias("n"))
    )
    return add_running_totals(counts, keys, [value_col], ["n"])


def value_at_rank(rank: Column, value_col: str) -> Column:
    """Return an aggregate over `value_ranks` output that selects the value at a 1-based `rank` in each group."""
    return F.min(F.when(F.col("n_through") >= rank, F.col(value_col)))


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles for each group with non-null values, interpolating linearly at rank 1 + p * (n - 1)."""

    def build_quantile_expr(p: float) -> Column:
        rank = (F.col("n_total") - 1) * p + 1
        lower = value_at_rank(F.floor(rank), value_col)
        upper = value_at_rank(F.ceil(rank), value_col)
        fraction = F.max(rank % 1)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    ranks = value_ranks(df, keys, value_col, weight)
    return ranks.groupBy(*keys).agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )
