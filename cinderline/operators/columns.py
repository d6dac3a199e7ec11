"""Helpers for selecting, reshaping and deriving columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by exact name in the given order, reporting all missing columns in one error."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return df.select(*columns)


def round_columns(df: DataFrame, columns: Sequence[str], digits: int = 0) -> DataFrame:
    """Round columns to `digits` decimal places, with ties rounded away from zero."""
    return df.withColumns({name: F.round(name, digits) for name in columns})


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for reporting."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype.startswith("decimal")
        }
    )


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the measure's name in `measure` and its value in `value`."""
    return df.unpivot(list(id_columns), list(measures), "measure", "value")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not do so for
    generator output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
