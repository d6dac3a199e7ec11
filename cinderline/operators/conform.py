"""Conform rows to a table spec: column size limits, primary key constraints and load timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.operators.columns import compute_once
from cinderline.schemas import DecimalColumn, TableSpec, StringColumn


class PrimaryKeyError(ValueError):
    """Raised when a primary key contains null or duplicate values."""


def rejection_reason(spec: TableSpec) -> Column:
    """Return each row's rejection reason: 'overflow', 'text_too_long', or null if the row conforms to `spec`.

    Numbers are range-checked rather than cast, so a query only pays to cast the columns it reads.
    """
    overflow_checks = [
        f"abs(nanvl({c.name}, 0)) >= {c.overflows_at}D"
        for c in spec.columns
        if isinstance(c, DecimalColumn)
    ]
    length_checks = [
        f"octet_length({c.name}) > {c.max_bytes}"
        for c in spec.columns
        if isinstance(c, StringColumn)
    ]
    too_large, too_long = (
        F.expr(" OR ".join(checks) or "false")
        for checks in (overflow_checks, length_checks)
    )
    return F.when(too_large, "overflow").when(too_long, "text_too_long")


def find_nonconforming_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that do not conform to `spec`, with their original values and a `reason` column."""
    return compute_once(df, reason=rejection_reason(spec)).filter(F.isnotnull("reason"))


def conform_types(df: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Cast numbers to their target types, rounding their shortest decimal representation with ties away from zero.

    Values are never truncated or clamped. Nonconforming rows (see `find_nonconforming_rows`) are dropped, or fail the
    job if `strict` is set.
    """
    reason = F.col("_misfit")
    if strict:
        reason = F.assert_true(
            reason.isNull(),
            F.concat(F.lit(f"a row does not fit {spec.name}: "), reason),
        )
    dtypes = dict(df.dtypes)
    columns_to_cast = [
        c
        for c in spec.columns
        if isinstance(c, DecimalColumn) and dtypes[c.name] != c.spark_type
    ]
    casts = {
        c.name: F.expr(f"CAST(try_cast({c.name} AS {c.sql_type}) AS {c.spark_type})")
        for c in columns_to_cast
    }
    return (
        compute_once(df, _misfit=rejection_reason(spec))
        .filter(reason.isNull())
        .drop("_misfit")
        .withColumns(casts)
    )


def add_load_timestamp(
    df: DataFrame, output_column: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the same load timestamp to every row, truncated to seconds. `loaded_at` defaults to the time of the call."""
    return df.withColumn(
        output_column, F.lit((loaded_at or datetime.now(UTC)).replace(microsecond=0))
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate primary key values, with the columns `key_value`, `problem` and `occurrences`."""
    is_null_key = F.col("key_value").isNull()
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter(is_null_key | (F.col("occurrences") > 1))
        .select(
            "key_value",
            F.when(is_null_key, "null").otherwise("repeated").alias("problem"),
            "occurrences",
        )
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise `PrimaryKeyError` unless `key` is unique and never null."""
    if violation := find_key_violations(df, key).orderBy("key_value").first():
        raise PrimaryKeyError(
            f"{key} is no primary key: {violation.key_value} occurs {violation.occurrences} time(s)"
        )
