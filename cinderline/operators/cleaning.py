"""Data cleaning: deduplication, missing values, type casting, text normalization and labeling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.fire import risk_class, season
from cinderline.functions.text import normalize_label
from cinderline.operators.columns import compute_once
from cinderline.operators.joins import LARGE_BLOOM_FILTER_BLOCKS, bloom_prefilter
from cinderline.operators.quantiles import exact_medians
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    DRY_AIR_HUMIDITY,
    DRY_MONTHS,
    FILE_COLUMNS,
    IMPUTABLE_COLUMNS,
    FWI_COLUMN,
    INTEGER_COLUMNS,
    LONG_DROUGHT_DAYS,
    REQUIRED_COLUMNS,
    RISK_CLASSES,
    RISK_THRESHOLDS,
)
from cinderline.sources.scratch import materialize


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values have a single representation."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.selectExpr(
        *(
            f"nanvl(`{c}`, NULL) AS `{c}`" if c in float_columns else f"`{c}`"
            for c in df.columns
        )
    )


def deduplicate(
    df: DataFrame,
    columns: Sequence[str] = FILE_COLUMNS,
    order: str = "src_pos",
    **aggregates: Column,
) -> DataFrame:
    """Return one row per distinct combination of `columns`, with the minimum `order` and any additional `aggregates`.

    NaN is treated as null, nulls compare equal, -0.0 equals 0.0 and strings are compared exactly. Duplicates are
    partially aggregated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        nan_to_null(df)
        .groupBy(*columns)
        .agg(F.min(order).alias(order), *extra_aggregates)
    )


def deduplicate_stored(
    df: DataFrame,
    columns: Sequence[str] = FILE_COLUMNS,
    order: str = "src_pos",
    reread: bool = False,
) -> DataFrame:
    """Deduplicate as `deduplicate` does and add a `copies` count. `df` must be deterministic and cheap to rescan.

    Only fingerprints are shuffled for the full table. Rows with a unique fingerprint pass through; the rest are
    compared by value, so hash collisions never merge distinct rows. Set `reread` if the result will be scanned more
    than once: the deduplicated candidates are then materialized, so later scans do not shuffle any rows.
    """
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    normalized = {
        name: F.col(name) + 0
        for name, dtype in df.select(*columns).dtypes
        if dtype in ("double", "float")
    }
    rows = nan_to_null(df.select(*columns, order)).withColumns(normalized)
    rows, join_keys = compute_once(rows, _fingerprint=F.xxhash64(*columns)), [
        "_fingerprint"
    ]
    duplicate_keys = materialize(
        rows.groupBy(*join_keys).count().filter("count > 1").drop("count")
    )
    candidates, unique_rows = (
        bloom_prefilter(rows, duplicate_keys, join_keys, how, LARGE_BLOOM_FILTER_BLOCKS)
        for how in ("left_semi", "left_anti")
    )
    unique_rows = unique_rows.select(*columns, order, F.lit(1).cast("long"))
    deduped = deduplicate(candidates, columns, order, copies=F.count("*"))
    return (materialize(deduped) if reread else deduped).union(unique_rows)


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a predicate for rows where any of `columns` is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows where any required column is null or NaN."""
    return df.dropna(subset=list(required))


def cast_integers(df: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Cast columns to int, truncating toward zero. Missing or out-of-range values fail the job."""
    cast_template = "coalesce(try_cast(`{0}` AS int), raise_error('{0} must be a number that fits an integer'))"
    return df.withColumns(
        {name: F.expr(cast_template.format(name)) for name in columns}
    )


def normalize_text(
    df: DataFrame, columns: Sequence[str] = (LAND_COVER_COLUMN,)
) -> DataFrame:
    """Trim whitespace and lowercase text columns, converting empty results to null."""
    return df.withColumns({name: normalize_label(name) for name in columns})


def fill_gaps(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls using the per-column `values`. Columns mapped to None keep their nulls."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def impute_median(
    df: DataFrame, columns: Sequence[str] = IMPUTABLE_COLUMNS
) -> DataFrame:
    """Impute null and NaN values with each column's exact median over the whole table."""
    return fill_gaps(nan_to_null(df), exact_medians(df, columns))


def classify_risk(
    df: DataFrame,
    column: str = FWI_COLUMN,
    cuts: Sequence[float] = RISK_THRESHOLDS,
    labels: Sequence[str] = RISK_CLASSES,
) -> DataFrame:
    """Add `risco_classe`, the risk class derived from the fire weather index."""
    return df.withColumn("risco_classe", risk_class(F.col(column), cuts, labels))


def label_season(
    df: DataFrame, first: int = DRY_MONTHS[0], last: int = DRY_MONTHS[1]
) -> DataFrame:
    """Add the season label `estacao`: dry from month `first` to month `last`, otherwise wet."""
    return df.withColumn("estacao", season((first, last)))


def filter_critical(
    df: DataFrame,
    label: str = RISK_CLASSES[-1],
    humidity: float = DRY_AIR_HUMIDITY,
    dry_days: int = LONG_DROUGHT_DAYS,
) -> DataFrame:
    """Keep rows in risk class `label` with relative humidity below `humidity` and over `dry_days` days without rain."""
    return df.filter(
        (F.col("risco_classe") == label)
        & (F.col("umidade_relativa") < humidity)
        & (F.col("dias_sem_chuva") > dry_days)
    )
