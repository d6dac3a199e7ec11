"""Column expressions for fire observations: risk classes, seasons and validation of raw values.

The predicates are false for NaN, so they can filter raw rows at scan time, before any cleaning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderline.functions.geo import has_valid_coordinates
from cinderline.schemas import (
    DRY_MONTHS,
    DRY_SEASON,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
    RISK_CLASSES,
    RISK_THRESHOLDS,
    WET_SEASON,
)

# Parquet sorts -0.0 below 0.0, so pushing down a lower bound of 0.0 could skip rows that Spark treats as zero.
NEGATIVE_ZERO = -0.0
VALID_FWI_RANGE = (NEGATIVE_ZERO, 500)


def risk_class(
    index: Column,
    thresholds: Sequence[float | Column] = RISK_THRESHOLDS,
    labels: Sequence[str] = RISK_CLASSES,
) -> Column:
    """Return the first class whose threshold exceeds the index. Null and NaN conservatively get the highest class."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError(
            f"{len(thresholds)} cuts need {len(thresholds) + 1} labels, not {len(labels)}"
        )
    return F.coalesce(
        *(F.when(index < bound, label) for bound, label in zip(thresholds, labels)),
        F.lit(labels[-1]),
    )


def season(dry_months: tuple[int, int] = DRY_MONTHS) -> Column:
    """Return the season for the month column `mes`. Any value outside the dry months, including null, maps to wet."""
    return F.when(F.col("mes").between(*dry_months), DRY_SEASON).otherwise(WET_SEASON)


def _is_integer_between(col_name: str, lower: float, upper: float) -> Column:
    return F.col(col_name).between(lower, upper) & (F.rint(col_name) == F.col(col_name))


def has_valid_month() -> Column:
    """Check that `mes` is an integer from 1 to 12."""
    return _is_integer_between("mes", 1, 12)


def has_fire_label() -> Column:
    """Check that the fire flag is 0 or 1."""
    return _is_integer_between(FIRE_FLAG_COLUMN, NEGATIVE_ZERO, 1)


def has_valid_fwi() -> Column:
    """Check that the fire weather index is in the valid range, which excludes error codes."""
    return F.col(FWI_COLUMN).between(*VALID_FWI_RANGE)


def is_fire() -> Column:
    """Check that the fire flag is 1."""
    return F.col(FIRE_FLAG_COLUMN) == 1


def is_geolocated_fire() -> Column:
    """Check that the row is a fire with valid coordinates."""
    return is_fire() & has_valid_coordinates()


def is_valid_for_monthly_totals() -> Column:
    """Check that a raw row has the month, label, temperature and humidity required for running monthly totals."""
    is_present = [
        F.col(name).isNotNull() & ~F.isnan(name)
        for name in ("temperatura_c", "umidade_relativa")
    ]
    return has_valid_month() & has_fire_label() & is_present[0] & is_present[1]
