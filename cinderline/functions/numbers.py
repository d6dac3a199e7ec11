"""Numeric expressions that avoid the precision and rounding errors of naive implementations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark sorts above infinity. Nulls propagate."""
    return F.abs(col_name) < INFINITY


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.when(is_finite(col_name), F.col(col_name))


def truncated_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide without floating-point error, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers without floating-point error, rounding toward negative infinity."""
    return truncated_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def rounded_ratio(total: Column, count: Column, digits: int = 1) -> Column:
    """Return `total / count` rounded once, with ties away from zero, or null if `count` is 0.

    Uses integer division because doubles misround ties (23/80 would give 28.7%) and decimal division rounds twice.
    """
    scaled_total = total.cast("decimal(30,6)") * 10**digits
    scaled_ratio = truncated_divide(
        F.abs(scaled_total) * 2 + count, F.when(count != 0, count * 2)
    )
    return F.when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / 10**digits


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(part * 100, total)


def rounded_mean(column: Column | str, digits: int = 1) -> Column:
    """Aggregate an integer or decimal column to its exact mean, rounded once. Nulls are ignored."""
    return rounded_ratio(F.sum(column), F.count(column), digits)


def rate_percent(flag: Column | str) -> Column:
    """Aggregate a 0/1 flag to its mean as a percentage, rounded to one decimal place."""
    return percent(F.sum(flag), F.count(flag))


def format_plain_decimal(col_name: str) -> Column:
    """Format a double as the shortest round-trip string with at least one decimal place and no exponent.

    Magnitudes of ten million or more fall back to Spark's string cast.
    """
    value = F.col(col_name)
    candidates = F.array(
        *(F.format_string(f"%.{precision}e", value) for precision in range(17))
    )

    def expand_exponent(scientific: Column) -> Column:
        sign, lead, frac, exp = (
            F.regexp_extract(scientific, r"^(-?)(\d)\.?(\d*)e(.*)", n)
            for n in (1, 2, 3, 4)
        )
        exp = exp.try_cast("int")
        digits = F.concat(
            F.repeat(F.lit("0"), -exp),
            lead,
            F.rpad(frac, F.greatest(F.length(frac), exp + 1), "0"),
        )
        return F.concat(
            sign, F.overlay(digits, F.lit("."), F.greatest(exp, F.lit(0)) + 2, 0)
        )

    lossless = F.filter(
        candidates, lambda scientific: scientific.try_cast("double") == value
    )
    return F.when(
        F.abs(value) < 1e7,
        F.get(F.transform(F.slice(lossless, 1, 1), expand_exponent), 0),
    ).otherwise(value.cast("string"))
