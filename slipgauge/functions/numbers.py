"""Exact arithmetic. Published metrics are computed on decimals and rounded only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

# Holds any 64-bit total; dividing it by a count leaves 18 decimal places.
_SUM_TYPE = DecimalType(22, 2)


def exact_mean(values: Column | str) -> Column:
    """Aggregate values with up to two decimal places to a decimal mean, or null if there are none.

    ``avg`` is not used because it returns a double, or a decimal that is already rounded.
    """
    return try_divide(F.sum(values).cast(_SUM_TYPE), count(values))


def mean(values: Column | str) -> Column:
    """Return the group mean as a double that does not depend on row order."""
    return exact_mean(values).cast("double")


def exact_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a decimal, or null if the total is 0."""
    return try_divide((part.cast("bigint") * 100).cast(_SUM_TYPE), total)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a double, or null if the total is 0.

    Multiplying first means only the division rounds, so exactly 14.4% equals the literal 14.4.
    """
    return try_divide(part * 100.0, total)


def round_to_decimal(value: Column, scale: int) -> Column:
    """Round half away from zero to a decimal with precision 10, returning null on overflow."""
    return value.try_cast(DecimalType(10, scale))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def has_variation(values: Column) -> Column:
    """Check whether the values in a group differ.

    Variance is unreliable for this, as merging partial aggregates adds floating-point error.
    """
    return F.min(values) < F.max(values)


def correlation(x: str, y: str) -> Column:
    """Aggregate non-null pairs to a Pearson correlation, or null if either column is constant."""
    non_null = col(x).isNotNull() & col(y).isNotNull()
    defined = has_variation(when(non_null, col(x))) & has_variation(
        when(non_null, col(y))
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(defined, clamp(try_divide(regr_sxy(y, x), denominator), -1.0, 1.0))
