"""Flags, lookups and bucketing. Null conditions count as false, so nulls do not propagate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. The flag is numeric so that it can be summed."""
    return when(condition, 1).otherwise(0).cast("tinyint")


def first_match(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Build a CASE WHEN that returns the value of the first true condition, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def map_codes(column: str, mapping: Mapping[str, Any], default: Any) -> Column:
    """Map the codes in a column to values, using ``default`` for null or unmapped codes."""
    code = col(column)
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def count_code(column: str, code: str) -> Column:
    """Count the rows in each group that match the code exactly."""
    return count_if(col(column) == code)
