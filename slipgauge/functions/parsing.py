"""Strict parsing of strings into numbers and dates.

A plain cast is too lenient for site records: it parses ``2024-07`` as the first of July.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Null marker used in CSV files.
NULL_TEXT = "NULL"

# Accepted formats for integers, decimals and dates.
_TYPE_PATTERNS = {
    IntegralType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``; return null if malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return text
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"Cannot parse text as {data_type.simpleString()}.")


def is_blank(text: Column) -> Column:
    """Check whether a numeric or date CSV field is missing, as opposed to malformed."""
    return text.isNull() | text.isin("", NULL_TEXT)
