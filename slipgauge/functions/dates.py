"""Calendar expressions and the default reporting period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    last_day,
    lit,
    sequence,
    transform,
    weekday,
)

# Default start date and as-of date for historical jobs.
HISTORY_START = date(2022, 1, 1)
REPORT_DATE = date(2025, 3, 31)


@dataclass(frozen=True)
class Period:
    """The month-end dates from ``first`` to ``last``, excluding an incomplete final month."""

    first: date = HISTORY_START
    last: date = REPORT_DATE

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period ends on {self.last}, before it begins on {self.first}."
            )

    @classmethod
    def ending(cls, last: date, months: int) -> Period:
        """Create a period covering the latest ``months`` month ends on or before ``last``."""
        end = _month_end_on_or_before(last)
        year, month = divmod(end.year * 12 + end.month - months, 12)
        return cls(date(year, month + 1, 1), last)

    def month_ends(self) -> Column:
        """Return the period's month-end dates as an array column."""
        first = lit(self.first.replace(day=1))
        last = lit(self.last)
        end_dates = transform(sequence(first, last, expr("INTERVAL 1 MONTH")), last_day)
        return F.filter(end_dates, lambda end_date: end_date <= last)

    def has_seen(self, date_col: str) -> Column:
        """Return a filter for non-null dates on or before the period's last month end."""
        return col(date_col) <= _month_end_on_or_before(self.last)

    def first_month_end_from(self, date_col: str) -> Column:
        """Return the first month end on or after both the date and the start of the period."""
        return last_day(greatest(date_col, lit(self.first)))


def _month_end_on_or_before(day: date) -> date:
    return (day + timedelta(days=1)).replace(day=1) - timedelta(days=1)


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def month_number(date_col: str) -> Column:
    """Return the month as a yyyyMM integer such as 202503, or 0 if the date is null."""
    return coalesce(F.year(date_col) * 100 + F.month(date_col), lit(0))
