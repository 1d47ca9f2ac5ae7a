"""Dimension tables of the star schema: projects, tasks, delay reasons and dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    datediff,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from slipgauge import codes, schemas
from slipgauge.functions.conditions import map_codes
from slipgauge.functions.numbers import exact_percent, round_to_decimal
from slipgauge.operators.ordered import add_surrogate_keys
from slipgauge.operators.rollups import has_delay_reason
from slipgauge.operators.scoring import delay_days
from slipgauge.operators.tables import conform_schema, union_by_name
from slipgauge.sources.portfolio import Portfolio


def dim_projects(projects: DataFrame) -> DataFrame:
    """Build the project dimension.

    Adds delay days, actual duration and delay as a percentage of the contract duration.
    """
    delay_pct = exact_percent(delay_days(), col("contract_duration_days"))
    enriched = projects.withColumns(
        {
            "actual_delay_days": delay_days(),
            "actual_duration_days": datediff("revised_end_date", "start_date"),
            "delay_percentage": round_to_decimal(delay_pct, 2),
        }
    )
    return conform_schema(enriched, schemas.DIM_PROJECTS)


def dim_tasks(tasks: DataFrame) -> DataFrame:
    """Build the task dimension by conforming the baseline plan to its declared schema."""
    return conform_schema(tasks, schemas.DIM_TASKS)


def reason_category(reason_col: str) -> Column:
    """Map the delay reason code in ``reason_col`` to its category."""
    return map_codes(reason_col, codes.REASON_CATEGORIES, codes.OTHER_CATEGORY)


def dim_delay_reasons(updates: DataFrame) -> DataFrame:
    """Return the distinct delay reasons in ``updates``, with surrogate keys ordered by code."""
    reasons = updates.where(has_delay_reason()).selectExpr(
        "delay_reason_code AS reason_code"
    )
    return add_surrogate_keys(
        reasons.distinct(), ["reason_code"], "reason_id"
    ).withColumns(
        {
            "reason_description": col("reason_code"),
            "reason_category": reason_category("reason_code"),
        }
    )


def dim_date(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest input date.

    The input DataFrames must contain only date columns.
    """
    date_ranges = union_by_name(
        df.select(
            array_min(array(*map(F.min, df.columns))).alias("earliest"),
            array_max(array(*map(F.max, df.columns))).alias("latest"),
        )
        for df in date_dfs
    )
    date_col = "calendar_date"
    return (
        date_ranges.select(sequence(F.min("earliest"), F.max("latest")).alias("days"))
        .select(explode("days").alias(date_col))
        .select(
            date_col,
            year(date_col).alias("year"),
            quarter(date_col).alias("quarter"),
            month(date_col).alias("month"),
            dayofmonth(date_col).alias("day"),
            (weekday(date_col) + 1).alias("iso_weekday"),
        )
    )


def portfolio_calendar(portfolio: Portfolio) -> DataFrame:
    """Build a date dimension covering the date range of the portfolio's plans and logs."""
    return dim_date(
        [
            portfolio.projects.select(
                "start_date", "planned_end_date", "revised_end_date"
            ),
            portfolio.tasks.select("planned_start_date", "planned_end_date"),
            portfolio.updates.select("update_date", "actual_start_date"),
            portfolio.issues.select("reported_date"),
            portfolio.weather.select("weather_date"),
        ]
    )
