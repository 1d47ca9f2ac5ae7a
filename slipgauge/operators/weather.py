"""Compare weather readings with planned task dates and reported weather delays.

Readings are first aggregated to one row per project and day. A project's window partition then
holds at most one row per calendar day, regardless of how many readings it has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline_outer,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import flag
from slipgauge.functions.dates import REPORT_DATE
from slipgauge.functions.numbers import percent
from slipgauge.operators.ordered import as_of_join
from slipgauge.operators.skew import find_heavy_keys
from slipgauge.operators.tables import union_by_name, without_copies

# Lookback window for validating a weather claim, in days, including the report date.
CLAIM_WEEK_DAYS = 7


def _work_stopped_flag() -> Column:
    return flag(col("work_stop_flag") == codes.YES)


def _valid_readings(weather: DataFrame) -> DataFrame:
    """Rename ``weather_date`` to ``day`` and drop readings with a null project id or date."""
    renamed = weather.withColumnRenamed("weather_date", "day")
    return renamed.dropna(subset=["project_id", "day"])


def task_weather_exposure(tasks: DataFrame, weather: DataFrame) -> DataFrame:
    """Sum logged days, work-stop days and rainfall over each task's planned date range.

    Each metric is the project's running total on the end date minus that on the day before the
    start date. A task therefore needs only two as-of lookups, regardless of its duration.
    """
    daily_aggs = {
        "logged_days": lit(1),
        "stop_days": F.max(_work_stopped_flag()),
        "total_rainfall_mm": F.max("rainfall_mm"),
    }
    window = Window.partitionBy("project_id").orderBy("day")
    running_sums = struct(
        *(F.sum(name).over(window).alias(name) for name in daily_aggs)
    )
    running_totals = (
        _valid_readings(weather)
        .groupBy("project_id", "day")
        .agg(*(expr.alias(name) for name, expr in daily_aggs.items()))
        .select(
            "project_id", "day", lit(0).alias("row_id"), running_sums.alias("state")
        )
    )

    start = col("planned_start_date")
    end = col("planned_end_date")
    bounds = (
        struct(day.alias("day"), lit(sign).alias("sign"))
        for day, sign in [(date_sub(start, 1), -1), (end, 1)]
    )
    exploded_bounds = inline_outer(when(start <= end, array(*bounds)))
    probes = tasks.select("project_id", col("task_id").alias("row_id"), exploded_bounds)
    range_totals = (
        coalesce(F.sum(col("sign") * col(f"state.{name}")), lit(0)).alias(name)
        for name in daily_aggs
    )
    return (
        as_of_join(
            probes, running_totals, "project_id", find_heavy_keys(tasks, "project_id")
        )
        .groupBy(col("row_id").alias("task_id"), "project_id")
        .agg(*range_totals)
        .withColumn("total_rainfall_mm", col("total_rainfall_mm").cast("decimal(20,2)"))
    )


def weather_claim_check(updates: DataFrame, weather: DataFrame) -> DataFrame:
    """Count each project's weather-delay claims by whether the trailing week had a work stoppage.

    A claim is unsupported if that week has readings but no stoppage, and unlogged if it has no
    readings.
    """
    weather_delays = updates.where(col("delay_reason_code") == codes.WEATHER_IMPACT)
    claims = without_copies(
        weather_delays, "update_id", "project_id", "update_date"
    ).dropna()
    events = union_by_name(
        [
            claims.selectExpr("project_id", "update_date AS day", "1 AS claimed"),
            _valid_readings(weather).select(
                "project_id", "day", _work_stopped_flag().alias("stopped")
            ),
        ]
    )
    lookback_window = (
        Window.partitionBy("project_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - CLAIM_WEEK_DAYS, Window.currentRow)
    )
    evidence = col("evidence")

    def count_claims(condition: Column) -> Column:
        return F.sum(when(condition, col("claimed")).otherwise(0))

    return (
        events.groupBy("project_id", "day")
        .agg(count("claimed").alias("claimed"), F.max("stopped").alias("stopped"))
        .withColumn("evidence", F.max("stopped").over(lookback_window))
        .where("claimed > 0")
        .groupBy("project_id")
        .agg(
            F.sum("claimed").alias("claims"),
            count_claims(evidence == 1).alias("supported_claims"),
            count_claims(evidence == 0).alias("unsupported_claims"),
            count_claims(evidence.isNull()).alias("unlogged_claims"),
        )
        .withColumn("supported_pct", percent(col("supported_claims"), col("claims")))
    )


def weather_log_gaps(
    projects: DataFrame, weather: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row per gap in readings between a project's start and end, capped at ``as_of``.

    The end is the revised end date, falling back to the planned one. If the start date is null,
    the range begins at the first reading.
    """
    last_due = least(coalesce("revised_end_date", "planned_end_date"), lit(as_of))
    # A sentinel row the day after the end closes the last gap of a log that ends early or is empty.
    sentinels = projects.select("project_id", "start_date", last_due.alias("last_due"))
    sentinels = sentinels.withColumn("day", date_add("last_due", 1))
    project_window = Window.partitionBy("project_id")
    gap_start = date_add(lag("day").over(project_window.orderBy("day")), 1)
    return (
        union_by_name(
            [_valid_readings(weather).select("project_id", "day").distinct(), sentinels]
        )
        .withColumns(
            {
                name: F.max(name).over(project_window)
                for name in ("start_date", "last_due")
            }
        )
        .where("last_due IS NOT NULL")
        .select(
            "project_id",
            greatest(gap_start, "start_date").alias("first_missing"),
            least(date_sub("day", 1), "last_due").alias("last_missing"),
        )
        .withColumn("missing_days", datediff("last_missing", "first_missing") + 1)
        .where("missing_days > 0")
    )


def stop_days(weather: DataFrame) -> DataFrame:
    """Return each work-stop reading as a one-day interval."""
    stop_readings = _valid_readings(weather).where(col("work_stop_flag") == codes.YES)
    return stop_readings.selectExpr(
        "project_id", "day AS first_date", "day AS last_date"
    )


def merge_stop_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each project's overlapping or adjacent intervals, with lengths in ``stop_days``."""
    window = Window.partitionBy("project_id").orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", flag(datediff("first_date", prev_max_end) > 1)
        )
        .withColumn("spell", F.sum("after_gap").over(window))
        .groupBy("project_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("stop_days", datediff("last_date", "first_date") + 1)
        .drop("spell")
    )
