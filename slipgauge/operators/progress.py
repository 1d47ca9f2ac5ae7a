"""Time series analysis of task progress reports: anomalies, blocked spells and velocity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    regr_slope,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_date,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import flag
from slipgauge.functions.dates import REPORT_DATE
from slipgauge.functions.numbers import clamp
from slipgauge.operators.ordered import (
    WindowCalculation,
    previous_value,
    apply_windows,
    preceding_sum,
)
from slipgauge.operators.quantiles import estimated_quantiles
from slipgauge.operators.rollups import REPORT_ORDER, has_status, latest_reports
from slipgauge.operators.skew import find_heavy_keys
from slipgauge.operators.tables import union_by_name, without_copies
from slipgauge.session import checkpoint

# Forecast horizons in days.
HORIZONS = (30, 60, 90)

# A fitted velocity smaller than this is floating-point noise from a flat series.
_VELOCITY_EPSILON = 1e-9

# Theta sketches keep 2 ** 14 hashes: exact up to that count, with about 0.8% error beyond it.
_SKETCH_BITS = 14


def apply_report_windows(
    updates: DataFrame,
    columns: Sequence[Column | str],
    calculations: Mapping[str, WindowCalculation],
) -> DataFrame:
    """Return deduplicated, dated task reports with ``columns`` and one column per calculation."""
    dated = updates.dropna(subset=["task_id", "update_date"])
    reports = dated.select("task_id", *REPORT_ORDER, *columns)
    return apply_windows(
        reports,
        "task_id",
        REPORT_ORDER,
        calculations,
        find_heavy_keys(dated, "task_id"),
    )


def progress_log_anomalies(updates: DataFrame) -> DataFrame:
    """Return one row per inconsistency within a report or with the task's previous report."""
    compared_columns = ("actual_pct_complete", "status_flag")
    calculations = {"before": previous_value(struct("update_date", *compared_columns))}
    actual = col("actual_pct_complete")
    status = col("status_flag")
    is_completed = status == codes.COMPLETED
    is_incomplete = status.isin(codes.IN_PROGRESS, codes.BLOCKED)
    checks = {
        "progress_fell": actual < col("before.actual_pct_complete"),
        "reopened": (col("before.status_flag") == codes.COMPLETED) & is_incomplete,
        "same_day": col("before.update_date") == col("update_date"),
        "out_of_range": ~actual.between(0, 100),
        "status_mismatch": (is_completed & (actual < 100))
        | (is_incomplete & (actual >= 100)),
    }
    anomalies = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        apply_report_windows(updates, compared_columns, calculations)
        .select(
            "update_id", explode(anomalies).alias("anomaly"), "task_id", "update_date"
        )
        .where("anomaly IS NOT NULL")
    )


def blocked_spells(updates: DataFrame) -> DataFrame:
    """Return one row per run of consecutive blocked reports on a task, with its start and end.

    This is a gaps-and-islands grouping: a spell's reports and the report that ends it all have the
    same number of preceding unblocked reports, so that count identifies the spell.
    """
    is_blocked = col("blocked")
    columns = (
        "project_id",
        "delay_reason_code",
        has_status(codes.BLOCKED).alias("blocked"),
    )
    report_struct = struct(*REPORT_ORDER, "project_id", "delay_reason_code")
    return (
        apply_report_windows(
            updates, columns, {"spell": preceding_sum(flag(~is_blocked))}
        )
        .groupBy("task_id", "spell")
        .agg(
            F.min(when(is_blocked, report_struct)).alias("first"),
            count_if(is_blocked).alias("update_count"),
            F.max(when(~is_blocked, col("update_date"))).alias("released_on"),
        )
        .where("update_count > 0")
        .select(
            col("first.update_id").alias("first_update_id"),
            "task_id",
            "first.project_id",
            col("first.update_date").alias("blocked_from"),
            "released_on",
            datediff("released_on", "first.update_date").alias("blocked_days"),
            "update_count",
            "first.delay_reason_code",
        )
    )


def overdue_tasks(
    tasks: DataFrame, updates: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return tasks past their planned end date and not reported complete, ranked per project."""
    as_of_date = lit(as_of)
    updates_to_date = updates.where(col("update_date") <= as_of_date)
    past_due = tasks.where(col("planned_end_date") < as_of_date)
    overdue = (
        past_due.select("task_id", "project_id", "critical_flag", "planned_end_date")
        .join(
            latest_reports(updates_to_date, "status_flag", "actual_pct_complete"),
            "task_id",
            "left",
        )
        .where(~has_status(codes.COMPLETED))
    )
    order_by = ["planned_end_date", "task_id"]
    calculations = {"ahead": preceding_sum(lit(1))}
    return apply_windows(
        overdue,
        "project_id",
        order_by,
        calculations,
        find_heavy_keys(past_due, "project_id"),
    ).select(
        "task_id",
        "project_id",
        "critical_flag",
        datediff(as_of_date, "planned_end_date").alias("days_overdue"),
        datediff(as_of_date, "update_date").alias("days_silent"),
        "status_flag",
        "actual_pct_complete",
        (col("ahead") + 1).alias("overdue_rank"),
    )


def task_completion_forecast(
    updates: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Forecast progress by least squares for incomplete tasks with reports on at least 3 days."""
    slope = regr_slope("pct", unix_date("update_date"))
    velocities = (
        updates.dropna(subset=["task_id", "update_date", "actual_pct_complete"])
        .groupBy("task_id", "update_date")
        .agg(max_by("actual_pct_complete", "update_id").alias("pct"))
        .groupBy("task_id")
        .agg(
            F.max("update_date").alias("last_date"),
            max_by("pct", "update_date").alias("last_pct"),
            count("*").alias("report_count"),
            when(F.abs(slope) < _VELOCITY_EPSILON, 0.0)
            .otherwise(slope)
            .alias("pct_per_day"),
        )
        .where("report_count >= 3 AND last_pct < 100")
    )
    return velocities.withColumns(
        {
            f"pct_in_{days}": clamp(
                col("last_pct") + col("pct_per_day") * days, 0.0, 100.0
            )
            for days in horizons
        }
    )


def approx_variance_quantiles(
    updates: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate quantiles of actual minus planned progress over all reports of each project."""
    pct_columns = ["actual_pct_complete", "planned_pct_complete"]
    return (
        without_copies(
            updates.dropna(subset=pct_columns), "update_id", "project_id", *pct_columns
        )
        .withColumn(
            "variance", col("actual_pct_complete") - col("planned_pct_complete")
        )
        .groupBy("project_id")
        .agg(*estimated_quantiles("variance", percentiles))
    )


def approx_active_tasks(updates: DataFrame) -> DataFrame:
    """Estimate distinct counts of reporting and blocked tasks per period.

    The log is scanned once to build monthly sketches, which are unioned for the yearly and overall
    counts. A theta sketch retains the smallest hashes, so duplicates and row order do not affect
    the estimates.
    """
    task_id = col("task_id")
    sketch_inputs = {
        "reporting_tasks": task_id,
        "blocked_tasks": when(has_status(codes.BLOCKED), task_id),
    }
    monthly_sketches = checkpoint(
        updates.dropna(subset=["task_id", "update_date"])
        .groupBy(trunc("update_date", "month").alias("month"))
        .agg(
            *(
                theta_sketch_agg(ids, _SKETCH_BITS).alias(name)
                for name, ids in sketch_inputs.items()
            )
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in sketch_inputs
    ]
    period_groups = [
        monthly_sketches.groupBy(
            lit(unit).alias("period"), trunc("month", unit).alias("period_start")
        )
        for unit in ("month", "year")
    ]
    overall = monthly_sketches.select(lit("all").alias("period"), *estimates)
    return union_by_name(
        [*(grouped.agg(*estimates) for grouped in period_groups), overall]
    )
