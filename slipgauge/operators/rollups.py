"""Per-project aggregations of the plan and log tables.

Each input is aggregated to one row per project before joining, which avoids join fan-out and key
skew. Null and unknown project ids are grouped like any other. Deduplicating a log requires a
shuffle; set ``has_duplicates`` to False to skip it for a fact table with validated unique keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from slipgauge import codes
from slipgauge.functions.conditions import count_code
from slipgauge.functions.numbers import exact_mean
from slipgauge.operators.tables import latest_per_key, union_by_name, without_copies

# Sort order of a task's reports. A report with a null date sorts before any dated one.
REPORT_ORDER = ("update_date", "update_id")

# Count columns used by the risk score, as returned by ``risk_counts``.
RISK_COUNTS = ("total_tasks", "blocked_tasks_count", "work_stop_days", "open_issues")

_COUNTED_REASONS = {
    "material_delays": codes.MATERIAL_DELAY,
    "labour_delays": codes.LABOUR_SHORTAGE,
    "weather_delays": codes.WEATHER_IMPACT,
    "approval_delays": codes.APPROVAL_PENDING,
}


def has_status(status: str) -> Column:
    """Check whether a progress report has the given status. A null status yields false."""
    return col("status_flag").eqNullSafe(status)


def has_delay_reason() -> Column:
    """Check whether a progress report gives a delay reason."""
    return col("delay_reason_code") != codes.NO_DELAY


def latest_reports(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of each task's latest report. Null task ids form one group."""
    return latest_per_key(
        updates.select("task_id", *REPORT_ORDER, *columns), ["task_id"], REPORT_ORDER
    )


def latest_task_status(updates: DataFrame) -> DataFrame:
    """Return the current state of every task that has at least one report."""
    state_cols = (
        "actual_pct_complete",
        "planned_pct_complete",
        "status_flag",
        "delay_reason_code",
    )
    latest = latest_reports(updates, "project_id", *state_cols)
    return latest.select(
        "task_id", "project_id", "update_id", "update_date", *state_cols
    )


def work_stops(weather: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated work-stop readings with their project id and the given columns."""
    stop_readings = weather.where(col("work_stop_flag") == codes.YES)
    return without_copies(stop_readings, "weather_id", "project_id", *columns)


def open_issues(issues: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated open issues with their project id and the given columns."""
    open_rows = issues.where(col("issue_status") == codes.OPEN)
    return without_copies(open_rows, "issue_id", "project_id", *columns)


def count_per_project(**sources: DataFrame) -> DataFrame:
    """Count rows per project in each named DataFrame, using a single shuffle."""
    tagged = union_by_name(
        df.select("project_id", lit(index).alias("source"))
        for index, df in enumerate(sources.values())
    )
    return tagged.groupBy("project_id").agg(
        *(
            count_if(col("source") == index).alias(name)
            for index, name in enumerate(sources)
        )
    )


def risk_counts(
    tasks: DataFrame, updates: DataFrame, issues: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute only the four counts used by the risk score, filtering before the shuffle."""
    latest = latest_reports(
        updates, "project_id", has_status(codes.BLOCKED).alias("blocked")
    )
    return count_per_project(
        total_tasks=tasks,
        blocked_tasks_count=latest.where("blocked"),
        work_stop_days=work_stops(weather),
        open_issues=open_issues(issues),
    )


def task_counts(tasks: DataFrame) -> DataFrame:
    """Count total and critical tasks per project."""
    return tasks.groupBy("project_id").agg(
        count("*").alias("total_tasks"),
        count_code("critical_flag", codes.YES).alias("critical_tasks"),
    )


def task_progress_summary(updates: DataFrame) -> DataFrame:
    """Compute mean completion, mean velocity and status counts from each task's latest report.

    Velocity is the mean of the actual / planned ratios. Ratios have 20 decimal places and their
    mean is rounded to 16, so repeating decimals such as thirds add up without rounding error.
    """
    actual = col("actual_pct_complete")
    planned = col("planned_pct_complete")
    latest = latest_reports(updates, "project_id", actual, planned, "status_flag")
    ratios = latest.withColumn(
        "ratio", when(planned > 0, actual / planned.cast("decimal(17,2)"))
    )
    return ratios.groupBy("project_id").agg(
        exact_mean(actual).alias("avg_completion"),
        F.round(try_divide(F.sum("ratio"), count("ratio")), 16).alias("avg_velocity"),
        count_code("status_flag", codes.BLOCKED).alias("blocked_count"),
        count_code("status_flag", codes.COMPLETED).alias("completed_count"),
        count_code("status_flag", codes.IN_PROGRESS).alias("in_progress_count"),
    )


def delay_reason_counts(updates: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Count reports per project for each of the four main delay reasons, over the whole log."""
    # Null out the ids of all other reports so that deduplication collapses them before the shuffle.
    is_counted = col("delay_reason_code").isin(*_COUNTED_REASONS.values())
    reports = updates.withColumn("update_id", when(is_counted, col("update_id")))
    counts = (
        count_code("delay_reason_code", reason).alias(name)
        for name, reason in _COUNTED_REASONS.items()
    )
    if has_duplicates:
        reports = without_copies(
            reports, "update_id", "project_id", "delay_reason_code"
        )
    return reports.groupBy("project_id").agg(*counts)


def issue_counts(issues: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Count each project's issues by severity, status and type, and average the approval delay."""
    input_cols = ("severity", "issue_status", "issue_type", "approval_delay_days")
    if has_duplicates:
        issues = without_copies(issues, "issue_id", "project_id", *input_cols)
    return issues.groupBy("project_id").agg(
        count("*").alias("total_issues"),
        count_code("severity", codes.HIGH).alias("high_severity_issues"),
        count_code("issue_status", codes.OPEN).alias("open_issues"),
        exact_mean("approval_delay_days").alias("avg_approval_delay"),
        count_code("issue_type", codes.NCR).alias("ncr_count"),
        count_code("issue_type", codes.RFI).alias("rfi_count"),
        count_code("issue_type", codes.SAFETY).alias("safety_count"),
    )


def weather_counts(weather: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Count each project's work-stop and severe-weather readings, and average the rainfall."""
    input_cols = ("work_stop_flag", "weather_severity", "rainfall_mm")
    if has_duplicates:
        weather = without_copies(weather, "weather_id", "project_id", *input_cols)
    return weather.groupBy("project_id").agg(
        count_code("work_stop_flag", codes.YES).alias("work_stop_days"),
        count_code("weather_severity", codes.SEVERE).alias("severe_weather_days"),
        exact_mean("rainfall_mm").alias("avg_rainfall"),
    )


def dependency_counts(dependencies: DataFrame) -> DataFrame:
    """Count critical dependencies per project. The table has no key, so it is not deduplicated."""
    return dependencies.groupBy("project_id").agg(
        count_code("critical_dependency_flag", codes.YES).alias("critical_dependencies")
    )
