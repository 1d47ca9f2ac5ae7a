"""Issue analysis over time: backlog ageing and impact on task progress."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import count_code, first_match
from slipgauge.functions.dates import REPORT_DATE
from slipgauge.operators.ordered import as_of_join
from slipgauge.operators.rollups import open_issues
from slipgauge.operators.skew import find_heavy_keys

# Age band labels for open issues, keyed by inclusive upper bound in days.
AGE_BANDS = {30: "0-30", 90: "31-90", 365: "91-365"}


def open_issue_ageing(
    projects: DataFrame, issues: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the open issues of known projects by contractor, issue type and age band."""
    age = datediff(lit(as_of), "reported_date")
    bands = [
        (age.isNull(), "undated"),
        *((age <= days, name) for days, name in AGE_BANDS.items()),
    ]
    project_counts = (
        open_issues(issues, "issue_type", "severity", "reported_date")
        .groupBy(
            "project_id", "issue_type", first_match(bands, "over 365").alias("age_band")
        )
        .agg(
            count("*").alias("issues"),
            count_code("severity", codes.HIGH).alias("severe"),
            F.max(age).alias("oldest"),
        )
    )
    return (
        project_counts.join(projects, "project_id")
        .groupBy("contractor_name", "issue_type", "age_band")
        .agg(
            F.sum("issues").alias("open_issues"),
            F.sum("severe").alias("high_severity_issues"),
            F.max("oldest").alias("oldest_days"),
        )
    )


def issue_progress_impact(
    issues: DataFrame, updates: DataFrame, days_later: int = 28
) -> DataFrame:
    """Return each issue's task state when reported and its progress after ``days_later`` days."""
    lookups = issues.withColumn("offset", explode(lit([0, days_later]))).select(
        "task_id",
        date_add("reported_date", "offset").alias("day"),
        col("issue_id").alias("row_id"),
        "offset",
    )
    states = updates.selectExpr(
        "task_id",
        "update_date AS day",
        "update_id AS row_id",
        "struct(status_flag, actual_pct_complete) AS state",
    )
    heavy_keys = find_heavy_keys(
        issues.select("task_id").union(updates.select("task_id")), "task_id"
    )

    def value_at_offset(days: int, column: str) -> Column:
        return F.max(when(col("offset") == days, col(f"state.{column}")))

    return (
        as_of_join(lookups, states, "task_id", heavy_keys)
        .groupBy(col("row_id").alias("issue_id"), "task_id")
        .agg(
            value_at_offset(0, "status_flag").alias("status_at_report"),
            value_at_offset(0, "actual_pct_complete").alias("pct_at_report"),
            value_at_offset(days_later, "actual_pct_complete").alias("pct_after"),
        )
        .withColumn(
            "pct_gain", expr("CAST(pct_after - pct_at_report AS DECIMAL(20,2))")
        )
    )
