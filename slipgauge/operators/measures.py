"""The 43 scalar measures shown on the nine dashboard pages.

All measures are scoped to the projects in the given project fact table. Filtering that DataFrame,
for example by state or contractor, filters every measure, like a dashboard slicer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import count_code
from slipgauge.functions.numbers import correlation, mean, percent
from slipgauge.operators.facts import is_extreme_temperature, is_heavy_rain
from slipgauge.operators.tables import union_by_name, without_copies

# Medium-risk projects at or above this score are close to becoming high risk.
WATCH_LIST_SCORE = 50


def _aggregate_measures(
    df: DataFrame, pages: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate all aggregates in a single pass and return one row per measure."""
    measure_structs = (
        struct(
            lit(page).alias("page"),
            lit(name).alias("measure"),
            aggregate.cast("double").alias("value"),
        )
        for page, measures in pages.items()
        for name, aggregate in measures.items()
    )
    return df.select(inline(array(*measure_structs)))


def _total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _project_measures(metrics: DataFrame) -> DataFrame:
    category = col("risk_category")
    is_high_risk = category == codes.HIGH_RISK
    is_on_watch_list = (category == codes.MEDIUM_RISK) & (
        col("risk_score") >= WATCH_LIST_SCORE
    )
    is_on_track = col("current_project_status") == codes.ON_TRACK
    total_tasks = _total("total_tasks")
    pages = {
        "Executive Overview": {
            "total_projects": count("*"),
            "total_value_cr": _total("project_value_cr"),
            "avg_risk_score": mean("risk_score"),
            "high_risk_projects": count_if(is_high_risk),
            "medium_risk_projects": count_code("risk_category", codes.MEDIUM_RISK),
            "low_risk_projects": count_code("risk_category", codes.LOW_RISK),
            "on_track_projects": count_if(is_on_track),
        },
        "Delay Analysis": {
            "delayed_projects": count_code("current_project_status", codes.DELAYED),
            "avg_delay_days": mean("actual_delay_days"),
            "max_delay_days": F.max("actual_delay_days"),
            "material_delay_reports": _total("material_delay_count"),
            "labour_shortage_reports": _total("labour_shortage_count"),
            "weather_impact_reports": _total("weather_impact_count"),
            "approval_pending_reports": _total("approval_pending_count"),
            "risk_delay_correlation": correlation("actual_delay_days", "risk_score"),
        },
        "Risk Scorecard": {
            "lowest_risk_score": F.min("risk_score"),
            "highest_risk_score": F.max("risk_score"),
            "blocked_task_pct": percent(_total("blocked_tasks_count"), total_tasks),
        },
        "Task Performance": {
            "total_tasks": total_tasks,
            "critical_tasks": _total("critical_tasks_count"),
            "completed_tasks": _total("completed_tasks_count"),
            "in_progress_tasks": _total("in_progress_tasks_count"),
            "blocked_tasks": _total("blocked_tasks_count"),
            "critical_dependencies": _total("critical_dependencies"),
        },
        "Issue Tracking": {
            "total_issues": _total("total_issues"),
            "open_issues": _total("open_issues"),
            "high_severity_issues": _total("high_severity_issues"),
            "ncr_issues": _total("ncr_count"),
            "rfi_issues": _total("rfi_count"),
            "safety_issues": _total("safety_count"),
        },
        "Weather Impact": {
            "work_stop_days": _total("work_stop_days"),
            "severe_weather_days": _total("severe_weather_days"),
        },
        "Predictive Dashboard": {
            "value_at_risk_cr": _total(when(is_high_risk, col("project_value_cr"))),
            "high_risk_reported_on_track": count_if(is_high_risk & is_on_track),
            "watch_list_projects": count_if(is_on_watch_list),
        },
    }
    return _aggregate_measures(metrics, pages)


def _group_measures(
    metrics: DataFrame, page: str, dimension: str, *group_by: str
) -> DataFrame:
    """Return the number of project groups and the highest mean risk score among them."""
    groups = metrics.groupBy(*group_by).agg(mean("risk_score").alias("risk"))
    measures = {
        f"{dimension}_count": count("*"),
        f"worst_{dimension}_risk": F.max("risk"),
    }
    return _aggregate_measures(groups, {page: measures})


def dashboard_measures(
    metrics: DataFrame, issues: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return all dashboard measures as rows of ``page``, ``measure`` and ``value``.

    ``metrics`` is the project fact table. It is read several times, so it should be materialised.
    Issue and weather averages are computed from the detail rows to avoid averaging averages.
    """
    project_ids = metrics.select("project_id")
    approval_delays = (
        without_copies(issues, "issue_id", "project_id", "approval_delay_days")
        .groupBy("project_id")
        .agg(
            F.sum("approval_delay_days").alias("days"),
            count("approval_delay_days").alias("n"),
        )
        .join(project_ids, "project_id", "left_semi")
    )
    weather_stats = (
        without_copies(
            weather, "weather_id", "project_id", "rainfall_mm", "temperature_c"
        )
        .groupBy("project_id")
        .agg(
            count_if(is_heavy_rain()).alias("heavy"),
            count_if(is_extreme_temperature()).alias("extreme"),
            F.sum("rainfall_mm").alias("rain"),
            count("rainfall_mm").alias("n"),
        )
        .join(project_ids, "project_id", "left_semi")
    )
    issue_measures = {"avg_approval_delay_days": try_divide(F.sum("days"), F.sum("n"))}
    weather_measures = {
        "heavy_rain_days": _total("heavy"),
        "extreme_temp_days": _total("extreme"),
        "avg_rainfall_mm": try_divide(F.sum("rain").cast("double"), F.sum("n")),
    }
    return union_by_name(
        [
            _project_measures(metrics),
            _aggregate_measures(approval_delays, {"Issue Tracking": issue_measures}),
            _aggregate_measures(weather_stats, {"Weather Impact": weather_measures}),
            _group_measures(
                metrics, "Contractor Performance", "contractor", "contractor_name"
            ),
            _group_measures(metrics, "Location Analysis", "city", "state", "city"),
        ]
    )
