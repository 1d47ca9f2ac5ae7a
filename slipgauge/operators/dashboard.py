"""Reporting tables for the dashboard pages. ``scored`` is a DataFrame of scored projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import count_code, flag
from slipgauge.functions.numbers import correlation, mean, percent, round_to_decimal
from slipgauge.operators.dimensions import reason_category
from slipgauge.operators.facts import is_extreme_temperature, is_heavy_rain
from slipgauge.operators.rollups import has_delay_reason, latest_reports
from slipgauge.operators.scoring import with_derived_metrics
from slipgauge.operators.tables import without_copies
from slipgauge.risk_model import MODEL_V2, RiskModel
from slipgauge.session import checkpoint


def executive_overview(scored: DataFrame) -> DataFrame:
    """Aggregate the portfolio KPIs into a single row."""
    return scored.agg(
        count("*").alias("total_projects"),
        F.sum("project_value_cr").alias("total_value_cr"),
        mean("risk_score").alias("avg_risk_score"),
        mean("actual_delay_days").alias("avg_delay_days"),
        count_code("current_project_status", codes.DELAYED).alias("delayed_projects"),
        count_code("risk_category", codes.HIGH_RISK).alias("high_risk_projects"),
        count_code("risk_category", codes.MEDIUM_RISK).alias("medium_risk_projects"),
        count_code("risk_category", codes.LOW_RISK).alias("low_risk_projects"),
    )


def portfolio_drilldown(scored: DataFrame) -> DataFrame:
    """Aggregate risk and value at risk over a cube of state, project type and client type.

    ``rolled_up`` is the grouping ID, with one bit (4, 2, 1) per rolled-up dimension. It
    distinguishes subtotals from groups whose dimension value is null.
    """
    dimensions = ("state", "project_type", "client_type")
    value_at_risk = when(
        col("risk_category") == codes.HIGH_RISK, col("project_value_cr")
    )
    aggregations = {
        "total_projects": count("*"),
        "avg_risk_score": mean("risk_score"),
        "high_risk_projects": count_code("risk_category", codes.HIGH_RISK),
        "high_risk_value_cr": coalesce(F.sum(value_at_risk), lit(0)),
    }
    return (
        scored.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("rolled_up", *dimensions, *aggregations)
    )


def risk_delay_correlation(scored: DataFrame) -> DataFrame:
    """Compute the correlation between risk score and delay.

    Delay is an input to the score, so this does not validate the model.
    """
    return scored.agg(
        count("actual_delay_days").alias("project_count"),
        correlation("actual_delay_days", "risk_score").alias("correlation"),
    )


def risk_breakdown(metrics: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Return one row per project and component. A project's contributions sum to its score."""
    component_structs = (
        struct(
            lit(component.metric).alias("component"),
            col(component.metric).cast("double").alias("metric_value"),
            component.points().alias("points"),
            round_to_decimal(lit(component.weight), 2).alias("weight"),
        )
        for component in model.components
    )
    return (
        with_derived_metrics(metrics)
        .select("project_id", inline(array(*component_structs)))
        .withColumn("contribution", round_to_decimal(col("points") * col("weight"), 2))
    )


def early_warning(scored: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Return high-risk projects with their top component. Ties go to the first in model order."""
    contributions = (
        struct(
            round_to_decimal(component.contribution(), 2).alias("top_contribution"),
            lit(-index).alias("precedence"),
            lit(component.metric).alias("top_component"),
        )
        for index, component in enumerate(model.components)
    )
    return (
        with_derived_metrics(scored)
        .where(col("risk_category") == codes.HIGH_RISK)
        .withColumn("top", array_max(array(*contributions)))
        .select(
            "project_id",
            "project_name",
            "current_project_status",
            "risk_score",
            "top.top_component",
            "top.top_contribution",
            flag(col("current_project_status") == codes.ON_TRACK).alias(
                "reported_on_track"
            ),
        )
    )


def delay_root_causes(updates: DataFrame) -> DataFrame:
    """Count updates and distinct tasks per delay reason, with its share of all delay updates."""
    delays = updates.where(has_delay_reason())
    causes = checkpoint(
        without_copies(delays, "update_id", "task_id", "delay_reason_code")
        .groupBy(col("delay_reason_code").alias("reason_code"))
        .agg(
            count("*").alias("update_count"),
            count_distinct("task_id").alias("task_count"),
        )
    )
    total = causes.select(F.sum("update_count")).scalar()
    return causes.select(
        "reason_code",
        reason_category("reason_code").alias("reason_category"),
        "update_count",
        "task_count",
        percent(col("update_count"), total).alias("share_pct"),
    )


def contractor_delay_causes(
    projects: DataFrame, tasks: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count delay updates per contractor, quarter and reason category.

    Updates are pre-aggregated by task before joining tasks, and by project before joining
    projects, so hot keys do not skew either join.
    """
    delays = updates.where(has_delay_reason()).withColumns(
        {
            "quarter_start": trunc("update_date", "quarter"),
            "reason_category": reason_category("delay_reason_code"),
        }
    )
    group_cols = ("quarter_start", "reason_category")
    critical = tasks.where(col("critical_flag") == codes.YES).select(
        "task_id", "critical_flag"
    )
    critical_count = when(col("critical_flag").isNotNull(), col("count")).otherwise(0)
    per_project = (
        without_copies(delays, "update_id", "task_id", "project_id", *group_cols)
        .groupBy("task_id", "project_id", *group_cols)
        .count()
        .join(critical, "task_id", "left")
        .groupBy("project_id", *group_cols)
        .agg(
            F.sum("count").alias("reports"),
            F.sum(critical_count).alias("critical_reports"),
        )
    )
    quarter_window = Window.partitionBy("contractor_name", "quarter_start")
    return (
        per_project.join(projects, "project_id")
        .groupBy("contractor_name", *group_cols)
        .agg(
            F.sum("reports").alias("update_count"),
            F.sum("critical_reports").alias("critical_update_count"),
            count("*").alias("project_count"),
        )
        .withColumn("quarter_total", F.sum("update_count").over(quarter_window))
        .withColumn("share_pct", percent(col("update_count"), col("quarter_total")))
        .drop("quarter_total")
    )


def task_performance(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate latest status counts and mean completion by task category and critical flag."""
    latest = latest_reports(updates, "status_flag", "actual_pct_complete")
    return (
        tasks.join(latest, "task_id", "left")
        .groupBy("task_category", "critical_flag")
        .agg(
            count("*").alias("total_tasks"),
            count_code("status_flag", codes.COMPLETED).alias("completed_tasks"),
            count_code("status_flag", codes.IN_PROGRESS).alias("in_progress_tasks"),
            count_code("status_flag", codes.BLOCKED).alias("blocked_tasks"),
            mean("actual_pct_complete").alias("avg_completion"),
        )
    )


def issue_tracking(issues: DataFrame) -> DataFrame:
    """Aggregate total issues, open issues and mean approval delay by issue type and severity."""
    group_cols = ("issue_type", "severity")
    return (
        without_copies(
            issues, "issue_id", *group_cols, "issue_status", "approval_delay_days"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("total_issues"),
            count_code("issue_status", codes.OPEN).alias("open_issues"),
            mean("approval_delay_days").alias("avg_approval_delay"),
        )
    )


def weather_impact(weather: DataFrame) -> DataFrame:
    """Aggregate readings, work stops, extreme weather and mean rainfall by month and severity."""
    readings = weather.withColumns(
        {
            "month_start": trunc("weather_date", "month"),
            "stopped": col("work_stop_flag") == codes.YES,
            "extreme": is_extreme_temperature(),
        }
    )
    group_cols = ("month_start", "weather_severity")
    return (
        without_copies(
            readings, "weather_id", *group_cols, "stopped", "extreme", "rainfall_mm"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("logged_days"),
            count_if("stopped").alias("stop_days"),
            count_if(is_heavy_rain()).alias("heavy_rain_days"),
            count_if("extreme").alias("extreme_temp_days"),
            mean("rainfall_mm").alias("avg_rainfall"),
        )
    )
