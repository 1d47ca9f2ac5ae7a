"""Management reports. ``scored`` is the project fact table or any DataFrame of scored projects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct

from slipgauge import codes
from slipgauge.functions.conditions import count_code, first_match
from slipgauge.functions.numbers import (
    exact_mean,
    exact_percent,
    mean,
    round_to_decimal,
)
from slipgauge.operators.rollups import has_status, latest_reports
from slipgauge.operators.scoring import score_with_models
from slipgauge.operators.tables import without_copies
from slipgauge.risk_model import RISK_INDICATOR, RiskModel

# Columns of the critical-task board, taken from the task plan and the latest report respectively.
BOARD_TASK_COLUMNS = (
    "project_id",
    "task_id",
    "task_name",
    "task_category",
    "critical_flag",
)
BOARD_REPORT_COLUMNS = ("actual_pct_complete", "status_flag", "delay_reason_code")

# A critical task below this completion percentage is high risk.
_LAGGING_BELOW_PCT = 50


def _order_by_risk(report: DataFrame) -> DataFrame:
    return report.orderBy(desc("risk_score"), "project_id")


def _displayed_mean(column: str) -> Column:
    return round_to_decimal(exact_mean(column), 1)


def project_risk_summary(scored: DataFrame) -> DataFrame:
    """List all projects with a traffic-light risk indicator, highest risk first."""
    return _order_by_risk(
        scored.select(
            "project_id",
            "project_name",
            "contractor_name",
            "current_project_status",
            "risk_score",
            "risk_category",
            "actual_delay_days",
            RISK_INDICATOR.classify(col("risk_score")).alias("risk_indicator"),
        )
    )


def top_risk_projects(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` projects by risk score, breaking ties by lowest project id."""
    report = scored.select(
        "project_id",
        "project_name",
        "risk_score",
        "risk_category",
        "actual_delay_days",
        "current_project_status",
    )
    return _order_by_risk(report).limit(k)


def risk_scorecard(scored: DataFrame) -> DataFrame:
    """Return each project's four metrics and risk score. ``blocked_pct`` is rounded for display."""
    blocked_pct = exact_percent(col("blocked_tasks_count"), col("total_tasks"))
    return _order_by_risk(
        scored.select(
            "project_id",
            "project_name",
            "actual_delay_days",
            round_to_decimal(blocked_pct, 1).alias("blocked_pct"),
            "work_stop_days",
            "open_issues",
            "risk_score",
            "risk_category",
        )
    )


def contractor_performance(scored: DataFrame) -> DataFrame:
    """Aggregate project counts, mean delay and mean risk by contractor, highest risk first."""
    return (
        scored.groupBy("contractor_name")
        .agg(
            count("*").alias("total_projects"),
            _displayed_mean("actual_delay_days").alias("avg_delay_days"),
            _displayed_mean("risk_score").alias("avg_risk_score"),
            count_code("current_project_status", codes.DELAYED).alias(
                "delayed_projects"
            ),
        )
        .orderBy(desc("avg_risk_score"), "contractor_name")
    )


def location_risk(scored: DataFrame) -> DataFrame:
    """Aggregate project counts, mean risk and mean delay by city, highest risk first."""
    return (
        scored.groupBy("state", "city")
        .agg(
            count("*").alias("total_projects"),
            _displayed_mean("risk_score").alias("avg_risk_score"),
            _displayed_mean("actual_delay_days").alias("avg_delay_days"),
            count_code("risk_category", codes.HIGH_RISK).alias("high_risk_projects"),
        )
        .orderBy(desc("avg_risk_score"), "state", "city")
    )


def grade_critical_tasks(tasks: DataFrame, latest: DataFrame) -> DataFrame:
    """Assign each critical task a risk level from ``latest``, dropping tasks with no report."""
    risk_level = first_match(
        [
            (has_status(codes.BLOCKED), codes.CRITICAL_RISK),
            (col("actual_pct_complete") < _LAGGING_BELOW_PCT, codes.HIGH_RISK),
        ],
        codes.MEDIUM_RISK,
    )
    return (
        tasks.where(col("critical_flag") == codes.YES)
        .join(latest.select("task_id", *BOARD_REPORT_COLUMNS), "task_id")
        .select(
            *BOARD_TASK_COLUMNS, *BOARD_REPORT_COLUMNS, risk_level.alias("risk_level")
        )
    )


def critical_path_risk(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign each critical task a risk level based on its latest progress report."""
    return grade_critical_tasks(tasks, latest_reports(updates, *BOARD_REPORT_COLUMNS))


def risk_score_summary(metrics: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Return the project count and mean, min and max score per model, even for empty input."""
    scores = metrics.select(*(model.score().alias(model.name) for model in models))
    summaries = (
        struct(
            lit(name).alias("formula"),
            count("*").alias("total_projects"),
            mean(name).alias("average_risk_score"),
            F.min(name).alias("lowest_risk"),
            F.max(name).alias("highest_risk"),
        )
        for name in scores.columns
    )
    return scores.select(inline(array(*summaries)))


def risk_distribution(metrics: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Count projects by model and risk category."""
    return (
        score_with_models(metrics, models)
        .groupBy("formula", "risk_category")
        .agg(count("*").alias("project_count"))
    )


def risk_category_stats(scored: DataFrame) -> DataFrame:
    """Return the project count and min, mean and max score per category, highest risk first."""
    return (
        scored.groupBy("risk_category")
        .agg(
            count("*").alias("project_count"),
            round_to_decimal(F.min("risk_score"), 1).alias("min_risk"),
            _displayed_mean("risk_score").alias("avg_risk"),
            round_to_decimal(F.max("risk_score"), 1).alias("max_risk"),
        )
        .orderBy(desc("avg_risk"))
    )


def risk_score_range(scored: DataFrame) -> DataFrame:
    """Return a single row with the min, mean, max and range of the risk scores."""
    min_score = F.min("risk_score")
    max_score = F.max("risk_score")
    return scored.agg(
        min_score.alias("lowest_risk"),
        _displayed_mean("risk_score").alias("average_risk"),
        max_score.alias("highest_risk"),
        round_to_decimal(max_score - min_score, 2).alias("score_range"),
    )


def issue_totals(issues: DataFrame) -> DataFrame:
    """Return a single row with the total, open and high-severity issue counts."""
    return without_copies(issues, "issue_id", "issue_status", "severity").agg(
        count("*").alias("total_issues"),
        count_code("issue_status", codes.OPEN).alias("open_issues"),
        count_code("severity", codes.HIGH).alias("high_severity"),
    )
