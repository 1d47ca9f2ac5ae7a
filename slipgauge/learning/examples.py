"""Features, labels and temporal train/holdout splits for the three prediction problems.

Every split is by date, so a model is evaluated on examples later than its training data.
To avoid target leakage, no feature depends on a project's revised end date or status.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, struct

from slipgauge import codes
from slipgauge.functions.conditions import flag
from slipgauge.learning.predictor import Predictor
from slipgauge.operators.facts import join_project_rollups
from slipgauge.operators.ordered import next_value, previous_value, preceding_sum
from slipgauge.operators.progress import apply_report_windows
from slipgauge.operators.rollups import has_status, latest_reports
from slipgauge.operators.skew import salted_join
from slipgauge.operators.tables import clean_dates
from slipgauge.sources.portfolio import Portfolio

# A project is late if its end date has slipped by at least this many days.
LATE_THRESHOLD_DAYS = 66

# Features as SQL expressions. Numeric ones are centred on a typical value at roughly unit scale.
_PROJECT_FEATURES = {
    "project_kind": "project_type",
    "client_kind": "client_type",
    "region": "state",
    "contractor": "contractor_name",
    "pace": "tanh(5 * (double(avg_velocity) - 1))",
    "blocked_share": "tanh(10 * blocked_count / total_tasks - 1)",
    "delay_reports_per_task": (
        "ln(0.25 + (material_delays + labour_delays + weather_delays + approval_delays)"
        " / total_tasks / 4)"
    ),
    "issues_per_task": "ln(0.25 + total_issues / total_tasks)",
    "approval_wait": "tanh(double(avg_approval_delay) / 14 - 1)",
    "stoppages": "tanh(work_stop_days / 60 - 1)",
}

_TASK_FEATURES = {
    "trade": "task_category",
    "criticality": "critical_flag",
    "start_month": "string(month(planned_start_date))",
    "length": "tanh(planned_duration_days / 60 - 1)",
    "squeeze": """tanh((bigint(planned_duration_days)
        - datediff(planned_end_date, planned_start_date)) / 60)""",
    "project_kind": "project_type",
    "client_kind": "client_type",
    "region": "state",
    "contractor": "contractor_name",
}

_REPORT_FEATURES = {
    "status": "status_flag",
    "status_change": "concat(before.status_flag, ' to ', status_flag)",
    "weather_blamed": f"string(delay_reason_code = '{codes.WEATHER_IMPACT}')",
    "progress_band": "string(floor(least(greatest(actual_pct_complete, 0), 100) / 20))",
    "behind_plan": "string(actual_pct_complete < planned_pct_complete)",
    "blocked_record": "string(ceil(3 * try_divide(blocked_before, reports_before)))",
    "criticality": f"string(critical_flag = '{codes.YES}')",
}

PROJECT_DELAY = Predictor(
    "ProjectDelayModel",
    tuple(_PROJECT_FEATURES),
    "is_late",
    "probability",
    binary=True,
    ridge=2.0,
)
TASK_OVERRUN = Predictor(
    "TaskOverrunModel",
    tuple(_TASK_FEATURES),
    "overrun_days",
    "predicted_overrun_days",
    binary=False,
    ridge=100.0,
)
NEXT_REPORT_BLOCK = Predictor(
    "NextReportBlockModel",
    tuple(_REPORT_FEATURES),
    "next_blocked",
    "probability",
    binary=True,
    ridge=2.0,
)


def _build_feature_columns(expressions: dict[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]


def _is_held_out(date_col: str, cutoff_date: date) -> Column:
    return coalesce(col(date_col) >= cutoff_date, lit(False)).alias("held_out")


def build_project_delay_examples(
    portfolio: Portfolio, held_out_from: date
) -> DataFrame:
    """Build one example per project, labelled late or not. Recently started ones are held out."""
    return join_project_rollups(portfolio).select(
        "project_id",
        _is_held_out("start_date", held_out_from),
        (col("actual_delay_days") >= LATE_THRESHOLD_DAYS)
        .cast("tinyint")
        .alias("is_late"),
        *_build_feature_columns(_PROJECT_FEATURES),
    )


def task_overrun_examples(portfolio: Portfolio, held_out_from: date) -> DataFrame:
    """Build one example per task, labelled with the days from its planned end to its finish.

    The progress log supplies only the label, so the model can be applied to a plan on its own.
    """
    projects = portfolio.projects.drop("planned_end_date")
    tasks = salted_join(portfolio.tasks, projects, "project_id", "task_id", "left")
    latest = latest_reports(portfolio.updates, "actual_finish_date")
    return tasks.join(
        clean_dates(latest, ["actual_finish_date"]), "task_id", "left"
    ).select(
        "task_id",
        _is_held_out("planned_start_date", held_out_from),
        datediff("actual_finish_date", "planned_end_date").alias("overrun_days"),
        *_build_feature_columns(_TASK_FEATURES),
    )


def next_report_examples(portfolio: Portfolio, held_out_from: date) -> DataFrame:
    """Build one example per dated task report, labelled by whether the next report is blocked."""
    blocked = flag(has_status(codes.BLOCKED))
    window_exprs = {
        "next_blocked": next_value(blocked),
        "before": previous_value(struct("status_flag")),
        "reports_before": preceding_sum(lit(1)),
        "blocked_before": preceding_sum(blocked),
    }
    columns = (
        "status_flag",
        "delay_reason_code",
        "actual_pct_complete",
        "planned_pct_complete",
    )
    reports = apply_report_windows(portfolio.updates, columns, window_exprs)
    flags = portfolio.tasks.select("task_id", "critical_flag")
    enriched = salted_join(
        reports, flags, "task_id", "update_id", "left", like=portfolio.updates
    )
    return enriched.select(
        "update_id",
        "task_id",
        _is_held_out("update_date", held_out_from),
        "next_blocked",
        *_build_feature_columns(_REPORT_FEATURES),
    )
