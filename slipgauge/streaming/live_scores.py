"""Risk scores updated incrementally from streams of progress reports, issues and weather readings.

Streaming state holds each task's latest report and each project's work-stop and open-issue totals.
The blocked task count cannot be aggregated there as well, because it can also decrease. Instead, a
second table tracks the currently blocked tasks, and each micro-batch applies a delta to the count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright

from slipgauge import codes
from slipgauge.operators import rollups, scoring
from slipgauge.operators.rollups import RISK_COUNTS, has_status
from slipgauge.operators.tables import join_null_safe, union_by_name
from slipgauge.sources.merging import collect_partition_ids
from slipgauge.streaming.runtime import LiveTable

# Tasks whose IDs differ only in these low bits share a partition, as they tend to report together.
_TASK_RANGE_BITS = 10


def keep_risk_scores(
    projects: DataFrame,
    tasks: DataFrame,
    updates: DataFrame,
    issues: DataFrame,
    weather: DataFrame,
    table: LiveTable,
) -> DataFrame:
    """Rescore the projects whose counts changed in each micro-batch of the three streams."""
    is_blocked = has_status(codes.BLOCKED).alias("blocked")
    task_states = rollups.latest_reports(updates, "project_id", is_blocked)
    blocked_tasks = LiveTable(table.warehouse, f"{table.name}BlockedTasks")

    table.begin_with(_initial_scores(projects, tasks), table.part_by("project_id"))
    blocked_tasks.begin_empty(like=task_states.select("task_id", "project_id"))
    changes = union_by_name([task_states, _project_totals(issues, weather)])
    return table.follow(
        changes, partial(_process_batch, table, blocked_tasks)
    ).selectExpr(
        "project_id",
        "blocked_tasks_count AS blocked_tasks",
        "work_stop_days",
        "open_issues",
        "risk_score",
        "risk_category",
    )


def _initial_scores(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute each project's baseline score before any streaming records arrive."""
    zero_counts = {
        name: lit(0).cast("bigint") for name in RISK_COUNTS if name != "total_tasks"
    }
    counts = rollups.count_per_project(total_tasks=tasks).withColumns(zero_counts)
    return scoring.score(scoring.measure_projects(projects, counts)).select(
        "project_id", "actual_delay_days", *RISK_COUNTS, "risk_score", "risk_category"
    )


def _project_totals(issues: DataFrame, weather: DataFrame) -> DataFrame:
    work_stops = weather.where(col("work_stop_flag") == codes.YES)
    open_issues = issues.where(col("issue_status") == codes.OPEN)
    totals = "struct(count_if(is_stop) AS work_stop_days, count_if(NOT is_stop) AS open_issues)"
    return (
        work_stops.selectExpr("weather_id AS id", "project_id", "true AS is_stop")
        .union(
            open_issues.selectExpr("issue_id AS id", "project_id", "false AS is_stop")
        )
        .dropDuplicates(["id", "is_stop"])
        .groupBy("project_id")
        .agg(expr(totals).alias("totals"))
    )


def _process_batch(
    scores: LiveTable, blocked_tasks: LiveTable, batch: DataFrame, number: int
) -> None:
    task_states = batch.where("blocked IS NOT NULL")
    updated_ids = task_states.select("task_id")
    partition_expr = blocked_tasks.part_by(shiftright("task_id", _TASK_RANGE_BITS))
    stored_blocked = blocked_tasks.read(
        collect_partition_ids(task_states, partition_expr)
    )
    was_blocked = join_null_safe(stored_blocked, updated_ids, ["task_id"], "left_semi")
    now_blocked = task_states.where("blocked").select("task_id", "project_id")

    # Applying deltas is not idempotent, so the label prevents double-counting a replayed batch.
    label = f"batch {number}"
    if not scores.warehouse.is_labelled(scores.name, label):
        changes = union_by_name(
            [
                was_blocked.selectExpr("project_id", "-1 AS moved"),
                now_blocked.selectExpr("project_id", "1 AS moved"),
                batch.where("totals IS NOT NULL").select("project_id", "totals"),
            ]
        )
        scores.revise(
            changes,
            scores.part_by("project_id"),
            partial(_rescore_changed_projects, changes),
            label,
        )

    def merge_blocked_tasks(existing: DataFrame) -> DataFrame:
        return join_null_safe(existing, updated_ids, ["task_id"], "left_anti").union(
            now_blocked
        )

    blocked_tasks.revise(task_states, partition_expr, merge_blocked_tasks)


def _rescore_changed_projects(changes: DataFrame, scores: DataFrame) -> DataFrame:
    project_changes = changes.groupBy("project_id").agg(
        F.sum("moved").alias("moved"), F.max("totals").alias("totals")
    )
    updated_counts = scores.join(project_changes, "project_id", "left").withColumns(
        {
            "blocked_tasks_count": expr("blocked_tasks_count + coalesce(moved, 0)"),
            "work_stop_days": coalesce("totals.work_stop_days", "work_stop_days"),
            "open_issues": coalesce("totals.open_issues", "open_issues"),
        }
    )
    return scoring.rescore(updated_counts.select(*scores.columns))
