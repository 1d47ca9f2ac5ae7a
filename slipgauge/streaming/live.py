"""Tables updated incrementally from streams of progress reports, issues and weather readings.

Each function takes streaming DataFrames from any source and returns the output table when the run
ends. No watermarks are set, because reports can be months late and duplicates can arrive at any
time. Results are therefore independent of record order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    year,
)

from slipgauge import codes
from slipgauge.functions.dates import week_start
from slipgauge.operators import facts, reports, rollups
from slipgauge.operators.rollups import has_status
from slipgauge.operators.skew import broadcast_if_small
from slipgauge.operators.tables import union_by_name, upsert
from slipgauge.operators.weather import merge_stop_intervals, stop_days
from slipgauge.session import checkpoint
from slipgauge.streaming.runtime import LiveTable

# Number of salt values used to spread a task's blocked reports for one week over state partitions.
_REPORT_PARTITIONS = 4


def keep_progress_fact(updates: DataFrame, table: LiveTable) -> DataFrame:
    """Deduplicate reports by ``update_id`` and append them to the progress fact table."""
    return table.append(facts.describe_progress(updates.dropDuplicates(["update_id"])))


def keep_critical_path_risk(
    tasks: DataFrame, updates: DataFrame, table: LiveTable
) -> DataFrame:
    """Track each critical task's latest report in state and regrade tasks with new reports."""
    critical = tasks.where(col("critical_flag") == codes.YES)
    critical = checkpoint(critical.select(*reports.BOARD_TASK_COLUMNS))
    matched = updates.join(
        broadcast_if_small(critical.select("task_id")), "task_id", "left_semi"
    )
    latest = rollups.latest_reports(matched, *reports.BOARD_REPORT_COLUMNS)
    graded_tasks = reports.grade_critical_tasks(critical, latest)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        partition_expr = table.part_by("project_id")
        table.revise(
            batch, partition_expr, lambda existing: upsert(existing, batch, ["task_id"])
        )

    table.begin_empty(like=graded_tasks)
    return table.follow(graded_tasks, upsert_batch)


def keep_weekly_delay_reasons(updates: DataFrame, table: LiveTable) -> DataFrame:
    """Track counts per project, week and reason in state and upsert those that changed."""
    keys = ["project_id", "week_start", "delay_reason_code"]
    counts = (
        updates.where(rollups.has_delay_reason() & col("update_date").isNotNull())
        .withColumn("week_start", week_start("update_date"))
        .select("update_id", *keys, has_status(codes.BLOCKED).alias("blocked"))
        .dropDuplicates(["update_id"])
        .groupBy(*keys)
        .agg(
            count("*").alias("update_count"), count_if("blocked").alias("blocked_count")
        )
    )
    quarter = year("week_start") * 10 + F.quarter("week_start")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.revise(batch, quarter, lambda existing: upsert(existing, batch, keys))

    table.begin_empty(like=counts)
    return table.follow(counts, upsert_batch)


def keep_issue_blockages(
    issues: DataFrame, updates: DataFrame, table: LiveTable, within_days: int = 14
) -> DataFrame:
    """Append an alert for each blocked report that follows a high-severity issue on its task.

    The streams are joined on task and week, with each issue exploded into every week its window
    overlaps. This limits join fan-out on high-volume tasks by matching only reports close in time.
    """

    def week_bucket(day: Column) -> Column:
        return floor(unix_date(day) / 7)

    reported = col("reported_date")
    severe_issues = (
        issues.where(col("severity") == codes.HIGH)
        .select("issue_id", "task_id", "reported_date")
        .dropna()
        .dropDuplicates(["issue_id"])
        .withColumn(
            "week",
            explode(
                sequence(week_bucket(reported), week_bucket(reported + within_days))
            ),
        )
        .withColumn("lane", explode(lit(list(range(_REPORT_PARTITIONS)))))
    )
    blocked_reports = (
        updates.where(has_status(codes.BLOCKED))
        .select("update_id", "task_id", "update_date", "delay_reason_code")
        .dropna(subset=["task_id", "update_date"])
        .dropDuplicates(["update_id"])
        .withColumn("week", week_bucket(col("update_date")))
        .withColumn("lane", pmod(F.hash("update_id"), lit(_REPORT_PARTITIONS)))
    )
    alerts = (
        severe_issues.join(blocked_reports, ["task_id", "week", "lane"])
        .withColumn("days_after", datediff("update_date", reported))
        .where(col("days_after").between(0, within_days))
    )
    return table.append(
        alerts.select(
            "issue_id",
            "update_id",
            "task_id",
            reported,
            "days_after",
            "delay_reason_code",
        )
    )


def stream_work_stop_intervals(weather: DataFrame, table: LiveTable) -> DataFrame:
    """Merge incoming work-stop days into each project's stored intervals.

    The intervals are the only state needed: merging a day that is already covered is a no-op.
    """
    days = stop_days(weather)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def merge_intervals(existing: DataFrame) -> DataFrame:
            project_ids = batch.select("project_id").distinct()
            affected = existing.join(project_ids, "project_id", "left_semi").drop(
                "stop_days"
            )
            merged = merge_stop_intervals(union_by_name([affected, batch.distinct()]))
            return existing.join(project_ids, "project_id", "left_anti").unionByName(
                merged
            )

        table.revise(batch, table.part_by("project_id"), merge_intervals)

    table.begin_empty(like=merge_stop_intervals(days))
    return table.follow(days, process_batch)
