"""Schedule analysis on the task dependency graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import flag
from slipgauge.graph.blocks import in_blocks, reverse_edges
from slipgauge.graph.components import (
    connected_components,
    strongly_connected_components,
)
from slipgauge.graph.paths import (
    propagate_min_labels,
    longest_distances,
    count_reachable_nodes,
)
from slipgauge.operators.rollups import has_status, latest_reports
from slipgauge.operators.skew import salted_join
from slipgauge.operators.tables import clean_dates, union_by_name
from slipgauge.session import checkpoint

# Bit flags in a task's ``kind``, used by ``blocker_impact`` to count downstream tasks by category.
_CRITICAL, _UNFINISHED = 1, 2


def build_task_edges(
    tasks: DataFrame, dependencies: DataFrame, *columns: Column | str
) -> DataFrame:
    """Build one edge (``src``, ``dst``) per dependent pair of known tasks, with its max ``lag``.

    The structs ``before`` and ``after`` hold ``project_id`` and the given columns of the two tasks.
    """
    raw_edges = dependencies.selectExpr(
        "predecessor_task_id AS src",
        "successor_task_id AS dst",
        "coalesce(lag_days, 0) AS lag",
    ).where("src != dst")
    edges = raw_edges.groupBy("src", "dst").agg(F.max("lag").alias("lag"))
    for join_key, salt_col, struct_col in [
        ("src", "dst", "before"),
        ("dst", "src", "after"),
    ]:
        attrs = tasks.select("task_id", struct("project_id", *columns)).toDF(
            join_key, struct_col
        )
        edges = salted_join(edges, attrs, join_key, spread_by=salt_col, like=raw_edges)
    return edges.withColumn("region", col("after.project_id"))


def critical_path_schedule(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute each task's early start and finish, in days from day 0, and its total float.

    Applies the critical path method to the dependencies within each project. Tasks that have no
    project, or are on or downstream of a cycle, cannot be scheduled and get nulls.
    """
    duration = greatest("planned_duration_days", lit(0)).cast("bigint")
    durations = tasks.select(
        "task_id", "project_id", "critical_flag", duration.alias("duration")
    )
    edges = (
        build_task_edges(durations, dependencies, "duration")
        .where("before.project_id = after.project_id")
        .selectExpr(
            "src",
            "dst",
            "region",
            "before.duration + lag AS between_starts",
            "after.duration + lag AS between_finishes",
        )
    )
    with in_blocks(edges) as blocks:
        forward = blocks.withColumnRenamed("between_starts", "length")
        early_starts = checkpoint(longest_distances(forward))
        unschedulable = early_starts.where("distance IS NULL").selectExpr("node AS dst")
        backward = reverse_edges(blocks.join(unschedulable, "dst", "left_anti"))
        backward = checkpoint(backward.withColumnRenamed("between_finishes", "length"))
        downstream_days = longest_distances(backward).toDF("task_id", "days_after")

    start_offsets = early_starts.selectExpr(
        "node AS task_id", "distance", "true AS waits"
    )
    start = when(col("waits"), col("distance")).otherwise(0)
    early_dates = checkpoint(
        durations.where("project_id IS NOT NULL")
        .join(start_offsets, "task_id", "left")
        .join(downstream_days, "task_id", "left")
        .withColumns({"early_start": start, "early_finish": start + col("duration")})
    )
    finishes = early_dates.groupBy("project_id").agg(
        F.max("early_finish").alias("project_finish")
    )
    total_float = expr("project_finish - coalesce(days_after, 0) - early_finish")
    scheduled = salted_join(
        early_dates, finishes, "project_id", spread_by="task_id"
    ).select(
        "task_id",
        "project_id",
        "critical_flag",
        "early_start",
        "early_finish",
        total_float.alias("total_float"),
        (total_float == 0).alias("on_critical_path"),
    )
    return union_by_name(
        [scheduled, durations.where("project_id IS NULL").drop("duration")]
    )


def critical_flag_audit(schedule: DataFrame) -> DataFrame:
    """Compare the planners' critical flags with the computed critical path for each project."""
    flagged = col("critical_flag").eqNullSafe(codes.YES)
    on_path = col("on_critical_path")
    return schedule.groupBy("project_id").agg(
        count_if(flagged & on_path).alias("confirmed_tasks"),
        count_if(flagged & ~on_path).alias("needlessly_flagged_tasks"),
        count_if(~flagged & on_path).alias("missed_tasks"),
        count_if(on_path.isNull()).alias("unscheduled_tasks"),
    )


def out_of_sequence_starts(
    tasks: DataFrame, updates: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Find dependencies whose successor started before the predecessor's finish date plus lag.

    Dates come from each task's latest report. If an in-progress or blocked predecessor has no
    finish date, its report date is used as the earliest possible finish. In that case
    ``predecessor_unfinished`` is true and ``days_early`` is a lower bound.
    """
    cols = ("update_date", "actual_start_date", "actual_finish_date", "running")
    is_running = (has_status(codes.IN_PROGRESS) | has_status(codes.BLOCKED)).alias(
        "running"
    )
    latest = latest_reports(
        updates, "actual_start_date", "actual_finish_date", is_running
    )
    latest = clean_dates(latest, ["actual_finish_date"])
    task_reports = checkpoint(
        tasks.join(latest, "task_id").select("task_id", "project_id", *cols)
    )
    finish = "coalesce(before.actual_finish_date, if(before.running, before.update_date, NULL))"
    edges = build_task_edges(task_reports, dependencies, *cols).selectExpr(
        "src AS predecessor_task_id",
        "dst AS successor_task_id",
        "after.project_id",
        "before.actual_finish_date AS predecessor_finish",
        "after.actual_start_date AS successor_start",
        f"datediff({finish}, after.actual_start_date) + bigint(lag) AS days_early",
        "before.actual_finish_date IS NULL AS predecessor_unfinished",
    )
    return edges.where("days_early > 0")


def blocked_downstream_tasks(
    tasks: DataFrame, updates: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return blocked tasks and their descendants, each with its nearest blocker and hop count."""
    latest = latest_reports(updates, has_status(codes.BLOCKED).alias("blocked"))
    blockers = checkpoint(
        latest.where("blocked").selectExpr(
            "task_id AS node", "0L AS cost", "task_id AS label"
        )
    )
    edges = build_task_edges(tasks, dependencies).selectExpr(
        "src", "dst", "region", "1 AS length"
    )
    with in_blocks(edges) as blocks:
        seeds = (
            blocks.selectExpr("block", "src AS node").distinct().join(blockers, "node")
        )
        reachable = propagate_min_labels(blocks, seeds)
    affected = union_by_name(
        [blockers, reachable.join(blockers, "node", "left_anti")]
    ).selectExpr("node AS task_id", "int(cost) AS hops", "label AS blocker_task_id")
    return tasks.select("task_id", "project_id").join(affected, "task_id")


def blocker_impact(
    tasks: DataFrame, updates: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Count the total, critical and unfinished tasks downstream of each blocked task."""
    critical_bit = flag(col("critical_flag") == codes.YES) * _CRITICAL
    unfinished_bit = flag(~has_status(codes.COMPLETED)) * _UNFINISHED
    statuses = checkpoint(
        tasks.join(latest_reports(updates, "status_flag"), "task_id", "left").select(
            "task_id",
            "project_id",
            has_status(codes.BLOCKED).alias("blocked"),
            (critical_bit + unfinished_bit).alias("kind"),
        )
    )
    blockers = statuses.where("blocked").select("task_id", "project_id")
    edges = build_task_edges(statuses, dependencies, "kind").select(
        "src", "dst", "region", "after.kind"
    )
    with in_blocks(edges) as blocks:
        reachable_counts = count_reachable_nodes(
            blocks, blockers.selectExpr("task_id AS origin")
        )

    def count_with_bit(bit: int) -> Column:
        return F.sum(when(col("kind").bitwiseAND(bit) != 0, col("nodes")))

    counts = {
        "downstream_tasks": F.sum("nodes"),
        "downstream_critical": count_with_bit(_CRITICAL),
        "downstream_unfinished": count_with_bit(_UNFINISHED),
    }
    impact = reachable_counts.groupBy(col("origin").alias("task_id")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return blockers.join(impact, "task_id", "left").fillna(0, list(counts))


def dependency_cycles(dependencies: DataFrame) -> DataFrame:
    """Find tasks on cycles, labelled with the smallest id in their strongly connected component."""
    pairs = dependencies.selectExpr(
        "predecessor_task_id AS src", "successor_task_id AS dst", "project_id"
    )
    edges = (
        pairs.where("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("project_id").alias("region"))
    )
    members = checkpoint(strongly_connected_components(edges).toDF("task_id", "root"))
    cycles = members.groupBy("root").agg(
        F.min("task_id").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    cycle_tasks = salted_join(
        members, cycles.where("cycle_size > 1"), "root", spread_by="task_id"
    )
    self_loops = pairs.where("src = dst").selectExpr(
        "src AS task_id", "src AS cycle_id", "1L AS cycle_size"
    )
    return (
        union_by_name([cycle_tasks.drop("root"), self_loops])
        .groupBy("task_id")
        .agg(
            F.min("cycle_id").alias("cycle_id"), F.max("cycle_size").alias("cycle_size")
        )
    )


def dependency_networks(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each task's connected component: its smallest task id, size and project count."""
    edges = build_task_edges(tasks, dependencies).select("src", "dst", "region")
    roots = connected_components(edges).toDF("task_id", "root")
    members = checkpoint(
        tasks.join(roots, "task_id", "left").select(
            "task_id", "project_id", coalesce("root", "task_id").alias("root")
        )
    )
    networks = members.groupBy("root").agg(
        F.min("task_id").alias("network_id"),
        F.count("*").alias("network_tasks"),
        count_distinct("project_id").alias("network_projects"),
    )
    return salted_join(members, networks, "root", spread_by="task_id").drop(
        "root", "project_id"
    )
