"""Incremental refresh: recompute only the results that incoming rows affect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from slipgauge.operators.rollups import REPORT_ORDER, RISK_COUNTS, risk_counts
from slipgauge.operators.scoring import measure_projects, score
from slipgauge.operators.skew import is_broadcastable, broadcast_if_small, build_id_set
from slipgauge.operators.tables import join_null_safe, union_by_name, upsert
from slipgauge.schemas import ISSUES, PROJECTS, TASKS, UPDATES, WEATHER, Table
from slipgauge.session import checkpoint
from slipgauge.sources.portfolio import Portfolio


def score_from_counts(projects: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each project's risk score and category from its risk counts."""
    scored = score(measure_projects(projects, counts))
    return scored.select("project_id", "risk_score", "risk_category")


def rescore_affected(
    portfolio: Portfolio, incoming: Mapping[Table, DataFrame], counts: DataFrame
) -> DataFrame:
    """Rescore incoming projects and any project whose counts the incoming rows may change.

    ``incoming`` has one row per key for each input table. ``counts`` holds the risk counts from
    before any incoming rows are applied.
    """
    incoming = {table: df.select(*table.columns) for table, df in incoming.items()}
    deltas = checkpoint(_compute_count_deltas(portfolio, incoming))
    projects_with_deltas = portfolio.projects.join(deltas, "project_id", "left_semi")
    affected_projects = upsert(projects_with_deltas, incoming[PROJECTS], ["project_id"])
    return score_from_counts(affected_projects, _sum_counts(counts, deltas))


def _sum_counts(*counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in RISK_COUNTS)
    return union_by_name(counts).groupBy("project_id").agg(*totals)


def _compute_count_deltas(
    portfolio: Portfolio, incoming: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compute the change in each project's risk counts from upserting the incoming rows.

    Replaced rows are subtracted and incoming rows are added, so a record that moves between
    projects adjusts both. A task's state depends on all its reports, so any task that loses or
    gains a report is recomputed from its full history.
    """

    def get_replaced(table: Table) -> DataFrame:
        keys = broadcast_if_small(incoming[table].select(table.key))
        return portfolio[table].join(keys, table.key, "left_semi")

    report_cols = ("task_id", *REPORT_ORDER, "project_id", "status_flag")
    new_reports = incoming[UPDATES].select(*report_cols)
    task_ids = (
        union_by_name([get_replaced(UPDATES), new_reports]).select("task_id").distinct()
    )
    task_ids = broadcast_if_small(task_ids, at_most=2 * new_reports.count())
    reports_before = checkpoint(
        join_null_safe(
            portfolio.updates.select(*report_cols), task_ids, ["task_id"], "left_semi"
        )
    )
    reports_after = upsert(reports_before, new_reports, [UPDATES.key])

    before = risk_counts(
        get_replaced(TASKS), reports_before, get_replaced(ISSUES), get_replaced(WEATHER)
    )
    after = risk_counts(
        incoming[TASKS], reports_after, incoming[ISSUES], incoming[WEATHER]
    )
    return _sum_counts(
        after, before.withColumns({name: -col(name) for name in RISK_COUNTS})
    )


def filter_reports_by_tasks(updates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return all reports whose ``task_id`` appears in ``tasks``, with null matching null."""
    task_ids = broadcast_if_small(checkpoint(tasks.select("task_id").distinct()))
    return join_null_safe(updates, task_ids, ["task_id"], "left_semi")


def filter_portfolio(portfolio: Portfolio, projects: DataFrame) -> Portfolio:
    """Filter a portfolio to the rows needed to compute metrics for the given projects.

    A task's state depends on all its reports, so its reports under other projects are kept too. If
    there are too many task ids to broadcast, reports are left unfiltered: filtering would shuffle
    the whole log, whereas computing the metrics aggregates it first.
    """
    project_ids = build_id_set(projects, "project_id")

    def load_table(table: Table) -> DataFrame:
        filtered = project_ids.keep(portfolio[table])
        if table is not UPDATES:
            return filtered
        task_ids = checkpoint(filtered.select("task_id").distinct())
        return (
            filter_reports_by_tasks(portfolio.updates, task_ids)
            if is_broadcastable(task_ids)
            else portfolio.updates
        )

    return Portfolio(load_table)


def progress_arrivals(incoming: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each incoming report's id and month, with ``logged`` set if it is in ``updates``."""
    row_count, min_id = incoming.agg(count("*"), F.min("update_id")).first()
    ids = broadcast_if_small(incoming.select("update_id"), at_most=row_count)
    recent = updates.where(col("update_id") >= lit(min_id))
    existing = recent.join(ids, "update_id", "left_semi").selectExpr(
        "update_id", "true AS logged"
    )
    with_month = incoming.select(
        "update_id", trunc("update_date", "month").alias("month_start")
    )
    return with_month.join(existing.distinct(), "update_id", "left").fillna(False)


def monthly_counts(progress: DataFrame) -> DataFrame:
    """Count total, completed and delayed rows per month in a progress fact table."""
    return progress.groupBy(trunc("update_date", "month").alias("month_start")).agg(
        count("*").alias("row_count"),
        F.sum("is_completed").alias("completed_rows"),
        F.sum("is_delayed").alias("delayed_rows"),
    )


def monthly_load_summary(monthly_totals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add inserted and replaced row counts from ``progress_arrivals`` to ``monthly_counts``."""
    load_counts = arrivals.groupBy("month_start").agg(
        count_if(~col("logged")).alias("inserted_rows"),
        count_if("logged").alias("replaced_rows"),
    )
    count_cols = (
        "row_count",
        "inserted_rows",
        "replaced_rows",
        "completed_rows",
        "delayed_rows",
    )
    joined = join_null_safe(monthly_totals, load_counts, ["month_start"], "left")
    return joined.select("month_start", *count_cols).fillna(0)
