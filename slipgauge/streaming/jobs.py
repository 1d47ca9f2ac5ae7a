"""Streaming jobs that read from a data directory. Each returns its output table when the run ends.

Reuse the same ``output_dir`` to resume from the checkpoint. Set ``every`` to a trigger interval,
such as ``"1 minute"``, to run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.schemas import ISSUES, UPDATES, WEATHER, Table
from slipgauge.session import map_concurrently
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse
from slipgauge.streaming import live
from slipgauge.streaming.live_scores import keep_risk_scores
from slipgauge.streaming.runtime import LiveTable


def _open_logs(table: LiveTable, data_dir: str, *logs: Table) -> list[DataFrame]:
    return map_concurrently(
        table.warehouse.spark, lambda log: table.open_log(data_dir, log), logs
    )


def stream_progress_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming progress report to the progress fact table exactly once."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveTaskProgress", every)
    return live.keep_progress_fact(table.open_log(data_dir, UPDATES), table)


def stream_critical_path_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the critical path risk table as progress reports arrive."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveCriticalPathRisk", every)
    tasks = Portfolio.from_parquet(spark, data_dir).tasks
    return live.keep_critical_path_risk(tasks, table.open_log(data_dir, UPDATES), table)


def stream_weekly_delay_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count delay reports per project, week and reason. Late data updates its event-time week."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveWeeklyDelays", every)
    return live.keep_weekly_delay_reasons(table.open_log(data_dir, UPDATES), table)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update project risk scores as progress reports, issues and weather readings arrive."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveRiskScores", every)
    portfolio = Portfolio.from_parquet(spark, data_dir)
    streams = _open_logs(table, data_dir, UPDATES, ISSUES, WEATHER)
    return keep_risk_scores(portfolio.projects, portfolio.tasks, *streams, table)


def stream_issue_blockages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when a task is reported blocked within two weeks of a high-severity issue on it."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveIssueBlockages", every)
    return live.keep_issue_blockages(
        *_open_logs(table, data_dir, ISSUES, UPDATES), table
    )


def stream_work_stop_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each project's intervals of consecutive work-stop days as weather readings arrive."""
    table = LiveTable(Warehouse(spark, output_dir), "LiveWorkStopSpells", every)
    return live.stream_work_stop_intervals(table.open_log(data_dir, WEATHER), table)
