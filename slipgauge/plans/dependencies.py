"""Jobs that analyse the task dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.graph import schedule
from slipgauge.sources.portfolio import Portfolio


def critical_path_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest times and float to check the planners' flags against the critical path."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return schedule.critical_path_schedule(portfolio.tasks, portfolio.dependencies)


def critical_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct, incorrect and missing critical flags per project, using the computed path."""
    return schedule.critical_flag_audit(critical_path_schedule(spark, data_dir))


def out_of_sequence_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks started before a dependency allowed, a sign of rework or a planning error."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return schedule.out_of_sequence_starts(
        portfolio.tasks, portfolio.updates, portfolio.dependencies
    )


def blocked_downstream_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every task downstream of a blocked task, with its nearest blocker."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return schedule.blocked_downstream_tasks(
        portfolio.tasks, portfolio.updates, portfolio.dependencies
    )


def blocker_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downstream work held up by each blocked task, to prioritise unblocking."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return schedule.blocker_impact(
        portfolio.tasks, portfolio.updates, portfolio.dependencies
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks in dependency cycles, which make a plan impossible to schedule."""
    return schedule.dependency_cycles(
        Portfolio.from_parquet(spark, data_dir).dependencies
    )


def dependency_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks into connected components to find isolated tasks and cross-project links."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return schedule.dependency_networks(portfolio.tasks, portfolio.dependencies)
