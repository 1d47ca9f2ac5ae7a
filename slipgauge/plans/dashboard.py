"""Jobs that feed the dashboard pages.

Jobs that need only project-level data also accept a warehouse as ``data_dir``, in which case they
read its project fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators import dashboard, facts, measures
from slipgauge.publishing import load_scored_projects
from slipgauge.session import checkpoint
from slipgauge.sources.portfolio import Portfolio


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's size, value, mean risk, mean delay and project count per category."""
    return dashboard.executive_overview(load_scored_projects(spark, data_dir))


def portfolio_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate risk for every combination of the state, project type and client filters."""
    return dashboard.portfolio_drilldown(load_scored_projects(spark, data_dir))


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count, affected task count and share for each delay reason."""
    return dashboard.delay_root_causes(Portfolio.from_parquet(spark, data_dir).updates)


def contractor_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay reports by contractor, quarter and delay category."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return dashboard.contractor_delay_causes(
        portfolio.projects, portfolio.tasks, portfolio.updates
    )


def risk_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between risk score and delay in days."""
    scored = load_scored_projects(spark, data_dir)
    return dashboard.risk_delay_correlation(scored)


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each project's score into the contributions of its four components."""
    return dashboard.risk_breakdown(load_scored_projects(spark, data_dir))


def task_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completion and blocked tasks by task category and critical flag."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return dashboard.task_performance(portfolio.tasks, portfolio.updates)


def issue_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise issue volume, backlog and approval wait time by type and severity."""
    return dashboard.issue_tracking(Portfolio.from_parquet(spark, data_dir).issues)


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise work stoppages by month and weather severity."""
    return dashboard.weather_impact(Portfolio.from_parquet(spark, data_dir).weather)


def early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-risk projects with their main risk driver, flagging those reported as on track."""
    return dashboard.early_warning(load_scored_projects(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 43 scalar measures on the nine dashboard pages, one per row."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    project_fact = checkpoint(facts.fact_project_metrics(portfolio))
    return measures.dashboard_measures(
        project_fact, portfolio.issues, portfolio.weather
    )
