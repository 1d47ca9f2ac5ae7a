"""Jobs that analyse site-level data: tasks, blockages, issues and weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.functions.dates import REPORT_DATE
from slipgauge.operators import issues, progress, weather
from slipgauge.sources.portfolio import Portfolio


def overdue_tasks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List overdue unfinished tasks, including those with no reports, most overdue first."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return progress.overdue_tasks(portfolio.tasks, portfolio.updates, as_of)


def blocked_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and initial cause of each period in which a task was blocked."""
    return progress.blocked_spells(Portfolio.from_parquet(spark, data_dir).updates)


def task_completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each unfinished task's completion 30, 60 and 90 days ahead from its velocity."""
    return progress.task_completion_forecast(
        Portfolio.from_parquet(spark, data_dir).updates
    )


def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of progress variance against the plan for each project."""
    return progress.approx_variance_quantiles(
        Portfolio.from_parquet(spark, data_dir).updates
    )


def approx_active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and blocked tasks by month, by year and overall."""
    return progress.approx_active_tasks(Portfolio.from_parquet(spark, data_dir).updates)


def task_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum work-stop days and rainfall in each task's planned window to support extension claims."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return weather.task_weather_exposure(portfolio.tasks, portfolio.weather)


def weather_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each project's reported weather delays against the site's weather log."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return weather.weather_claim_check(portfolio.updates, portfolio.weather)


def issue_progress_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task's state when each issue was raised, and its progress four weeks later."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return issues.issue_progress_impact(portfolio.issues, portfolio.updates)


def open_issue_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarise the age of open issues by contractor and issue type."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return issues.open_issue_ageing(portfolio.projects, portfolio.issues, as_of)
