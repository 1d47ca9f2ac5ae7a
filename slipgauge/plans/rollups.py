"""Jobs that aggregate a single input table by task or project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipgauge.operators import rollups
from slipgauge.sources.portfolio import Portfolio


def _cast_means_to_double(rollup: DataFrame) -> DataFrame:
    """Cast ``avg_*`` columns to double for output.

    Rollups keep them as high-precision decimals for the project fact.
    """
    avg_cols = (name for name in rollup.columns if name.startswith("avg_"))
    return rollup.withColumns({name: col(name).cast("double") for name in avg_cols})


def latest_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's status from its latest report by date, breaking ties by highest id."""
    return rollups.latest_task_status(Portfolio.from_parquet(spark, data_dir).updates)


def task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tasks and critical tasks per project."""
    return rollups.task_counts(Portfolio.from_parquet(spark, data_dir).tasks)


def task_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each project's current completion, velocity and task statuses."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return _cast_means_to_double(rollups.task_progress_summary(portfolio.updates))


def delay_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's reports citing material, labour, weather and approval delays."""
    return rollups.delay_reason_counts(Portfolio.from_parquet(spark, data_dir).updates)


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's issues by severity, status and type, with mean approval wait time."""
    return _cast_means_to_double(
        rollups.issue_counts(Portfolio.from_parquet(spark, data_dir).issues)
    )


def weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's work-stop days and severe weather days, with its mean rainfall."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return _cast_means_to_double(rollups.weather_counts(portfolio.weather))


def dependency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependencies flagged critical per project."""
    return rollups.dependency_counts(
        Portfolio.from_parquet(spark, data_dir).dependencies
    )
