"""Data quality jobs that find missing, duplicate, misspelled or inconsistent input values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.functions.dates import REPORT_DATE
from slipgauge.operators import progress, quality, weather
from slipgauge.operators.tables import table_row_counts
from slipgauge.schemas import INPUTS
from slipgauge.sources.portfolio import Portfolio


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six inputs, including duplicates."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return table_row_counts({table.name: portfolio[table] for table in INPUTS})


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate keys that would violate the star schema's primary key constraints."""
    return quality.input_key_violations(Portfolio.from_parquet(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that rollups drop or misattribute due to invalid project or task references."""
    return quality.broken_references(Portfolio.from_parquet(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and "None" strings per column, and identify empty columns."""
    return quality.missing_value_profile(Portfolio.from_parquet(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecognised codes, with the matching valid code for each misspelling."""
    return quality.unknown_code_audit(Portfolio.from_parquet(spark, data_dir))


def progress_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are internally inconsistent or conflict with the task's previous report."""
    return progress.progress_log_anomalies(
        Portfolio.from_parquet(spark, data_dir).updates
    )


def finish_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports with an invalid finish date so that their sites can correct them."""
    return quality.unreadable_finish_dates(
        Portfolio.from_parquet(spark, data_dir).updates
    )


def weather_log_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find gaps in each site's weather log, which can cause stoppages to be undercounted."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return weather.weather_log_gaps(portfolio.projects, portfolio.weather, as_of)
