"""Jobs that reconstruct month-end snapshots and forecast from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.functions.dates import HISTORY_START, REPORT_DATE, Period
from slipgauge.operators import history
from slipgauge.sources.portfolio import Portfolio


def monthly_risk_history(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Reconstruct every project's score at each month end, for trend analysis and backtesting."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return history.monthly_risk_history(portfolio, Period(since, as_of))


def risk_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return an alert for each month in which a project's risk category changed."""
    return history.risk_threshold_alerts(
        monthly_risk_history(spark, data_dir, since, as_of)
    )


def risk_score_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, months: int = 6
) -> DataFrame:
    """Forecast each project's score 30, 60 and 90 days ahead from its recent month-end scores."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    recent_history = history.monthly_risk_history(
        portfolio, Period.ending(as_of, months)
    )
    return history.risk_score_forecast(recent_history)


def risk_score_backtest(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Backtest whether higher risk scores predict more schedule slippage in the next quarter."""
    return history.risk_score_backtest(
        monthly_risk_history(spark, data_dir, since, as_of)
    )


def project_progress_curve(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute each project's monthly planned and actual progress and schedule performance index."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return history.project_progress_curve(
        portfolio.tasks, portfolio.updates, Period(since, as_of)
    )
