"""Jobs that fit models to the portfolio.

The three predictive jobs save each model by name, and its evaluation metrics as ``<name>Quality``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.learning import examples, regressions, segments
from slipgauge.learning.stored import train_and_publish
from slipgauge.operators.scoring import risk_metrics
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse


def project_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2023, 10, 1),
) -> DataFrame:
    """Predict project delays of 66 days or more, as an alternative to rule-based scoring."""
    dataset = examples.build_project_delay_examples(
        Portfolio.from_parquet(spark, data_dir), held_out_from
    )
    return train_and_publish(
        examples.PROJECT_DELAY, dataset, Warehouse(spark, output_dir)
    )


def task_overrun_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2024, 4, 1),
) -> DataFrame:
    """Predict each task's overrun in days past its planned end, using only plan features."""
    dataset = examples.task_overrun_examples(
        Portfolio.from_parquet(spark, data_dir), held_out_from
    )
    return train_and_publish(
        examples.TASK_OVERRUN, dataset, Warehouse(spark, output_dir)
    )


def next_report_block_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2024, 7, 1),
) -> DataFrame:
    """For each progress report, predict whether the task will be blocked in its next report."""
    dataset = examples.next_report_examples(
        Portfolio.from_parquet(spark, data_dir), held_out_from
    )
    return train_and_publish(
        examples.NEXT_REPORT_BLOCK, dataset, Warehouse(spark, output_dir)
    )


def work_stop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rainfall and extreme temperatures on the odds of a work stoppage."""
    return regressions.fit_work_stop_model(
        Portfolio.from_parquet(spark, data_dir).weather
    )


def delay_driver_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay days on the other score components to validate the manually set weights."""
    return regressions.fit_delay_weights(
        risk_metrics(Portfolio.from_parquet(spark, data_dir))
    )


def project_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster projects into four risk profiles so that similar projects can share mitigations."""
    return segments.project_risk_segments(
        risk_metrics(Portfolio.from_parquet(spark, data_dir))
    )
