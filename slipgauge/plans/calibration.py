"""Jobs that calibrate the risk model's metrics, thresholds and weights against portfolio data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators import calibration
from slipgauge.operators.scoring import candidate_metrics, risk_metrics, scored_projects
from slipgauge.risk_model import MODEL_V2
from slipgauge.sources.portfolio import Portfolio


def metric_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each of the seven candidate metrics varies across projects."""
    candidates = candidate_metrics(Portfolio.from_parquet(spark, data_dir))
    return calibration.candidate_variability(candidates)


def percentile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive thresholds for the four scored metrics from their exact percentiles."""
    metrics = risk_metrics(Portfolio.from_parquet(spark, data_dir))
    return calibration.percentile_thresholds(metrics, MODEL_V2.metrics)


def approx_percentile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate thresholds from approximate percentiles, overall and per project type."""
    metrics = risk_metrics(Portfolio.from_parquet(spark, data_dir))
    return calibration.approx_percentile_thresholds(metrics, MODEL_V2.metrics)


def calibrated_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare project scores under portfolio-calibrated thresholds and fixed thresholds."""
    return calibration.calibrated_risk_score(
        risk_metrics(Portfolio.from_parquet(spark, data_dir))
    )


def variance_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score projects, weighting each metric by its variability."""
    metrics = risk_metrics(Portfolio.from_parquet(spark, data_dir))
    return calibration.variance_weighted_score(metrics)


def candidate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score projects with each analyst-defined model and flag risk category changes."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return calibration.candidate_model_scores(
        scored_projects(portfolio), portfolio.scoring_bands
    )
