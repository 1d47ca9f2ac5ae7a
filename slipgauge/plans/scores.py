"""Jobs that score projects and evaluate how well the scores discriminate between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators import reports
from slipgauge.operators.scoring import candidate_metrics, score, scored_projects
from slipgauge.publishing import load_scored_projects
from slipgauge.risk_model import MODEL_V1, MODEL_V2
from slipgauge.sources.portfolio import Portfolio


def risk_score_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score projects with the six-component v1 model, which is kept for comparison."""
    scored = score(candidate_metrics(Portfolio.from_parquet(spark, data_dir)), MODEL_V1)
    return scored.select("project_id", "risk_score", "risk_category")


def risk_score_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score projects with the v2 model: delay, blocked tasks, work-stop days and open issues."""
    scored = scored_projects(Portfolio.from_parquet(spark, data_dir))
    return scored.select("project_id", *MODEL_V2.metrics, "risk_score", "risk_category")


def risk_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, minimum and maximum of the scores for each model version."""
    metrics = candidate_metrics(Portfolio.from_parquet(spark, data_dir))
    return reports.risk_score_summary(metrics, [MODEL_V1, MODEL_V2])


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per risk category for each model version."""
    metrics = candidate_metrics(Portfolio.from_parquet(spark, data_dir))
    return reports.risk_distribution(metrics, [MODEL_V1, MODEL_V2])


def risk_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count and score spread for each risk category."""
    return reports.risk_category_stats(load_scored_projects(spark, data_dir))


def risk_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed range of scores on the 0-100 scale."""
    return reports.risk_score_range(load_scored_projects(spark, data_dir))
