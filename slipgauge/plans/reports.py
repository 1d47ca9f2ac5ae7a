"""Jobs that build the management reports.

Jobs that need only project-level data also accept a warehouse as ``data_dir``, in which case they
read its project fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators import facts, reports
from slipgauge.operators.tables import preview, without_copies
from slipgauge.publishing import load_scored_projects
from slipgauge.sources.portfolio import Portfolio


def project_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all projects by risk, each with a traffic-light indicator. This is the main report."""
    return reports.project_risk_summary(load_scored_projects(spark, data_dir))


def top_risk_projects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` projects by risk score."""
    return reports.top_risk_projects(load_scored_projects(spark, data_dir), k)


def risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's risk score and its four input metrics."""
    return reports.risk_scorecard(load_scored_projects(spark, data_dir))


def contractor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contractors by mean delay, mean risk and delayed project count."""
    return reports.contractor_performance(load_scored_projects(spark, data_dir))


def location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cities by mean risk, mean delay and high-risk project count."""
    return reports.location_risk(load_scored_projects(spark, data_dir))


def critical_path_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk level to each planner-flagged critical task based on its latest report."""
    portfolio = Portfolio.from_parquet(spark, data_dir)
    return reports.critical_path_risk(portfolio.tasks, portfolio.updates)


def issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, open and high-severity issues as a sanity check on the issue fact."""
    return reports.issue_totals(Portfolio.from_parquet(spark, data_dir).issues)


def preview_issues(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the issue fact to spot-check its derived columns."""
    issues = Portfolio.from_parquet(spark, data_dir).issues
    deduplicated = without_copies(
        issues, "issue_id", "issue_type", "severity", "issue_status"
    )
    return preview(facts.describe_issues(deduplicated), n, order_by=["issue_id"])
