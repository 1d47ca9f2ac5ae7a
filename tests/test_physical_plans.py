"""Tests for physical plan properties that affect performance at scale but not results."""

import re

import pytest

from slipgauge import Portfolio
from slipgauge.jobs import discover_jobs
from slipgauge.operators import facts, progress, scoring
from slipgauge.plans import (
    calibration,
    dashboard,
    history,
    quality,
    reports,
    rollups,
    scores,
    sites,
)

REPORTING_JOBS = {
    name: job
    for module in (
        calibration,
        dashboard,
        history,
        quality,
        reports,
        rollups,
        scores,
        sites,
    )
    for name, job in discover_jobs(module).items()
}


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan with automatic broadcast joins disabled."""

    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", REPORTING_JOBS)
def test_no_python_udfs_cartesian_products_or_forced_broadcasts(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(REPORTING_JOBS[name](spark, messy_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


def test_risk_score_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, plan_of
):
    plan = plan_of(scores.risk_score_v2(spark, messy_dir), "formatted")
    assert "EqualTo(work_stop_flag,Y)" in plan and "EqualTo(issue_status,Open)" in plan
    assert not re.search("remarks|rainfall_mm|task_name|project_name", plan)
    assert plan.count("Location:") == 5 and "partial_max" in plan


def test_top_risk_projects_avoids_global_sort(spark, messy_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        reports.top_risk_projects(spark, messy_dir)
    )


@pytest.mark.parametrize(
    "operator",
    [
        facts.fact_task_progress,
        progress.progress_log_anomalies,
        progress.blocked_spells,
    ],
)
def test_progress_log_is_shuffled_once(spark, messy_dir, plan_of, operator):
    updates = Portfolio.from_parquet(spark, messy_dir).updates
    assert plan_of(operator(updates)).count("Exchange") == 1


def test_rescoring_avoids_shuffle(spark, messy_dir, warehouse, plan_of):
    metrics_df = facts.fact_project_metrics(Portfolio.from_parquet(spark, messy_dir))
    assert "Exchange" not in plan_of(
        scoring.rescore(warehouse.write("Fact", metrics_df))
    )
