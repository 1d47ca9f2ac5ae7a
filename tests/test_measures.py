"""Tests that dashboard measures match aggregates of their source tables."""

from statistics import correlation, fmean

import pytest

from slipgauge import Portfolio
from slipgauge.operators import facts, measures
from slipgauge.plans.dashboard import dashboard_measures
from slipgauge.session import checkpoint
from tests.support import run_reference_query

TOTAL_SOURCE_COLUMNS = {
    "total_value_cr": "project_value_cr",
    "material_delay_reports": "material_delay_count",
    "labour_shortage_reports": "labour_shortage_count",
    "weather_impact_reports": "weather_impact_count",
    "approval_pending_reports": "approval_pending_count",
    "total_tasks": "total_tasks",
    "critical_tasks": "critical_tasks_count",
    "completed_tasks": "completed_tasks_count",
    "in_progress_tasks": "in_progress_tasks_count",
    "blocked_tasks": "blocked_tasks_count",
    "critical_dependencies": "critical_dependencies",
    "total_issues": "total_issues",
    "open_issues": "open_issues",
    "high_severity_issues": "high_severity_issues",
    "ncr_issues": "ncr_count",
    "rfi_issues": "rfi_count",
    "safety_issues": "safety_count",
    "work_stop_days": "work_stop_days",
    "severe_weather_days": "severe_weather_days",
}


def values(rows, column):
    return [float(row[column]) for row in rows if row[column] is not None]


def filter_rows(rows, column, value):
    return [row for row in rows if row[column] == value]


def expected_measures(data_dir, projects):
    project_ids = {project["project_id"] for project in projects}
    issues, weather = (
        [
            row
            for row in run_reference_query(data_dir, name)
            if row["project_id"] in project_ids
        ]
        for name in ("fact_issues", "fact_weather_impact")
    )
    known_delay_projects = [
        project for project in projects if project["actual_delay_days"] is not None
    ]
    scores = values(projects, "risk_score")
    delays = values(known_delay_projects, "actual_delay_days")
    high_risk = filter_rows(projects, "risk_category", "High Risk")
    scores_by_contractor, scores_by_city = {}, {}
    for project, score in zip(projects, scores):
        scores_by_contractor.setdefault(project["contractor_name"], []).append(score)
        scores_by_city.setdefault((project["state"], project["city"]), []).append(score)
    totals = {
        name: sum(values(projects, column))
        for name, column in TOTAL_SOURCE_COLUMNS.items()
    }
    return totals | {
        "total_projects": len(projects),
        "avg_risk_score": fmean(scores),
        "high_risk_projects": len(high_risk),
        "medium_risk_projects": sum(35 <= score < 60 for score in scores),
        "low_risk_projects": sum(score < 35 for score in scores),
        "on_track_projects": len(
            filter_rows(projects, "current_project_status", "On Track")
        ),
        "delayed_projects": len(
            filter_rows(projects, "current_project_status", "Delayed")
        ),
        "avg_delay_days": fmean(delays),
        "max_delay_days": max(delays),
        "risk_delay_correlation": correlation(
            delays, values(known_delay_projects, "risk_score")
        ),
        "lowest_risk_score": min(scores),
        "highest_risk_score": max(scores),
        "blocked_task_pct": 100 * totals["blocked_tasks"] / totals["total_tasks"],
        "avg_approval_delay_days": fmean(values(issues, "approval_delay_days")),
        "heavy_rain_days": sum(values(weather, "heavy_rainfall_flag")),
        "extreme_temp_days": sum(values(weather, "extreme_temp_flag")),
        "avg_rainfall_mm": fmean(values(weather, "rainfall_mm")),
        "contractor_count": len(scores_by_contractor),
        "worst_contractor_risk": max(map(fmean, scores_by_contractor.values())),
        "city_count": len(scores_by_city),
        "worst_city_risk": max(map(fmean, scores_by_city.values())),
        "value_at_risk_cr": sum(values(high_risk, "project_value_cr")),
        "high_risk_reported_on_track": len(
            filter_rows(high_risk, "current_project_status", "On Track")
        ),
        "watch_list_projects": sum(50 <= score < 60 for score in scores),
    }


def test_all_measures_match_reference(spark, sample_dir):
    rows = dashboard_measures(spark, sample_dir).collect()
    assert (len(rows), len({row.page for row in rows})) == (43, 9)
    expected = expected_measures(
        sample_dir, run_reference_query(sample_dir, "fact_project_metrics")
    )
    assert {row.measure: row.value for row in rows} == pytest.approx(expected)


def test_measures_respect_project_filter(spark, messy_dir):
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    north_df = checkpoint(facts.fact_project_metrics(portfolio)).where(
        "state = 'North'"
    )
    rows = measures.dashboard_measures(
        north_df, portfolio.issues, portfolio.weather
    ).collect()
    projects = filter_rows(
        run_reference_query(messy_dir, "fact_project_metrics"), "state", "North"
    )
    expected = expected_measures(messy_dir, projects)
    assert {row.measure: row.value for row in rows} == pytest.approx(expected)


def test_empty_portfolio_returns_all_measures(spark, empty_dir):
    rows = dashboard_measures(spark, empty_dir).collect()
    assert len(rows) == 43 and {row.value for row in rows} == {0, None}
