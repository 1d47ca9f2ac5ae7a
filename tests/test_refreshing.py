"""Tests that corrections propagate to stored tables, views and exports and are not reverted."""

from collections import Counter
from pathlib import Path

import pytest

from slipgauge import Portfolio, publishing, schemas
from slipgauge.jobs import JOBS
from slipgauge.operators import refresh, skew
from slipgauge.plans import merges, star
from slipgauge.risk_model import MODEL_V2, RiskModel
from tests.brute_force import corrected_inputs
from tests.messy import generate_messy_tables
from tests.support import (
    DEFINITIONS,
    assert_matches_sql_definition,
    assert_rows,
    run_reference_query,
    write_deliveries,
    read_exported_records,
    make_records,
    stopped_before_publishing,
    write_folder,
    write_table,
)

PROJECT_REPORTS = (
    "project_risk_summary top_risk_projects risk_scorecard contractor_performance location_risk "
    "executive_overview portfolio_drilldown risk_delay_correlation risk_breakdown early_warning "
    "risk_category_stats risk_score_range"
).split()


def get_current_versions(warehouse) -> list:
    return [
        warehouse.current(folder.name)
        for folder in sorted(Path(warehouse.root).iterdir())
    ]


def expected_report(data_dir: str) -> list[tuple]:
    def build_lookup(query_name: str, value_col: str, *key_cols: str) -> dict:
        return {
            tuple(row[col] for col in key_cols): row[value_col]
            for row in run_reference_query(data_dir, query_name)
        }

    risk_indicators = build_lookup(
        "project_risk_summary", "risk_indicator", "project_id"
    )
    contractor_scores = build_lookup(
        "contractor_performance", "avg_risk_score", "contractor_name"
    )
    city_scores = build_lookup("location_risk", "avg_risk_score", "state", "city")
    critical_tasks = run_reference_query(data_dir, "critical_path_risk")
    risk_level_counts = Counter(
        (task["project_id"], task["risk_level"]) for task in critical_tasks
    )
    return [
        (
            *row.values(),
            risk_indicators[row["project_id"],],
            contractor_scores[row["contractor_name"],],
            city_scores[row["state"], row["city"]],
            risk_level_counts[row["project_id"], "Critical Risk"],
        )
        for row in run_reference_query(data_dir, "fact_project_metrics")
    ]


def test_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    corrected_dir = write_folder(tmp_path, **corrected_inputs(data_dir))
    assert_rows(
        merges.refresh_warehouse(spark, data_dir), expected_report(corrected_dir)
    )


def test_refresh_above_broadcast_threshold_matches_full_rebuild(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_BROADCAST_ROWS", 10)
    corrected_dir = write_folder(tmp_path, **corrected_inputs(messy_dir))
    assert_rows(
        merges.refresh_warehouse(spark, messy_dir), expected_report(corrected_dir)
    )


def test_filtering_updates_by_many_tasks_avoids_shuffle(
    spark, messy_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_MOST_BROADCAST_ROWS", 10)
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    refresh.filter_portfolio(
        portfolio, portfolio.projects.select("project_id")
    ).updates.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_refresh_handles_out_of_order_files_and_interruption(
    spark, warehouse, tmp_path
):
    tables = generate_messy_tables(seed=3)
    data_dir = write_folder(tmp_path / "data", **tables)
    corrected_dir = write_folder(tmp_path / "corrected", **corrected_inputs(data_dir))
    star.publish_calendar_model(spark, data_dir, warehouse.root)
    write_table(data_dir, schemas.DELIVERIES, tables["import_files"][1::2])
    merges.refresh_warehouse(spark, data_dir, warehouse.root)

    write_table(data_dir, schemas.DELIVERIES, tables["import_files"])
    with stopped_before_publishing("FactProjectMetrics"):
        merges.refresh_warehouse(spark, data_dir, warehouse.root)
    merges.refresh_warehouse(spark, data_dir, warehouse.root)
    refreshed_versions = get_current_versions(warehouse)
    report = merges.refresh_warehouse(spark, data_dir, warehouse.root)
    assert_rows(report, expected_report(corrected_dir))
    star.publish_report_views(spark, data_dir, warehouse.root)
    assert get_current_versions(warehouse) == refreshed_versions
    for name, definition in (DEFINITIONS | {"DimDate": "dim_date"}).items():
        assert_matches_sql_definition(spark.table(name), corrected_dir, definition)


@pytest.fixture
def small_dir(tmp_path) -> str:
    """Write a two-project dataset where task 10's latest update supersedes one for project 2."""
    return write_folder(
        tmp_path / "data",
        projects=make_records("project_id project_name", (1, "Old"), (2, "Other")),
        tasks=make_records(
            "task_id project_id critical_flag", (10, 1, "Y"), (20, 2, "N")
        ),
        task_progress_updates=make_records(
            "update_id task_id project_id status_flag",
            (1, 10, 2, "Blocked"),
            (2, 10, 1, "Completed"),
        ),
        project_revisions=make_records(
            "revision_id revision_date project_id project_name",
            (1, "2025-01-01", 1, "New"),
        ),
    )


def test_publish_and_export_preserve_merged_changes(spark, small_dir, warehouse):
    write_deliveries(
        small_dir,
        ("task_progress_updates", 1, "update_id,task_id,project_id\n2,11,1"),
        ("issues_ncr_rfi", 1, "issue_id,project_id,issue_status\n5,1,Open"),
    )
    for job_name in (
        "merge_project_revisions",
        "merge_issue_deliveries",
        "incremental_progress_load",
    ):
        JOBS[job_name](spark, small_dir, warehouse.root)
    star.publish_report_views(spark, small_dir, warehouse.root)
    reloaded_df = star.export_star_csv(spark, small_dir, warehouse.root)
    assert_rows(reloaded_df.select("task_id"), [(10,), (11,)])

    summary = spark.sql("SELECT project_name, risk_score FROM vw_ProjectRiskSummary")
    assert_rows(summary, [("New", 7), ("Other", 35.5)])
    assert_rows(
        spark.sql("SELECT risk_level FROM vw_CriticalPathRisk"), [("Critical Risk",)]
    )
    exported = read_exported_records(
        Path(warehouse.location(publishing.EXPORTS), "factprojectmetrics")
    )
    open_issues_by_project = {
        row["project_name"]: row["open_issues"] for row in exported
    }
    assert open_issues_by_project == {"New": "1", "Other": "0"}


def test_refreshed_scores_propagate_to_published_views(spark, small_dir, warehouse):
    star.publish_report_views(spark, small_dir, warehouse.root)
    write_deliveries(
        small_dir, ("task_progress_updates", 1, "update_id,task_id,project_id\n2,11,1")
    )
    merges.refresh_risk_scores(spark, small_dir, warehouse.root)
    summary = spark.sql("SELECT project_id, risk_score FROM vw_ProjectRiskSummary")
    assert_rows(summary, [(1, 7), (2, 35.5)])


def test_refresh_does_not_rewrite_unchanged_detail_tables(spark, small_dir, warehouse):
    def get_table_files() -> dict:
        return {
            name: df.inputFiles()
            for name, df in publishing.read_star(warehouse).items()
        }

    star.build_star_schema(spark, small_dir, warehouse.root)
    files_before = get_table_files()
    write_deliveries(
        small_dir, ("issues_ncr_rfi", 1, "issue_id,project_id,issue_status\n5,1,Open")
    )
    merges.refresh_warehouse(spark, small_dir, warehouse.root)
    unchanged = {
        name for name, files in get_table_files().items() if files == files_before[name]
    }
    assert unchanged == {
        "DimProjects",
        "DimTasks",
        "FactTaskProgress",
        "FactWeatherImpact",
    }


def test_new_session_serves_all_reports_from_stored_tables_only(
    spark, messy_dir, warehouse
):
    star.build_star_schema(spark, messy_dir, warehouse.root)
    initial_versions = get_current_versions(warehouse)
    session = spark.newSession()
    served_df = star.serve_stored_reports(session, "no such folder", warehouse.root)
    assert_matches_sql_definition(served_df, messy_dir, "serve_stored_reports")
    for name in PROJECT_REPORTS:
        assert_matches_sql_definition(
            JOBS[name](session, warehouse.root), messy_dir, name
        )
    assert get_current_versions(warehouse) == initial_versions

    delay_only = RiskModel("delay_only", MODEL_V2.components[:1], MODEL_V2.categories)
    rescored_df = publishing.rescore_stored(warehouse, delay_only).select(
        "project_id", "risk_score"
    )
    served_df = publishing.serve_reports(session, warehouse.root).dropna(
        subset="risk_score"
    )
    assert_rows(served_df.select("project_id", "risk_score"), rescored_df.collect())
