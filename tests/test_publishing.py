"""Tests for CSV ingestion and publishing tables, views and exports. Bad inputs are synthetic."""

import csv
import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from slipgauge import Portfolio, publishing, schemas
from slipgauge.errors import AuditError, InputError
from slipgauge.operators import facts
from slipgauge.plans import merges, rollups, scores, star
from slipgauge.schemas import DEPENDENCIES, UPDATES, WEATHER
from slipgauge.session import SPLIT_BYTES, small_splits
from slipgauge.sources.csv_folders import (
    PLAIN_CSV_ROWS,
    check_export,
    csv_export,
    csv_ingest,
)
from tests.messy import EDGE_CASE_TEXTS
from tests.support import (
    DEFINITIONS,
    assert_matches_sql_definition,
    assert_rows,
    run_reference_query,
    read_exported_records,
    make_dataframe,
    session_setting,
    stopped_before_publishing,
)


@pytest.fixture(scope="module")
def csv_dir(spark, messy_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    for table in schemas.INPUTS:
        csv_export(portfolio[table], str(folder / table.name))
    return str(folder)


def write_header_only_inputs(folder: Path) -> str:
    folder.mkdir()
    for table in schemas.INPUTS:
        (folder / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")
    return str(folder)


def test_tables_views_and_exports_match_sql_definitions(spark, messy_dir, warehouse):
    star.export_star_csv(spark, messy_dir, warehouse.root)
    export_dir = Path(warehouse.location(publishing.EXPORTS))
    for name, definition in DEFINITIONS.items():
        assert_matches_sql_definition(
            spark.sql(f"SELECT * FROM {name}"), messy_dir, definition
        )
        expected = [
            {
                column: "NULL" if value is None else str(value)
                for column, value in row.items()
            }
            for row in run_reference_query(messy_dir, definition)
        ]
        exported = read_exported_records(export_dir / name.lower())
        assert_rows(exported, expected)
        assert list(exported[0]) == list(expected[0])


def test_build_deduplicates_each_log_only_once(
    spark, messy_dir, warehouse, monkeypatch
):
    monkeypatch.delattr("slipgauge.operators.rollups.without_copies")
    star_tables = publishing.build_star(
        Portfolio.from_parquet(spark, messy_dir), warehouse
    )
    assert_matches_sql_definition(
        star_tables["FactProjectMetrics"], messy_dir, "fact_project_metrics"
    )

    critical_path_df = publishing.views_for_export(warehouse)["vw_CriticalPathRisk"]
    assert_matches_sql_definition(critical_path_df, messy_dir, "critical_path_risk")
    assert not critical_path_df.inputFiles()


def test_small_splits_preserves_session_config(spark):
    with small_splits(spark):
        assert spark.conf.get(SPLIT_BYTES) == "24m"
    assert spark.conf.get(SPLIT_BYTES, None) is None
    with session_setting(spark, SPLIT_BYTES, "1g"):
        with small_splits(spark):
            assert spark.conf.get(SPLIT_BYTES) == "1g"
        assert spark.conf.get(SPLIT_BYTES) == "1g"


def test_rerun_overwrites_tables_views_and_exports(
    spark, messy_dir, empty_dir, warehouse
):
    star.export_star_csv(spark, messy_dir, warehouse.root)
    assert star.export_star_csv(spark, empty_dir, warehouse.root).isEmpty()
    assert all(spark.table(name).isEmpty() for name in DEFINITIONS)
    folder_names = {folder.name for folder in Path(warehouse.root).iterdir()}
    assert folder_names == {
        publishing.EXPORTS,
        *(table.name for table in schemas.STAR_TABLES),
    }


def test_interrupted_csv_run_resumes_at_first_incomplete_stage(
    spark, csv_dir, messy_dir, warehouse
):
    for stage in ("FactIssues", publishing.EXPORTS):
        with stopped_before_publishing(stage):
            publishing.run_from_csv(spark, csv_dir, warehouse.root)
    ranked_df = publishing.run_from_csv(spark, csv_dir, warehouse.root)

    expected = sorted(
        run_reference_query(messy_dir, "project_risk_summary"),
        key=lambda row: (-row["risk_score"], row["project_id"]),
    )
    assert [list(row) for row in ranked_df.collect()] == [
        [None if value == "NULL" else value for value in row.values()]
        for row in expected
    ]
    assert_matches_sql_definition(
        warehouse.read(publishing.INPUT_ROW_COUNTS), messy_dir, "source_row_counts"
    )
    for table in (*schemas.INPUTS, *schemas.STAR_TABLES):
        written_twice = warehouse.current(table.name).folder != "v000001"
        assert written_twice == (table is schemas.FACT_ISSUES)


def test_large_tables_are_compressed_without_data_loss(
    spark, messy_dir, warehouse, tmp_path
):
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    input_dir = tmp_path / "in"
    with session_setting(spark, PLAIN_CSV_ROWS, portfolio.projects.count()):
        for table in schemas.INPUTS:
            csv_export(
                portfolio[table], str(input_dir / table.name), portfolio[table].count()
            )
        publishing.run_from_csv(spark, str(input_dir), warehouse.root)

    export_dir = Path(warehouse.location(publishing.EXPORTS))
    exported = []
    for file in export_dir.glob("facttaskprogress/*.csv.gz"):
        with gzip.open(file, "rt", encoding="utf-8", newline="") as stream:
            exported += csv.DictReader(stream)
    expected = run_reference_query(messy_dir, "fact_task_progress")
    assert_rows(
        exported,
        [["NULL" if v is None else str(v) for v in r.values()] for r in expected],
    )
    assert {file.suffix for file in input_dir.glob(f"{UPDATES.name}/part-*")} == {".gz"}
    assert {file.suffix for file in export_dir.glob("dimprojects/part-*")} == {".csv"}
    assert all(
        ".zstd." in file for file in warehouse.read("FactTaskProgress").inputFiles()
    )


def test_changed_inputs_are_reingested(spark, warehouse, tmp_path):
    input_dir = write_header_only_inputs(tmp_path / "in")
    assert publishing.run_from_csv(spark, input_dir, warehouse.root).isEmpty()
    with open(f"{input_dir}/projects.csv", "a") as projects_file:
        projects_file.write("1" + "," * 13 + "\n")
    ranked_df = publishing.run_from_csv(spark, input_dir, warehouse.root)
    assert_rows(ranked_df, [(1, "", "", "", 7, "Low Risk", None, "🟢 LOW RISK")])


def test_missing_input_error_includes_table_name(spark, warehouse, tmp_path):
    with pytest.raises(InputError, match="The input projects is missing"):
        publishing.run_from_csv(spark, str(tmp_path), warehouse.root)


def test_missing_column_is_reported_before_any_write(spark, warehouse, tmp_path):
    input_dir = write_header_only_inputs(tmp_path / "in")
    Path(input_dir, "weather_log.csv").write_text(",".join(list(WEATHER.columns)[:-1]))
    with pytest.raises(
        InputError, match=r"weather_log lacks the column\(s\) work_stop_flag"
    ):
        publishing.run_from_csv(spark, input_dir, warehouse.root)
    assert not Path(warehouse.root).exists()


def test_columns_unused_by_star_schema_are_optional(spark, tmp_path):
    file = tmp_path / "links.csv"
    file.write_text("link_id,project_id,critical_dependency_flag\n9,1,Y\n")
    assert_rows(
        csv_ingest(spark, str(file), DEPENDENCIES), [(1, None, None, None, "Y")]
    )


def test_missing_parquet_column_is_not_published_as_nulls(spark, tmp_path):
    tasks = make_dataframe(spark, schemas.TASKS, "task_id", (1,))
    tasks.drop("critical_flag").write.parquet(str(tmp_path / "tasks.parquet"))
    with pytest.raises(InputError, match="tasks lacks .* critical_flag"):
        star.dim_tasks(spark, str(tmp_path))


def test_missing_column_fails_only_jobs_that_read_it(spark, messy_dir, tmp_path):
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    for table in (*schemas.INPUTS, schemas.DELIVERIES):
        writer = portfolio[table].drop("status_flag", "severity").write
        partition_cols = ["work_stop_flag"] if table is WEATHER else []
        writer.partitionBy(partition_cols).parquet(
            f"{tmp_path}/my data/{table.name}.parquet"
        )
    data_dir = f"{tmp_path}/my data"
    assert_matches_sql_definition(
        rollups.task_counts(spark, data_dir), messy_dir, "task_counts"
    )
    reason_counts = rollups.delay_reason_counts(spark, data_dir)
    assert_matches_sql_definition(reason_counts, messy_dir, "delay_reason_counts")
    assert_matches_sql_definition(
        rollups.weather_counts(spark, data_dir), messy_dir, "weather_counts"
    )
    with pytest.raises(
        Exception, match="task_progress_updates lacks the column status_flag"
    ):
        scores.risk_score_v2(spark, data_dir).collect()
    with pytest.raises(InputError, match="issues_ncr_rfi lacks .* severity"):
        merges.merge_issue_deliveries(spark, data_dir)


@pytest.mark.parametrize(
    "record, complaint",
    [("1,2,3,soon,Y", "task_dependencies.lag_days .* soon"), ("1,2,3", "MALFORMED")],
)
def test_malformed_record_fails_ingestion(spark, tmp_path, record, complaint):
    file = tmp_path / "links.csv"
    file.write_text(",".join(DEPENDENCIES.columns) + f"\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        csv_ingest(spark, str(file), DEPENDENCIES).collect()


def test_mismatched_headers_fail_ingestion(spark, tmp_path):
    first, second, *rest = DEPENDENCIES.columns
    (tmp_path / "a.csv").write_text(",".join([first, second, *rest]) + "\n1,2,3,4,Y\n")
    (tmp_path / "b.csv").write_text(",".join([second, first, *rest]) + "\n2,1,3,4,Y\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_ingest(spark, str(tmp_path), DEPENDENCIES).collect()


def test_spreadsheet_export_is_read_by_column_name(spark, tmp_path):
    file = tmp_path / "weather.csv"
    header = "work_stop_flag,date,note,weather_id,project_id,rainfall_mm,temperature_c,weather_severity"
    file.write_text(
        f"{header}\nY,2024-02-29,x,1,NULL,7,,\n", "utf-8-sig", newline="\r\n"
    )
    df = csv_ingest(spark, str(file), WEATHER)
    assert_rows(df, [(1, None, date(2024, 2, 29), Decimal("7.00"), None, "", "Y")])


def test_csv_round_trip_preserves_edge_case_and_long_strings(spark, tmp_path):
    texts = [
        *(text for text in EDGE_CASE_TEXTS if text != "NULL"),
        None,
        '"\\,\n' * 100_000,
    ]
    updates = make_dataframe(spark, UPDATES, "update_id remarks", *enumerate(texts))
    csv_export(updates, str(tmp_path / "out"))
    assert_rows(csv_ingest(spark, str(tmp_path / "out"), UPDATES), updates.collect())


@pytest.mark.parametrize(
    "remark, is_split", [("plain, quoted", True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_records_are_multiline(
    spark, tmp_path, remark, is_split
):
    file = tmp_path / "updates.csv"
    lines = (f'{update_id},,,,,,,,,,"{remark}"\n' for update_id in range(300_000))
    file.write_text(",".join(UPDATES.columns) + "\n" + "".join(lines))
    df = csv_ingest(spark, str(file), UPDATES)
    assert df.where(df.remarks == remark).count() == 300_000
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == is_split


def test_export_audit_detects_row_count_mismatch(spark, tmp_path):
    csv_export(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(AuditError, match="2 records instead of 3"):
        check_export(spark.range(3), str(tmp_path / "out"))


def test_rescoring_changes_only_scores_and_refreshes_views(spark, messy_dir, warehouse):
    star.rescore_project_metrics(spark, messy_dir, warehouse.root)
    assert_matches_sql_definition(
        warehouse.read("FactProjectMetrics"), messy_dir, "fact_project_metrics"
    )
    for view in (
        "vw_ProjectRiskSummary",
        "vw_ContractorPerformance",
        "vw_LocationRisk",
    ):
        assert_matches_sql_definition(spark.table(view), messy_dir, DEFINITIONS[view])


def test_second_rescore_skips_rollup_and_returns_no_stale_scores(
    spark, messy_dir, warehouse, monkeypatch
):
    star.rescore_project_metrics(spark, messy_dir, warehouse.root)
    monkeypatch.delattr(facts, "fact_project_metrics")
    rescored_df = star.rescore_project_metrics(spark, messy_dir, warehouse.root)
    assert_matches_sql_definition(rescored_df, messy_dir, "rescore_project_metrics")
    assert warehouse.current("FactProjectMetrics").folder == "v000003"
