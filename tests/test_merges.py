"""Tests that merging deliveries matches a full rebuild from the corrected inputs."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest

from slipgauge.plans import merges
from slipgauge.schemas import (
    DELIVERIES,
    DIM_PROJECTS,
    FACT_ISSUES,
    FACT_TASK_PROGRESS,
    ISSUES,
    UPDATES,
)
from slipgauge.sources import deliveries
from slipgauge.sources.ledger import QUARANTINE
from tests.brute_force import corrected_inputs, delivered_records, winners
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql_definition,
    assert_rows,
    run_reference_query,
    write_deliveries,
    read_rows,
    make_records,
    stopped_before_publishing,
    write_folder,
    write_table,
)


def write_corrected_inputs(data_dir, tmp_path):
    return write_folder(tmp_path / "corrected", **corrected_inputs(data_dir))


def expected_refresh(data_dir, tmp_path):
    def get_scores(input_dir):
        rows = run_reference_query(input_dir, "risk_score_v2")
        return {
            row["project_id"]: (row["risk_score"], row["risk_category"]) for row in rows
        }

    old = get_scores(data_dir)
    new = get_scores(write_corrected_inputs(data_dir, tmp_path))
    return [
        (project_id, *old.get(project_id, (None, None)), *new[project_id])
        for project_id in new
    ]


def test_issue_merge(spark, data_dir, warehouse, tmp_path):
    file_ids = {
        key: record.file_id for key, record in winners(data_dir, ISSUES).items()
    }
    rows = run_reference_query(
        write_corrected_inputs(data_dir, tmp_path), "fact_issues"
    )
    merged_df = merges.merge_issue_deliveries(spark, data_dir, warehouse.root)
    assert_rows(
        merged_df, [(*row.values(), file_ids.get(row["issue_id"])) for row in rows]
    )
    rejected = [
        r for r in delivered_records(data_dir) if r.table is ISSUES and not r.row
    ]
    assert warehouse.read(QUARANTINE).count() == len(rejected)


def test_progress_load(spark, data_dir, warehouse, tmp_path):
    corrected_dir = write_corrected_inputs(data_dir, tmp_path)
    upserts = winners(data_dir, UPDATES)
    existing_ids = {row["update_id"] for row in read_rows(data_dir, UPDATES)}
    counts_by_month = {}
    for row in run_reference_query(corrected_dir, "fact_task_progress"):
        update_id = row["update_id"]
        update_date = row["update_date"]
        counts_by_month.setdefault(
            update_date and update_date.replace(day=1), Counter()
        ).update(
            rows=1,
            inserted=int(update_id in upserts and update_id not in existing_ids),
            replaced=int(update_id in upserts and update_id in existing_ids),
            completed=row["is_completed"],
            delayed=row["is_delayed"],
        )
    summary = merges.incremental_progress_load(spark, data_dir, warehouse.root)
    assert_rows(
        summary,
        [(month, *counts.values()) for month, counts in counts_by_month.items()],
    )
    assert_matches_sql_definition(
        warehouse.read(FACT_TASK_PROGRESS.name), corrected_dir, "fact_task_progress"
    )


def test_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, warehouse, tmp_path
):
    corrections = "update_id,update_date\n2,2025-03-09\n4,2025-04-04\n5,\n"
    data_dir = write_folder(
        tmp_path / "data",
        task_progress_updates=make_records(
            "update_id update_date",
            (1, "2025-01-01"),
            (2, "2025-02-02"),
            (3, "2025-03-03"),
            (4, "2025-04-04"),
        ),
        import_files=make_records(
            "file_id source_table received_date csv_text",
            (1, UPDATES.name, "2025-04-20", corrections),
        ),
    )
    summary = merges.incremental_progress_load(spark, data_dir, warehouse.root)
    assert_rows(
        summary.drop("completed_rows", "delayed_rows"),
        [
            (date(2025, 1, 1), 1, 0, 0),
            (date(2025, 3, 1), 2, 0, 1),
            (date(2025, 4, 1), 1, 0, 1),
            (None, 1, 1, 0),
        ],
    )
    version = warehouse.current(FACT_TASK_PROGRESS.name)
    rewritten = {
        partition: path.startswith(version.folder)
        for partition, path in version.parts.items()
    }
    assert rewritten == {"202501": False, "202503": True, "202504": False, "0": True}


def test_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    assert_rows(
        merges.refresh_risk_scores(spark, data_dir),
        expected_refresh(data_dir, tmp_path),
    )


def test_refresh_handles_update_reassigned_to_another_task_and_project(spark, tmp_path):
    correction = "update_id,task_id,project_id,update_date,status_flag\n2,20,2,2025-03-01,Completed"
    data_dir = write_folder(
        tmp_path / "data",
        projects=make_records("project_id", (1,), (2,), (3,)),
        tasks=make_records("task_id project_id", (10, 1), (20, 2), (30, 3), (40, 4)),
        task_progress_updates=make_records(
            "update_id task_id project_id update_date status_flag",
            (1, 10, 3, "2025-01-01", "Blocked"),
            (2, 10, 1, "2025-02-01", "Completed"),
            (3, 20, 2, "2025-01-01", "Blocked"),
            (4, 40, 4, "2025-01-01", "Blocked"),
        ),
        import_files=make_records(
            "file_id source_table received_date csv_text",
            (1, UPDATES.name, "2025-04-01", correction),
            (2, "projects", "2025-04-01", "project_id\n4"),
        ),
    )
    scores = merges.refresh_risk_scores(spark, data_dir).drop(
        "old_category", "risk_category"
    )
    assert_rows(scores, [(1, 7, 7), (2, 35.5, 7), (3, 7, 35.5), (4, None, 35.5)])


@pytest.mark.parametrize(
    "table, header, record",
    [
        (
            UPDATES.name,
            "update_id,task_id,project_id,status_flag",
            "{n},{p}0,{p},Blocked",
        ),
        ("tasks", "task_id,project_id", "{n},{p}"),
        ("issues_ncr_rfi", "issue_id,project_id,issue_status", "{n},{p},Open"),
        ("weather_log", "weather_id,project_id,work_stop_flag", "{n},{p},Y"),
    ],
)
def test_scores_exclude_superseded_delivery(
    spark, warehouse, tmp_path, table, header, record
):
    data_dir = write_folder(
        tmp_path / "data",
        projects=make_records("project_id", (2,), (3,)),
        tasks=make_records(
            "task_id project_id",
            *((task_id, task_id // 10) for task_id in range(20, 40)),
        ),
        task_progress_updates=make_records(
            "update_id task_id project_id status_flag", (1, 21, 2, "Blocked")
        ),
    )
    files, scores = [], []
    for project_id in (2, 3):
        lines = (
            record.format(n=record_id, p=project_id) for record_id in range(100, 200)
        )
        files.append((table, project_id, "\n".join([header, *lines])))
        write_deliveries(data_dir, *files)
        refreshed_df = merges.refresh_risk_scores(spark, data_dir, warehouse.root)
        assert_rows(refreshed_df, expected_refresh(data_dir, tmp_path))
        scores.append(refreshed_df.where("project_id = 2").first())
    assert scores[0].risk_score != scores[1].risk_score == scores[1].old_score


def test_rerun_parses_only_new_files_and_ignores_stale_records(
    spark, warehouse, tmp_path
):
    data_dir = write_folder(tmp_path / "data")
    header = "issue_id,issue_status\n"
    files = [
        (ISSUES.name, 9, f"{header}1,Closed"),
        (ISSUES.name, 2, f"{header}1,Open\n2,Open"),
    ]
    with mock.patch.object(
        deliveries, "read_records", wraps=deliveries.read_records
    ) as read_spy:
        for file_count in (1, 2, 2):
            write_deliveries(data_dir, *files[:file_count])
            merged_df = merges.merge_issue_deliveries(spark, data_dir, warehouse.root)
    assert read_spy.call_count == 2
    assert_rows(read_spy.call_args.args[0].select("file_id"), [(1,)])
    statuses_df = merged_df.select("issue_id", "issue_status", "file_id")
    assert_rows(statuses_df, [(1, "Closed", 0), (2, "Open", 1)])


def test_progress_load_in_batches_matches_single_load(
    spark, messy_dir, warehouse, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data", task_progress_updates=read_rows(messy_dir, UPDATES)
    )
    files = read_rows(messy_dir, DELIVERIES)
    for received_files in (files[1::2], files):
        write_table(data_dir, DELIVERIES, received_files)
        summary = merges.incremental_progress_load(spark, data_dir, warehouse.root)
    assert_rows(summary, merges.incremental_progress_load(spark, messy_dir).collect())


def test_refresh_applies_new_deliveries_without_recomputing_base_counts(
    spark, warehouse, tmp_path
):
    tables = generate_messy_tables(seed=2)
    data_dir = write_folder(tmp_path / "data", **tables)
    write_table(data_dir, DELIVERIES, tables["import_files"][:45])
    merges.refresh_risk_scores(spark, data_dir, warehouse.root)
    counts_version = warehouse.current("ExtractRiskCounts")

    write_table(data_dir, DELIVERIES, tables["import_files"])
    refreshed_df = merges.refresh_risk_scores(spark, data_dir, warehouse.root)
    assert_rows(refreshed_df, expected_refresh(data_dir, tmp_path))
    assert warehouse.current("ExtractRiskCounts") == counts_version


@pytest.mark.parametrize(
    "job, table",
    [
        (merges.merge_project_revisions, DIM_PROJECTS.name),
        (merges.merge_issue_deliveries, FACT_ISSUES.name),
        (merges.incremental_progress_load, FACT_TASK_PROGRESS.name),
        (merges.refresh_risk_scores, "RiskScores"),
    ],
)
def test_merge_is_atomic_and_idempotent(spark, messy_dir, warehouse, job, table):
    expected = job(spark, messy_dir).collect()
    with stopped_before_publishing(table, times_allowed=1):
        job(spark, messy_dir, warehouse.root)
    assert warehouse.current(table).folder == "v000001"

    assert_rows(job(spark, messy_dir, warehouse.root), expected)
    merged_rows = warehouse.read(table).collect()
    assert_rows(job(spark, messy_dir, warehouse.root), expected)
    assert_rows(warehouse.read(table), merged_rows)
