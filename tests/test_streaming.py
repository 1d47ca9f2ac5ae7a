"""Tests that streaming jobs produce the same table regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from slipgauge.schemas import ISSUES, PROJECTS, TASKS, UPDATES, WEATHER
from slipgauge.streaming import jobs
from tests.support import (
    arrow_table,
    assert_matches_sql_definition,
    assert_rows,
    read_rows,
    make_records,
    stopped_before_publishing,
    write_table,
)

OUTPUT_TABLES = {
    jobs.stream_progress_fact: "LiveTaskProgress",
    jobs.stream_critical_path_risk: "LiveCriticalPathRisk",
    jobs.stream_weekly_delay_reasons: "LiveWeeklyDelays",
    jobs.stream_risk_scores: "LiveRiskScores",
    jobs.stream_issue_blockages: "LiveIssueBlockages",
    jobs.stream_work_stop_spells: "LiveWorkStopSpells",
}


def append_log_file(data_dir: Path, table, rows) -> None:
    """Atomically add a Parquet file to a log directory so Spark never reads a partial file."""
    log_dir = data_dir / f"{table.name}.parquet"
    log_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(log_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(table, rows), log_dir / f"_{file_name}")
    (log_dir / f"_{file_name}").rename(log_dir / file_name)


def list_commit_files(warehouse, table_name: str) -> list[Path]:
    return sorted(Path(warehouse.path(table_name, "_stream/commits")).glob("[0-9]*"))


def simulate_crash_before_commit(warehouse, table_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    last_commit = list_commit_files(warehouse, table_name)[-1]
    for path in [last_commit, *last_commit.parent.glob(f".{last_commit.name}.*")]:
        path.unlink()


@pytest.mark.parametrize("job", OUTPUT_TABLES)
def test_handles_out_of_order_records_and_batch_replay(
    spark, messy_dir, warehouse, tmp_path, job
):
    for table in (PROJECTS, TASKS):
        write_table(tmp_path, table, read_rows(messy_dir, table))
    rows_by_table = {
        table: read_rows(messy_dir, table) for table in (UPDATES, ISSUES, WEATHER)
    }
    for table, rows in rows_by_table.items():
        Random(7).shuffle(rows)
        append_log_file(tmp_path, table, rows[0::3])
        append_log_file(tmp_path, table, rows[1::3])
    job(spark, str(tmp_path), warehouse.root)
    simulate_crash_before_commit(warehouse, OUTPUT_TABLES[job])

    for table, rows in rows_by_table.items():
        append_log_file(tmp_path, table, rows[2::3] + rows[:50])
    assert_matches_sql_definition(
        job(spark, str(tmp_path), warehouse.root), messy_dir, job.__name__
    )
    assert len(list_commit_files(warehouse, OUTPUT_TABLES[job])) == 3


@pytest.mark.parametrize("table", ["LiveRiskScores", "LiveRiskScoresBlockedTasks"])
def test_risk_scores_recover_from_mid_batch_failure(
    spark, messy_dir, warehouse, tmp_path, table
):
    for static_table in (PROJECTS, TASKS):
        write_table(tmp_path, static_table, read_rows(messy_dir, static_table))
    for log_table, offset in product((UPDATES, ISSUES, WEATHER), range(3)):
        append_log_file(tmp_path, log_table, read_rows(messy_dir, log_table)[offset::3])
    with stopped_before_publishing(table, times_allowed=2):
        jobs.stream_risk_scores(spark, str(tmp_path), warehouse.root)
    scores_df = jobs.stream_risk_scores(spark, str(tmp_path), warehouse.root)
    assert_matches_sql_definition(scores_df, messy_dir, "stream_risk_scores")
    assert len(list_commit_files(warehouse, "LiveRiskScores")) == 3


def test_late_reading_merges_adjacent_work_stop_intervals(spark, warehouse, tmp_path):
    def process_stop_days(*days):
        stops = ((day, 1, date(2022, 3, day), "Y") for day in days)
        readings = make_records(
            "weather_id project_id weather_date work_stop_flag", *stops
        )
        append_log_file(tmp_path, WEATHER, readings)
        intervals_df = jobs.stream_work_stop_spells(
            spark, str(tmp_path), warehouse.root
        )
        return intervals_df.selectExpr("day(first_date)", "day(last_date)", "stop_days")

    assert_rows(process_stop_days(1, 2, 4, 5, 6, 9), [(1, 2, 2), (4, 6, 3), (9, 9, 1)])
    assert_rows(process_stop_days(5, 3), [(1, 6, 6), (9, 9, 1)])


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_critical_path_risk,
        jobs.stream_risk_scores,
        jobs.stream_work_stop_spells,
    ],
)
def test_single_project_batch_rewrites_one_partition(spark, warehouse, tmp_path, job):
    def run_batch(project_ids, day):
        updates = (
            (1000 * day + n, n, n, date(2024, 1, day), "Blocked") for n in project_ids
        )
        stops = ((1000 * day + n, n, date(2024, 1, day), "Y") for n in project_ids)
        columns = "update_id task_id project_id update_date status_flag"
        append_log_file(tmp_path, UPDATES, make_records(columns, *updates))
        columns = "weather_id project_id weather_date work_stop_flag"
        append_log_file(tmp_path, WEATHER, make_records(columns, *stops))
        return set(job(spark, str(tmp_path), warehouse.root).inputFiles())

    tasks = ((n, n, "YN"[n % 2]) for n in range(200))
    write_table(
        tmp_path, PROJECTS, make_records("project_id", *((n,) for n in range(200)))
    )
    write_table(
        tmp_path, TASKS, make_records("task_id project_id critical_flag", *tasks)
    )
    write_table(tmp_path, ISSUES, [])
    files_before = run_batch(range(200), day=1)
    files_after = run_batch([8], day=2)
    assert len(files_before) > 25 and len(files_before - files_after) == 1
    if job is jobs.stream_critical_path_risk:
        state_df = spark.read.format("statestore").load(
            warehouse.path(OUTPUT_TABLES[job], "_stream")
        )
        assert state_df.count() == 100


def test_stream_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    def append_work_stop(day):
        columns = "weather_id project_id weather_date work_stop_flag"
        append_log_file(
            tmp_path, WEATHER, make_records(columns, (day, 1, date(2022, 3, day), "Y"))
        )

    def wait_for_commits(num_batches):
        deadline = time.monotonic() + 120
        while len(list_commit_files(warehouse, "LiveWorkStopSpells")) < num_batches:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    append_work_stop(1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_work_stop_spells, spark, tmp_path, warehouse.root, "1 second"
        )
        try:
            wait_for_commits(1)
            append_work_stop(2)
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result().select("stop_days"), [(2,)])


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    jobs.stream_progress_fact(spark, empty_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
