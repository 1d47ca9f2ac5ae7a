"""Test that every job with a SQL definition matches its column names, types and rows."""

import pytest

from slipgauge.definitions import has_definition
from slipgauge.jobs import JOBS
from tests.support import assert_matches_sql_definition

# Jobs that use a different code path for skewed keys or graphs that span multiple blocks.
SIZE_DEPENDENT_OUTPUTS = [
    "fact_task_progress",
    "fact_issues",
    "progress_log_anomalies",
    "blocked_spells",
    "overdue_tasks",
    "task_weather_exposure",
    "issue_progress_impact",
    "blocked_downstream_tasks",
    "blocker_impact",
    "dependency_cycles",
    "dependency_networks",
    "out_of_sequence_starts",
    "stream_progress_fact",
    "stream_issue_blockages",
]


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql_definition(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_OUTPUTS)
def test_job_matches_sql_definition_with_forced_splitting(spark, messy_dir, name):
    assert_matches_sql_definition(JOBS[name](spark, messy_dir), messy_dir, name)
