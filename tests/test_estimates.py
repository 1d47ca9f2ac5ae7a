"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from slipgauge.operators import progress
from slipgauge.plans import calibration, sites
from slipgauge.risk_model import MODEL_V2
from slipgauge.schemas import UPDATES
from tests.support import assert_rows, run_reference_query, read_rows


def assert_quantiles_within_rank_tolerance(row, values):
    values, estimates = sorted(values), []
    assert row.value_count == len(values)
    for name, estimate in row.asDict().items():
        if name[1:].isdigit():
            estimates.append(estimate)
            if values:
                quantile, n = int(name[1:]) / 100, len(values)
                min_rank = math.floor((quantile - 0.01) * n)
                max_rank = math.ceil((quantile + 0.01) * n) + 1
                assert (
                    values[max(min_rank, 1) - 1]
                    <= estimate
                    <= values[min(max_rank, n) - 1]
                )
    assert estimates == (sorted(estimates) if values else [None] * len(estimates))


def test_approx_percentile_thresholds_are_within_tolerance(spark, data_dir):
    groups = {("all", None, metric): [] for metric in MODEL_V2.metrics}
    for project in run_reference_query(data_dir, "scored_projects"):
        for metric in MODEL_V2.metrics:
            for scope in (("all", None), ("type", project["project_type"])):
                values = groups.setdefault((*scope, metric), [])
                values += [] if project[metric] is None else [project[metric]]
    estimates = calibration.approx_percentile_thresholds(spark, data_dir).collect()
    assert_rows([row[:3] for row in estimates], groups)
    for row in estimates:
        assert_quantiles_within_rank_tolerance(row, groups[row[:3]])


def test_approx_variance_quantiles_are_within_tolerance(spark, data_dir):
    variances = defaultdict(dict)
    for row in read_rows(data_dir, UPDATES):
        actual = row["actual_pct_complete"]
        planned = row["planned_pct_complete"]
        if None not in (actual, planned):
            variances[row["project_id"]][row["update_id"]] = float(actual - planned)
    estimates = sites.approx_variance_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(variances)
    for row in estimates:
        assert_quantiles_within_rank_tolerance(row, variances[row.project_id].values())


def test_approx_active_tasks_is_exact_at_low_cardinality(spark, data_dir):
    tasks_by_period = {("all", None): (set(), set())}
    for row in read_rows(data_dir, UPDATES):
        if (day := row["update_date"]) and row["task_id"] is not None:
            period_starts = {
                "month": day.replace(day=1),
                "year": day.replace(month=1, day=1),
                "all": None,
            }
            for period in period_starts.items():
                reporting_ids, blocked_ids = tasks_by_period.setdefault(
                    period, (set(), set())
                )
                reporting_ids.add(row["task_id"])
                if row["status_flag"] == "Blocked":
                    blocked_ids.add(row["task_id"])
    # Counts are exact while the cardinality is below the sketch's capacity.
    expected = [
        (*period, *map(len, tasks)) for period, tasks in tasks_by_period.items()
    ]
    assert_rows(sites.approx_active_tasks(spark, data_dir), expected)


def test_large_task_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    updates_df = spark.range(900_000).selectExpr(
        "id div 3 AS task_id",
        "add_months(DATE '2024-11-15', int(id % 3)) AS update_date",
        "if(id % 30 = 0, 'Blocked', 'In Progress') AS status_flag",
    )
    estimates = progress.approx_active_tasks(updates_df).collect()
    assert all(abs(row.reporting_tasks - 300_000) < 15_000 for row in estimates)
    assert sorted(round(row.blocked_tasks / 30_000, 1) for row in estimates) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    shuffled_df = updates_df.union(updates_df.where("task_id % 4 = 0")).repartition(
        3, F.hash("task_id")
    )
    assert_rows(progress.approx_active_tasks(shuffled_df), estimates)
