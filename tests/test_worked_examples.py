"""Small test cases with expected results calculated by hand from each job's requirements."""

from datetime import date

import pytest

from slipgauge.errors import AuditError
from slipgauge.jobs import JOBS
from slipgauge.operators import dimensions, facts
from slipgauge.operators.calendar import daily_activity
from slipgauge.schemas import ISSUES, UPDATES, WEATHER
from tests.support import assert_rows, make_dataframe, make_records, write_folder

WEATHER_COLUMNS = "weather_id project_id weather_date work_stop_flag"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, tables, **options):
        return JOBS[job_name](spark, write_folder(tmp_path, **tables), **options)

    return run_job


def january(day: int) -> date:
    return date(2025, 1, day)


# With no other risk factors, delays of 0, 40 and 100 days score 7, 23 and 43.
DELAYED_PROJECT_INPUTS = {
    "projects": make_records("project_id start_date", (1, "2024-12-05")),
    "project_revisions": make_records(
        "revision_id revision_date project_id planned_end_date revised_end_date",
        (1, "2024-12-05", 1, "2026-01-01", "2026-01-01"),
        (2, "2025-02-28", 1, "2026-01-01", "2026-04-11"),
        (3, "2025-03-20", 1, "2026-01-01", "2026-02-10"),
    ),
}


@pytest.mark.parametrize(
    "as_of, scores",
    [("2025-03-31", [7, 7, 43, 23]), ("2025-03-30", [7, 7, 43]), ("2024-12-30", [])],
)
def test_risk_history_excludes_data_after_as_of_date(run, as_of, scores):
    period = {"since": date(2024, 12, 1), "as_of": date.fromisoformat(as_of)}
    history_df = run("monthly_risk_history", DELAYED_PROJECT_INPUTS, **period).orderBy(
        "month_end"
    )
    assert [row.risk_score for row in history_df.collect()] == scores


def test_emits_alert_for_each_threshold_crossing(run):
    assert_rows(
        run("risk_threshold_alerts", DELAYED_PROJECT_INPUTS),
        [
            (1, date(2025, 2, 28), 7, 43, "Low Risk", "Medium Risk", "up", 2),
            (1, date(2025, 3, 31), 43, 23, "Medium Risk", "Low Risk", "down", 1),
        ],
    )


def test_forecast_extrapolates_trend_and_caps_at_max_score(run):
    """The expected slope is the score increase from January to February: 36 points in 28 days."""
    df = run(
        "risk_score_forecast", DELAYED_PROJECT_INPUTS, as_of=date(2025, 3, 10), months=2
    )
    assert_rows(
        df, [(1, 30, 43, 43 + 30 * 36 / 28), (1, 60, 43, 100.0), (1, 90, 43, 100.0)]
    )


def test_backtest_compares_december_score_with_march_outcome(run):
    assert_rows(
        run("risk_score_backtest", DELAYED_PROJECT_INPUTS),
        [("Low Risk", 1, 40.0, 100.0)],
    )


def test_candidate_model_uses_first_matching_band(run):
    tables = {
        "projects": make_records(
            "project_id planned_end_date revised_end_date",
            (1, january(1), january(31)),
            (2, None, None),
        ),
        "scoring_bands": make_records(
            "band_id model_name metric weight at_least points",
            (1, "a", "actual_delay_days", 0.5, 10, 80),
            (2, "a", "actual_delay_days", 0.5, 30, 200),
            (3, "a", "actual_delay_days", 0.5, None, 2),
            (4, "a", "open_issues", 2, 0, 10),
            (5, "b", "blocked_pct", 1, 0, 99),
            (6, "b", "rainfall", 1, None, 99),
        ),
    }
    assert_rows(
        run("candidate_model_scores", tables),
        [("a", 1, 60, "High Risk", True), ("a", 2, 21, "Low Risk", False)]
        + [("b", project_id, 0, "Low Risk", False) for project_id in (1, 2)],
    )


def test_progress_curve_weights_tasks_and_forward_fills_updates(run):
    tables = {
        "tasks": make_records(
            "task_id project_id task_weight_pct", (1, 1, 30), (2, 1, 10), (3, 1, 0)
        ),
        "task_progress_updates": make_records(
            "update_id task_id update_date planned_pct_complete actual_pct_complete",
            (1, 1, "2025-02-01", 90, 90),
            (2, 1, "2025-02-01", 40, 20),
            (3, 2, "2025-03-31", 80, None),
            (4, 3, "2025-02-01", 99, 99),
        ),
    }
    curve_df = run("project_progress_curve", tables, since=january(1)).drop(
        "project_id"
    )
    month_ends = january(31), date(2025, 2, 28), date(2025, 3, 31)
    assert_rows(
        curve_df,
        zip(month_ends, [0.0, 30.0, 50.0], [0.0, 15.0, 15.0], [None, 0.5, 0.3]),
    )


def test_schedule_history_creates_version_only_when_attributes_change(run):
    changes = [(1, 1, "A"), (2, 5, "B"), (3, 5, "A"), (4, 20, "A"), (5, 9, None)]
    revisions = make_records(
        "revision_id revision_date project_id contractor_name",
        *(
            (revision_id, january(day), 1, contractor)
            for revision_id, day, contractor in changes
        ),
    )
    history_df = run("project_schedule_history", {"project_revisions": revisions})
    assert_rows(
        history_df.selectExpr(
            "version_no", "day(valid_from)", "day(valid_to)", "contractor_name"
        ),
        [(1, 1, 9, "A"), (2, 9, 20, None), (3, 20, None, "A")],
    )


def test_weather_claim_requires_work_stop_within_past_week(run):
    claims = ((day, 1, january(day), "Weather Impact") for day in (7, 7, 8, 20, 30))
    tables = {
        "task_progress_updates": make_records(
            "update_id project_id update_date delay_reason_code", *claims
        ),
        "weather_log": make_records(
            WEATHER_COLUMNS,
            (1, 1, january(1), "Y"),
            (2, 1, january(8), "N"),
            (3, 2, january(20), "Y"),
        ),
    }
    assert_rows(run("weather_claim_check", tables), [(1, 4, 1, 1, 2, 25.0)])


def test_broken_references_distinguishes_null_orphaned_and_mismatched_keys(run):
    foreign_keys = [(1, 10), (2, 10), (2, 10), (9, 99), (None, 10), (1, None)]
    tables = {
        "projects": make_records("project_id", (1,), (2,)),
        "tasks": make_records("task_id project_id", (10, 1)),
        "issues_ncr_rfi": make_records("project_id task_id", *foreign_keys),
    }
    audit_df = run("broken_references", tables).where("table_name = 'issues_ncr_rfi'")
    assert_rows(
        audit_df.drop("table_name"),
        [("project_id", 6, 1, 1, 0), ("task_id", 6, 1, 1, 2)],
    )


def test_out_of_sequence_starts_include_unfinished_predecessors(run):
    tables = {
        "tasks": make_records(
            "task_id project_id", *((task_id, 1) for task_id in range(1, 7))
        ),
        "task_dependencies": make_records(
            "predecessor_task_id successor_task_id lag_days",
            *((n, 6, 2) for n in range(1, 6)),
        ),
        "task_progress_updates": make_records(
            "update_id task_id update_date status_flag actual_start_date actual_finish_date",
            (1, 1, january(20), "Completed", None, "2025-01-09"),
            (2, 2, january(20), "Completed", None, "2025-01-08"),
            (3, 3, january(20), "Blocked", None, ""),
            (4, 4, january(3), "In Progress", None, ""),
            (5, 5, january(20), "Completed", None, "TBC"),
            (6, 6, january(20), "In Progress", january(10), ""),
        ),
    }
    violations_df = run("out_of_sequence_starts", tables)
    actual_df = violations_df.select(
        "predecessor_task_id", "days_early", "predecessor_unfinished"
    )
    assert_rows(actual_df, [(1, 1, False), (3, 12, True)])


def test_finish_date_audit_traces_invalid_dates_to_source_updates(run):
    raw_dates = [
        (1, "TBC"),
        (1, "TBC"),
        (2, "2025-02-30"),
        (3, "2025-02-28"),
        (4, ""),
        (5, None),
    ]
    updates = make_records(
        "update_id task_id project_id actual_finish_date",
        *((n, 10 * n, 7, raw_date) for n, raw_date in raw_dates),
    )
    audit_df = run("finish_date_audit", {"task_progress_updates": updates})
    assert_rows(audit_df, [(1, 10, 7, None, "TBC"), (2, 20, 7, None, "2025-02-30")])


def test_weather_gaps_include_leading_gaps_trailing_gaps_and_missing_logs(run):
    readings = [(1, 5), (1, 6), (1, 9), (1, 15), (3, 4), (3, 25), (9, 1), (9, 5)]
    tables = {
        "projects": make_records(
            "project_id start_date planned_end_date revised_end_date",
            (1, january(3), january(8), january(12)),
            (2, january(10), january(28), None),
            (3, None, None, None),
            (4, january(21), None, None),
        ),
        "weather_log": make_records(
            WEATHER_COLUMNS,
            *(
                (n, project, january(day), "N")
                for n, (project, day) in enumerate(readings)
            ),
        ),
    }
    gaps_df = run("weather_log_gaps", tables, as_of=january(20))
    assert_rows(
        gaps_df.selectExpr(
            "project_id", "day(first_missing)", "day(last_missing)", "missing_days"
        ),
        [(1, 3, 4, 2), (1, 7, 8, 2), (1, 10, 12, 3), (2, 10, 20, 11), (3, 5, 20, 16)],
    )


def test_year_to_date_totals_reset_in_january(run):
    days = ["2024-12-30", "2024-12-31", "2025-01-02", None]
    readings = make_records(
        WEATHER_COLUMNS, *((n, None, day, "Y") for n, day in enumerate(days))
    )
    calendar_df = run("publish_calendar_model", {"weather_log": readings * 2})
    totals_df = calendar_df.select("day", "work_stops", "ytd_work_stops")
    assert_rows(totals_df, [(30, 1, 1), (31, 1, 2), (1, 0, 0), (2, 1, 1)])


def test_daily_activity_raises_when_fact_date_is_missing_from_calendar(spark):
    weather_df = make_dataframe(
        spark,
        WEATHER,
        WEATHER_COLUMNS,
        (1, 1, january(1), "Y"),
        (2, 1, january(2), "Y"),
    )
    calendar_df = dimensions.dim_date(
        [weather_df.where("weather_id = 1").select("weather_date")]
    )
    progress_df = facts.describe_progress(make_dataframe(spark, UPDATES, "update_id"))
    issues_df = facts.describe_issues(make_dataframe(spark, ISSUES, "issue_id"))
    with pytest.raises(AuditError, match="lacks 2025-01-02"):
        daily_activity(
            calendar_df, progress_df, issues_df, facts.describe_weather(weather_df)
        )
