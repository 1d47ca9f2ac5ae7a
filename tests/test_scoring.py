"""Tests for risk scoring at band boundaries and against hand-calculated values."""

import json
from dataclasses import asdict
from decimal import Decimal

import pytest

from slipgauge import Portfolio
from slipgauge.errors import InputError
from slipgauge.operators import calibration, dashboard, facts, reports, scoring
from slipgauge.plans.reports import (
    contractor_performance,
    location_risk,
    top_risk_projects,
)
from slipgauge.risk_model import MODEL_V1, MODEL_V2, Bands, RiskModel
from tests.support import assert_rows, run_reference_query, make_records, write_folder

MEASURES_SCHEMA = (
    "project_id long, actual_delay_days int, blocked_tasks_count long, total_tasks long,"
    " work_stop_days long, open_issues long, risk_score decimal(10,2), risk_category string"
)


def create_measures_df(spark, *measures):
    rows = [(project_id, *row, None, None) for project_id, row in enumerate(measures)]
    return spark.createDataFrame(rows, MEASURES_SCHEMA)


@pytest.mark.parametrize(
    "model, metric, points_by_value",
    [
        (MODEL_V2, "actual_delay_days", {None: 10, 19: 10, 20: 25, 39: 25, 40: 50}),
        (MODEL_V2, "actual_delay_days", {65: 50, 66: 75, 95: 75, 96: 100}),
        (MODEL_V2, "blocked_pct", {None: 5, 8.99: 5, 9: 20, 11.79: 20, 11.8: 40}),
        (MODEL_V2, "blocked_pct", {12.59: 40, 12.6: 70, 14.39: 70, 14.4: 100}),
        (
            MODEL_V2,
            "work_stop_days",
            {53: 5, 54: 20, 61: 20, 62: 40, 74: 70, 79: 70, 80: 100},
        ),
        (
            MODEL_V2,
            "open_issues",
            {22: 5, 23: 20, 26: 20, 27: 40, 30: 70, 32: 70, 33: 100},
        ),
        (
            MODEL_V1,
            "actual_delay_days",
            {0: 0, 1: 10, 30: 10, 31: 15, 61: 20, 90: 20, 91: 25},
        ),
        (
            MODEL_V1,
            "blocked_pct",
            {None: 5, 10: 5, 10.1: 10, 20: 10, 20.1: 15, 30: 15, 30.1: 20},
        ),
        (MODEL_V1, "open_issues", {5: 5, 6: 10, 10: 10, 11: 15, 20: 15, 21: 20}),
        (MODEL_V1, "resource_delays", {50: 5, 51: 10, 100: 10, 101: 15}),
        (MODEL_V1, "work_stop_days", {20: 2, 21: 5, 50: 5, 51: 7, 100: 7, 101: 10}),
        (MODEL_V1, "velocity", {0.69: 10, 0.7: 7, 0.84: 7, 0.85: 5, 0.99: 5, 1: 2}),
    ],
)
def test_points_at_band_boundaries(spark, model, metric, points_by_value):
    component = model.components[model.metrics.index(metric)]
    literals = ", ".join(
        f"double({'NULL' if v is None else v})" for v in points_by_value
    )
    values_df = spark.sql(f"SELECT explode(array({literals})) AS {metric}")
    assert (
        dict(values_df.select(metric, component.points()).collect()) == points_by_value
    )


def test_scores_match_hand_calculated_values(spark):
    cases = {
        (None, 0, 0, 0, 0): (7, "Low Risk"),
        (12, 31, 216, 75, 29): (43, "Medium Risk"),
        (12, 18, 125, 75, 29): (52, "Medium Risk"),
        (25, 12, 203, 65, 27): (23.5, "Low Risk"),
        (100, 21, 178, 56, 31): (57, "Medium Risk"),
        (96, 59, 500, 54, 27): (60, "High Risk"),
        (20, 63, 500, 0, 30): (39, "Medium Risk"),
        (96, 1, 1, 80, 33): (100, "High Risk"),
    }
    rescored_df = scoring.rescore(create_measures_df(spark, *cases))
    scores_df = rescored_df.select("project_id", "risk_score", "risk_category")
    assert_rows(
        scores_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )
    assert_rows(scoring.rescore(rescored_df), rescored_df.collect())
    totals_df = (
        dashboard.risk_breakdown(rescored_df).groupBy("project_id").sum("contribution")
    )
    assert_rows(totals_df, scores_df.drop("risk_category").collect())


def test_risk_indicator_thresholds_differ_from_category_thresholds(spark):
    df = spark.sql("""SELECT 1 AS project_id, '' AS project_name, '' AS contractor_name,
            '' AS current_project_status, 0 AS actual_delay_days,
            explode(array(30, 34.5, 35, 60, 60.5)) AS risk_score""")
    df = df.withColumn("risk_category", MODEL_V2.categories.classify(df.risk_score))
    summary_rows = reports.project_risk_summary(df).collect()
    assert [(row.risk_category, row.risk_indicator) for row in summary_rows] == [
        ("High Risk", "🔴 HIGH RISK"),
        ("High Risk", "🟡 MEDIUM RISK"),
        ("Medium Risk", "🟡 MEDIUM RISK"),
        ("Low Risk", "🟡 MEDIUM RISK"),
        ("Low Risk", "🟢 LOW RISK"),
    ]


def test_velocity_is_exact_at_thresholds_and_scored_on_schedule_when_missing(
    spark, tmp_path
):
    progress = {
        1: [(70, 100)] * 3,
        2: [(10, 30), (10, 30), (70, 30)],
        3: [(50, 0)],
        4: [(99.96, 100)],
    }
    updates = [
        (project_id, *pair) for project_id, pairs in progress.items() for pair in pairs
    ]
    data_dir = write_folder(
        tmp_path,
        projects=[{"project_id": project_id} for project_id in progress],
        task_progress_updates=make_records(
            "update_id task_id project_id actual_pct_complete planned_pct_complete",
            *((i, i, *update) for i, update in enumerate(updates)),
        ),
    )
    fact_df = facts.fact_project_metrics(
        Portfolio.from_parquet(spark, data_dir), MODEL_V1
    )
    expected = [
        (1, "0.7", "3.65"),
        (2, "1", "3.15"),
        (3, "0", "3.15"),
        (4, "1", "3.45"),
    ]
    assert_rows(
        fact_df.select("project_id", "avg_progress_velocity", "risk_score"),
        [
            (project, Decimal(velocity), Decimal(score))
            for project, velocity, score in expected
        ],
    )


def test_rescore_with_v1_model_raises_on_missing_metrics(spark):
    with pytest.raises(InputError, match="v1 needs the metric.* velocity"):
        scoring.rescore(create_measures_df(spark, (0, 0, 0, 0, 0)), MODEL_V1)


def test_risk_model_json_round_trip():
    assert RiskModel.from_json(json.dumps(asdict(MODEL_V2), default=str)) == MODEL_V2


@pytest.mark.parametrize("comparison, cuts", [("=>", (1,)), (">", (1, 2))])
def test_invalid_bands_raise_value_error(comparison, cuts):
    with pytest.raises(ValueError):
        Bands(comparison, cuts, (10,), 0)


def test_calibrated_scores_are_invariant_to_constant_delay_offset(spark, sample_dir):
    metrics_df = scoring.risk_metrics(Portfolio.from_parquet(spark, sample_dir))
    shifted_df = metrics_df.withColumn(
        "actual_delay_days", metrics_df.actual_delay_days + 500
    )
    before_df, after_df = (
        calibration.calibrated_risk_score(df).select("project_id", "calibrated_score")
        for df in (metrics_df, shifted_df)
    )
    assert_rows(after_df, before_df.collect())


def test_constant_metrics_have_zero_variance_across_partitions(spark):
    metrics_df = spark.range(0, 175, numPartitions=7).selectExpr(
        "id AS project_id",
        "7 AS actual_delay_days",
        "100 / 7 AS blocked_pct",
        "57 AS work_stop_days",
        "29 AS open_issues",
    )
    assert set(calibration.variance_weights(metrics_df, MODEL_V2.metrics).values()) == {
        0.25
    }
    scored_df = metrics_df.withColumn("risk_score", metrics_df.project_id)
    assert_rows(dashboard.risk_delay_correlation(scored_df), [(175, None)])


def test_reports_are_sorted_by_risk_score_descending(spark, sample_dir):
    expected = run_reference_query(sample_dir, "risk_score_v2")
    expected.sort(key=lambda row: (-row["risk_score"], row["project_id"]))
    top_rows = top_risk_projects(spark, sample_dir, k=30).collect()
    assert [row.project_id for row in top_rows] == [
        row["project_id"] for row in expected[:30]
    ]
    for report in (contractor_performance, location_risk):
        avg_scores = [row.avg_risk_score for row in report(spark, sample_dir).collect()]
        assert avg_scores == sorted(avg_scores, reverse=True)
