"""Tests for model holdout quality, data leakage and behaviour on degenerate data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, date_add, when

from slipgauge import Portfolio
from slipgauge.learning import examples, regressions, segments
from slipgauge.learning.predictor import Predictor
from slipgauge.learning.stored import predict_with_stored_model, train_and_publish
from slipgauge.plans import models
from slipgauge.schemas import INPUTS, WEATHER
from tests.brute_force import points_and_delays
from tests.support import assert_rows, run_reference_query, make_dataframe, query_duckdb

LABEL_QUERIES = {
    models.project_delay_model: """
        SELECT project_id, ifnull(start_date >= '2023-10-01', false),
            (revised_end_date - planned_end_date >= 66)::INT
        FROM projects""",
    models.task_overrun_model: r"""
        SELECT task_id, ifnull(planned_start_date >= '2024-04-01', false),
            if(regexp_full_match(actual_finish_date, '\d{4}-\d\d-\d\d'),
                TRY_CAST(actual_finish_date AS DATE) - planned_end_date, NULL)
        FROM tasks LEFT JOIN task_progress_updates USING (task_id)
        QUALIFY row_number() OVER (
            PARTITION BY task_id ORDER BY update_date DESC NULLS LAST, update_id DESC) = 1""",
    models.next_report_block_model: """
        SELECT update_id, task_id, update_date >= '2024-07-01',
            lead((status_flag IS NOT DISTINCT FROM 'Blocked')::INT)
                OVER (PARTITION BY task_id ORDER BY update_date, update_id)
        FROM (SELECT DISTINCT * FROM task_progress_updates)
        WHERE task_id IS NOT NULL AND update_date IS NOT NULL""",
}


def get_labels_and_predictions(predictions, held_out):
    """Return the labels and predictions (the last two columns) for the given split."""
    split_pdf = (
        predictions.where(col("held_out") == held_out).dropna().toArrow().to_pandas()
    )
    return split_pdf.iloc[:, -2].astype(float), split_pdf.iloc[:, -1]


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def read_holdout_metrics(warehouse, predictor):
    return warehouse.read(f"{predictor.name}Quality").where("held_out").first()


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_labels_match_reference_and_predictions_are_finite(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    rows = job(spark, data_dir).collect()
    assert_rows(
        [row[:-1] for row in rows],
        query_duckdb(data_dir, LABEL_QUERIES[job]).to_pylist(),
    )
    assert np.isfinite([row[-1] for row in rows]).all()


def test_empty_training_set_gives_probabilities_near_half(spark, messy_dir):
    predictions = models.project_delay_model(
        spark, messy_dir, held_out_from=date(1990, 1, 1)
    )
    assert all(0.2 < row.probability < 0.8 for row in predictions.collect())


def fit_and_predict(df, ridge):
    predictor = Predictor(
        "Days", ("firm", "size"), "days", "estimate", binary=False, ridge=ridge
    )
    return predictor.predict(predictor.fit(predictor.pool(df)), df).toPandas()


@pytest.mark.parametrize("days", ["100", "99 + 2 * id"])
def test_fit_depends_only_on_training_examples(spark, days):
    df = spark.range(2).selectExpr(
        "false held_out", "'a' firm", "0D size", f"{days} days"
    )
    assert list(fit_and_predict(df, ridge=10).estimate) == pytest.approx([100, 100])


def test_fit_distinguishes_high_cardinality_categories(spark):
    df = spark.range(10_000).selectExpr(
        "false AS held_out",
        "string(id div 2) AS firm",
        "double(id % 2) AS size",
        "pmod(hash(id div 2), 100) + 7 * (id % 2) AS days",
    )
    predictions = fit_and_predict(df, ridge=1e-3)
    assert ((predictions.estimate - predictions.days).abs() < 1).mean() > 0.97


def test_clustering_raises_on_non_convergence(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        models.project_risk_segments(spark, messy_dir)


def test_project_delay_quality(spark, large_dir, warehouse):
    labels, scores = get_labels_and_predictions(
        models.project_delay_model(spark, large_dir, warehouse.root), True
    )
    auc = area_under_roc(labels, scores)
    assert len(labels) >= 200 and auc >= 0.62
    assert read_holdout_metrics(
        warehouse, examples.PROJECT_DELAY
    ).area_under_roc == pytest.approx(auc, 1e-3)


def test_task_overrun_quality(spark, large_dir, warehouse):
    predictions = models.task_overrun_model(spark, large_dir, warehouse.root)
    labels, predicted_days = get_labels_and_predictions(predictions, True)
    rmse = np.sqrt(((labels - predicted_days) ** 2).mean())
    baseline_rmse = np.sqrt(
        (
            (labels - get_labels_and_predictions(predictions, False)[0].mean()) ** 2
        ).mean()
    )
    assert len(labels) >= 1000 and rmse <= 0.98 * baseline_rmse
    metrics = read_holdout_metrics(warehouse, examples.TASK_OVERRUN)
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx((rmse, baseline_rmse))


def test_next_report_quality(spark, large_dir, warehouse):
    predictions = models.next_report_block_model(spark, large_dir, warehouse.root)
    labels, scores = get_labels_and_predictions(predictions, True)
    auc = area_under_roc(labels, scores)
    assert auc >= 0.78 and abs(labels.mean() - scores.mean()) <= 0.05
    metrics = read_holdout_metrics(warehouse, examples.NEXT_REPORT_BLOCK)
    assert metrics.area_under_roc == pytest.approx(auc, 1e-3)


def replace_table(portfolio, name, df):
    return Portfolio.from_frames(
        {table.name: portfolio[table] for table in INPUTS} | {name: df}
    )


def test_holdout_labels_do_not_leak_and_stored_model_matches(
    spark, sample_dir, warehouse
):
    holdout_start = date(2023, 10, 1)
    portfolio = Portfolio.from_parquet(spark, sample_dir)
    delayed_end = when(
        col("start_date") >= holdout_start, date_add("planned_end_date", 999)
    )
    delayed_df = portfolio.projects.withColumn(
        "revised_end_date", coalesce(delayed_end, "revised_end_date")
    )
    examples_df = examples.build_project_delay_examples(portfolio, holdout_start)
    relabelled_df = examples.build_project_delay_examples(
        replace_table(portfolio, "projects", delayed_df), holdout_start
    )

    def collect_probabilities(predictions):
        return dict(predictions.select("project_id", "probability").collect())

    expected = collect_probabilities(
        train_and_publish(examples.PROJECT_DELAY, examples_df, warehouse)
    )
    refitted = train_and_publish(examples.PROJECT_DELAY, relabelled_df, warehouse)
    reloaded = predict_with_stored_model(
        examples.PROJECT_DELAY, examples_df.drop("is_late"), warehouse
    )
    assert collect_probabilities(refitted) == pytest.approx(expected)
    assert collect_probabilities(reloaded) == pytest.approx(expected)


@pytest.mark.parametrize(
    "build", [examples.task_overrun_examples, examples.next_report_examples]
)
def test_splitting_skewed_keys_preserves_examples(spark, messy_dir, request, build):
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    holdout_start = date(2024, 11, 30)
    unsplit_rows = build(portfolio, holdout_start).collect()
    request.getfixturevalue("split_everything")
    assert_rows(build(portfolio, holdout_start), unsplit_rows)


def test_future_reports_do_not_leak_into_features(spark, messy_dir):
    portfolio = Portfolio.from_parquet(spark, messy_dir)
    holdout_start = date(2024, 11, 30)
    earlier_updates = portfolio.updates.where(col("update_date") < holdout_start)
    full_df, truncated_df = (
        examples.next_report_examples(inputs, holdout_start).drop("next_blocked")
        for inputs in (
            portfolio,
            replace_table(portfolio, "task_progress_updates", earlier_updates),
        )
    )
    assert_rows(full_df.where("NOT held_out"), truncated_df.collect())


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_work_stop_coefficients_maximise_the_likelihood(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = [
        (1, float(row["rainfall_mm"]), row["extreme_temp_flag"], row["work_stopped"])
        for row in run_reference_query(data_dir, "fact_weather_impact")
        if row["work_stop_flag"] in ("Y", "N")
        and None not in (row["rainfall_mm"], row["temperature_c"])
    ]
    x = np.array(readings)[:, :3]
    y = np.array(readings)[:, 3]
    coefficients = np.zeros(3)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs)
        )
    expected = zip(
        ["intercept", "rainfall_mm", "extreme_temp"], coefficients, [len(y)] * 3
    )
    assert_rows(models.work_stop_model(spark, data_dir), expected)


def test_work_stop_with_outlier_rainfall_does_not_change_coefficients(
    spark, sample_dir
):
    weather = Portfolio.from_parquet(spark, sample_dir).weather
    # Synthetic outlier that simulates a faulty rain gauge.
    columns = "weather_id rainfall_mm temperature_c work_stop_flag"
    outlier_df = make_dataframe(spark, WEATHER, columns, (-1, 99_999_999.99, 20, "Y"))
    baseline_fit = regressions.fit_work_stop_model(weather).collect()
    expected = [
        (term, coefficient, row_count + 1)
        for term, coefficient, row_count in baseline_fit
    ]
    assert_rows(regressions.fit_work_stop_model(weather.union(outlier_df)), expected)


@pytest.mark.parametrize(
    "mild, extreme, has_fit",
    [
        ("", "", False),
        ("NYN", "", False),
        ("NYN", "YYY", False),
        ("NNY", "NYY", False),
        ("YNN", "YYN", False),
        ("NNY", "YNN", True),
        ("NYN", "NNY", True),
    ],
)
def test_separable_outcomes_have_no_coefficients(spark, mild, extreme, has_fit):
    """`mild` and `extreme` list work stop flags in order of increasing rainfall."""
    readings = [(rainfall, 20, stop_flag) for rainfall, stop_flag in enumerate(mild)]
    readings += [
        (rainfall, 45, stop_flag) for rainfall, stop_flag in enumerate(extreme)
    ]
    columns = "weather_id rainfall_mm temperature_c work_stop_flag"
    weather = make_dataframe(
        spark, WEATHER, columns, *((i, *row) for i, row in enumerate(readings))
    )
    fit = regressions.fit_work_stop_model(weather).collect()
    assert [(row.coefficient is not None, row.training_rows) for row in fit] == [
        (has_fit, len(readings))
    ] * 3


def test_delay_weights_equal_least_squares(spark, data_dir):
    terms = ["blocked_pct", "work_stop_days", "open_issues"]
    projects = [
        p for p in points_and_delays(data_dir).values() if p["days"] is not None
    ]
    x = np.array([[1, *(project[term] for term in terms)] for project in projects])
    y = np.array([project["days"] for project in projects])
    coefficients, r_squared = [None] * 4, None
    if projects and np.linalg.matrix_rank(x) == 4:
        coefficients = np.linalg.lstsq(x, y)[0]
        r_squared = 1 - np.var(y - x @ coefficients) / np.var(y)
    expected = [
        (t, c, r_squared, len(y)) for t, c in zip(["intercept", *terms], coefficients)
    ]
    assert_rows(models.delay_driver_weights(spark, data_dir), expected)


def test_delay_weights_with_constant_target_or_collinear_features(spark):
    metrics = spark.range(8).selectExpr(
        "12 AS actual_delay_days",
        "99 * (id & 1) AS blocked_pct",
        "99 * (id & 2) AS work_stop_days",
        "99 * (id & 4) AS open_issues",
    )
    constant_fit = regressions.fit_delay_weights(metrics).collect()
    assert [(row.coefficient, row.r_squared) for row in constant_fit] == [
        (12, None)
    ] + [(0, None)] * 3
    collinear_fit = regressions.fit_delay_weights(
        metrics.withColumn("open_issues", metrics.blocked_pct)
    )
    assert {
        (row.coefficient, row.training_rows) for row in collinear_fit.collect()
    } == {(None, 8)}


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "messy_dir"])
def test_segments_are_compact_and_numbered_by_min_project_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = models.project_risk_segments(spark, data_dir).orderBy("project_id").collect()
    metrics = ["actual_delay_days", "blocked_pct", "work_stop_days", "open_issues"]
    expected = [
        (key, *map(p.get, metrics)) for key, p in points_and_delays(data_dir).items()
    ]
    assert_rows([row[:5] for row in rows], expected)

    features = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("projects", [0, 1, 6])
def test_fewer_distinct_feature_vectors_than_segments(spark, projects):
    metrics = spark.range(projects).selectExpr(
        "id AS project_id",
        "99 * (id % 2) AS actual_delay_days",
        "0 AS blocked_pct",
        "0 AS work_stop_days",
        "0 AS open_issues",
    )
    actual = segments.project_risk_segments(metrics).select(
        "project_id", "segment", "distance"
    )
    assert_rows(
        actual,
        [(project_id, 1 + project_id % 2, 0.0) for project_id in range(projects)],
    )
