"""Risk model calibration from portfolio data: metric selection, thresholds and weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from slipgauge.functions.conditions import flag
from slipgauge.functions.numbers import percent, round_to_decimal, has_variation
from slipgauge.operators.quantiles import (
    estimated_quantiles,
    exact_quantiles,
    quantile_name,
)
from slipgauge.operators.scoring import score
from slipgauge.operators.skew import uniform_salted_join
from slipgauge.operators.tables import union_by_name
from slipgauge.risk_model import MODEL_V2, RiskModel
from slipgauge.session import checkpoint

# Percentiles used as a metric's four thresholds, in ascending order.
THRESHOLD_PERCENTILES = (10, 25, 50, 75)

# Metrics and derived thresholds are rounded to this scale so that equal ratios compare as equal.
_COMPARISON_DECIMAL_PLACES = 6

_WEIGHT_COLUMNS = {
    "actual_delay_days": "delay_weight",
    "blocked_pct": "blocked_weight",
    "work_stop_days": "stop_weight",
    "open_issues": "issue_weight",
}


def _unpivot_metrics(columns: Mapping[str, Sequence[Column]]) -> Column:
    """Build a generator expression that emits one row per metric, with its name and columns."""
    structs = (
        struct(lit(name).alias("metric"), *fields) for name, fields in columns.items()
    )
    return inline(array(*structs))


def _unpivot_metric_values(names: Sequence[str]) -> Column:
    return _unpivot_metrics(
        {name: [col(name).cast("double").alias("value")] for name in names}
    )


def metric_variability(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's range, mean, sample standard deviation and coefficient of variation."""

    def build_stats(values: Column) -> list[Column]:
        aggregations = {
            "min_value": F.min(values),
            "max_value": F.max(values),
            "mean_value": try_divide(F.sum(values).cast("double"), count(values)),
            "stddev_value": stddev_samp(values) * flag(has_variation(values)),
        }
        double_cols = (
            expr.cast("double").alias(name) for name, expr in aggregations.items()
        )
        return [count(values).alias("value_count"), *double_cols]

    stats = {name: build_stats(col(name)) for name in columns}
    return metrics.select(_unpivot_metrics(stats)).withColumn(
        "cv_pct", percent(col("stddev_value"), col("mean_value"))
    )


def candidate_variability(candidates: DataFrame) -> DataFrame:
    """Compute variability for the four scored metrics and the three the final model omits."""
    rounded_metrics = {
        "avg_progress_velocity": round_to_decimal(coalesce("avg_velocity", lit(0)), 3),
        "avg_completion_pct": round_to_decimal(coalesce("avg_completion", lit(0)), 2),
    }
    columns = [*MODEL_V2.metrics, *rounded_metrics, "resource_delays"]
    return metric_variability(candidates.withColumns(rounded_metrics), columns)


def percentile_thresholds(
    metrics: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = THRESHOLD_PERCENTILES,
) -> DataFrame:
    """Return one row of exact quantiles per column. Quantiles are null if it has no values."""
    values = metrics.select(_unpivot_metric_values(columns))
    metric_names = metrics.sparkSession.tvf.explode(lit(list(columns))).toDF("metric")
    quantiles = exact_quantiles(values, "metric", "value", percentiles)
    return metric_names.join(quantiles, "metric", "left").fillna(0, "value_count")


def approx_percentile_thresholds(
    metrics: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = THRESHOLD_PERCENTILES,
) -> DataFrame:
    """Compute approximate quantiles of each column, portfolio-wide and per project type."""
    metrics = checkpoint(metrics.select("project_type", *columns))
    estimates = _unpivot_metrics(
        {name: estimated_quantiles(name, percentiles) for name in columns}
    )
    per_type = metrics.groupBy(lit("type").alias("scope"), "project_type").agg(
        estimates
    )
    return union_by_name(
        [per_type, metrics.select(lit("all").alias("scope"), estimates)]
    )


def calibrate(metrics: DataFrame, model: RiskModel = MODEL_V2) -> RiskModel:
    """Return a copy of the model with each component's thresholds set to portfolio percentiles."""
    quantiles_desc = [
        F.round(quantile_name(p), _COMPARISON_DECIMAL_PLACES)
        for p in reversed(THRESHOLD_PERCENTILES)
    ]
    quantiles = percentile_thresholds(metrics, model.metrics).where("value_count > 0")
    thresholds = dict(quantiles.select("metric", array(*quantiles_desc)).collect())
    components = tuple(
        replace(
            c,
            bands=replace(c.bands, cuts=tuple(thresholds.get(c.metric, c.bands.cuts))),
        )
        for c in model.components
    )
    return replace(model, name=f"{model.name}_calibrated", components=components)


def calibrated_risk_score(metrics: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Score each project with both the original and the portfolio-calibrated thresholds."""
    metrics = checkpoint(metrics.select("project_id", *model.metrics))
    calibrated = calibrate(metrics, model)
    return (
        score(metrics, model)
        .withColumns(
            {name: F.round(name, _COMPARISON_DECIMAL_PLACES) for name in model.metrics}
        )
        .withColumn("calibrated_score", calibrated.score())
        .withColumn(
            "calibrated_category", model.categories.classify(col("calibrated_score"))
        )
        .drop(*model.metrics)
    )


def variance_weights(metrics: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Weight columns in proportion to their coefficient of variation, or equally if none vary."""
    stats = metric_variability(metrics, columns).collect()
    variation = {row.metric: abs(row.cv_pct or 0.0) for row in stats}
    total = sum(variation.values())
    return {
        name: variation[name] / total if total else 1 / len(columns) for name in columns
    }


def variance_weighted_score(
    metrics: DataFrame, model: RiskModel = MODEL_V2
) -> DataFrame:
    """Return each project's variability-weighted score alongside its standard risk score."""
    metrics = checkpoint(metrics.select("project_id", *model.metrics))
    weights = variance_weights(metrics, model.metrics)
    weighted = sum(
        component.points() * weights[component.metric] for component in model.components
    )
    weight_cols = (
        lit(weight).alias(_WEIGHT_COLUMNS.get(name, f"{name}_weight"))
        for name, weight in weights.items()
    )
    return metrics.select(
        "project_id",
        *weight_cols,
        weighted.alias("weighted_score"),
        model.score().alias("risk_score"),
    )


def _add_effective_ranges(bands: DataFrame) -> DataFrame:
    """Add the range ``[low, high)`` of values for which each band is the first match.

    A band with a null threshold starts at negative infinity. Ranges do not overlap within a model
    and metric, and bands fully shadowed by earlier ones are dropped.
    """
    preceding = (
        Window.partitionBy("model_name", "metric")
        .orderBy("band_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bands.withColumn(
            "low", coalesce(col("at_least").cast("double"), lit(float("-inf")))
        )
        .withColumn("high", coalesce(F.min("low").over(preceding), lit(float("inf"))))
        .where("low < high")
        .selectExpr(
            "model_name", "metric", "low", "high", "weight * points AS contribution"
        )
    )


def candidate_model_scores(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Score every project with every model defined in ``bands`` and flag category changes."""
    # A catch-all range with zero contribution keeps a model in the result when no band matches.
    catch_all = (
        bands.select("model_name")
        .distinct()
        .withColumns(
            {
                "metric": lit(MODEL_V2.metrics[0]),
                "low": lit(float("-inf")),
                "high": lit(float("inf")),
                "contribution": lit(0),
            }
        )
    )
    value = coalesce("value", lit(float("-inf")))
    category = MODEL_V2.categories.classify(col("model_score"))
    unpivoted = scored.select(
        "project_id", "risk_category", _unpivot_metric_values(MODEL_V2.metrics)
    )
    return (
        uniform_salted_join(
            unpivoted,
            union_by_name([_add_effective_ranges(bands), catch_all]),
            "metric",
            "project_id",
        )
        .where((col("low") <= value) & (value < col("high")))
        .groupBy("model_name", "project_id", "risk_category")
        .agg(F.sum("contribution").try_cast("decimal(20,2)").alias("model_score"))
        .select(
            "model_name",
            "project_id",
            "model_score",
            category.alias("model_category"),
            (category != col("risk_category")).alias("category_changed"),
        )
    )
