"""Compute project metrics and score them with a risk model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, datediff, inline, lit, struct

from slipgauge import codes
from slipgauge.errors import InputError
from slipgauge.functions.numbers import percent
from slipgauge.operators import rollups
from slipgauge.operators.tables import without_copies
from slipgauge.risk_model import MODEL_V2, RiskModel
from slipgauge.sources.portfolio import Portfolio


def delay_days() -> Column:
    """Return the days from the planned to the revised end date; negative if ahead of schedule."""
    return datediff("revised_end_date", "planned_end_date")


def velocity() -> Column:
    """Return the unrounded mean velocity used for scoring, defaulting to 1.0 (on schedule)."""
    return coalesce(col("avg_velocity").cast("double"), lit(1.0))


def with_derived_metrics(metrics: DataFrame) -> DataFrame:
    """Add ``blocked_pct`` and ``resource_delays`` where their input count columns are present."""
    columns = set(metrics.columns)
    derived = {}
    if {"blocked_tasks_count", "total_tasks"} <= columns:
        derived["blocked_pct"] = percent(col("blocked_tasks_count"), col("total_tasks"))
    if {"material_delay_count", "labour_shortage_count"} <= columns:
        derived["resource_delays"] = col("material_delay_count") + col(
            "labour_shortage_count"
        )
    return metrics.withColumns(derived)


def measure_projects(projects: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counts, delay days and derived metrics to every project. Missing counts default to 0."""
    count_cols = [name for name in counts.columns if name != "project_id"]
    joined = projects.join(counts, "project_id", "left").fillna(0, count_cols)
    return with_derived_metrics(joined.withColumn("actual_delay_days", delay_days()))


def risk_metrics(portfolio: Portfolio) -> DataFrame:
    """Compute the four metrics of the final formula for every project."""
    counts = rollups.risk_counts(
        portfolio.tasks, portfolio.updates, portfolio.issues, portfolio.weather
    )
    return measure_projects(portfolio.projects, counts)


def candidate_metrics(portfolio: Portfolio) -> DataFrame:
    """Compute each project's metrics for both formulas, plus mean completion and velocity."""
    is_resource_delay = col("delay_reason_code").isin(
        codes.MATERIAL_DELAY, codes.LABOUR_SHORTAGE
    )
    resource_delays = portfolio.updates.where(is_resource_delay)
    counts = rollups.count_per_project(
        total_tasks=portfolio.tasks,
        resource_delays=without_copies(resource_delays, "update_id", "project_id"),
        work_stop_days=rollups.work_stops(portfolio.weather),
        open_issues=rollups.open_issues(portfolio.issues),
    )
    progress = rollups.task_progress_summary(portfolio.updates)
    projects = portfolio.projects.join(progress, "project_id", "left").withColumns(
        {
            "blocked_tasks_count": coalesce("blocked_count", lit(0)),
            "velocity": velocity(),
        }
    )
    return measure_projects(projects, counts)


def score(metrics: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Set ``risk_score`` and ``risk_category`` from the model's metrics, without a shuffle."""
    missing = [name for name in model.metrics if name not in metrics.columns]
    if missing:
        raise InputError(
            f"The model {model.name} needs the metric(s) {', '.join(missing)}."
        )
    scored = metrics.withColumn("risk_score", model.score())
    return scored.withColumn(
        "risk_category", model.categories.classify(col("risk_score"))
    )


def scored_projects(portfolio: Portfolio) -> DataFrame:
    """Return every project with its four metrics, score and category under the final formula."""
    return score(risk_metrics(portfolio))


def rescore(project_fact: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Recompute the score and category of a project fact table using only its stored columns."""
    return score(with_derived_metrics(project_fact), model).select(
        *project_fact.columns
    )


def score_with_models(metrics: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Score in a single pass, returning one row per project and model (named in ``formula``)."""
    scores = metrics.select(
        "project_id", *(model.score().alias(model.name) for model in models)
    )
    model_results = (
        struct(
            lit(model.name).alias("formula"),
            col(model.name).alias("risk_score"),
            model.categories.classify(col(model.name)).alias("risk_category"),
        )
        for model in models
    )
    return scores.select("project_id", inline(array(*model_results)))
