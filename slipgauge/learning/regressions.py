"""Unregularised regressions that return their coefficients, or nulls if no fit exists."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    when,
)

from slipgauge import codes
from slipgauge.functions.conditions import count_code, flag
from slipgauge.operators.facts import is_extreme_temperature
from slipgauge.operators.tables import without_copies
from slipgauge.risk_model import MODEL_V2, RiskModel
from slipgauge.session import checkpoint

# Newton's method stops once a full step would raise the log likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-10
_MAX_NEWTON_STEPS = 200


def _build_coefficient_table(
    spark: SparkSession, features: Sequence[str], coefficients: Sequence[float] | None
) -> DataFrame:
    terms = ["intercept", *features]
    values = [None] * len(terms) if coefficients is None else map(float, coefficients)
    rows = (
        struct(lit(term).alias("term"), lit(value).cast("double").alias("coefficient"))
        for term, value in zip(terms, values)
    )
    return spark.tvf.inline(array(*rows))


def fit_work_stop_model(weather: DataFrame) -> DataFrame:
    """Fit a logistic regression of work stops on rainfall and extreme temperature, in log odds.

    Readings with identical features are aggregated first, so each iteration scans the distinct
    rainfall values rather than the full weather log.
    """
    features = ["rainfall_mm", "extreme_temp"]
    valid_readings = (
        weather.where(col("work_stop_flag").isin(codes.YES, codes.NO))
        .dropna(subset=["rainfall_mm", "temperature_c"])
        .withColumn("extreme_temp", flag(is_extreme_temperature()))
    )
    outcome_counts = checkpoint(
        without_copies(valid_readings, "weather_id", "work_stop_flag", *features)
        .groupBy(*features)
        .agg(
            count("*").alias("readings"),
            count_code("work_stop_flag", codes.YES).alias("stops"),
        )
    )
    stop_rainfall = when(col("stops") > 0, col("rainfall_mm"))
    work_rainfall = when(col("stops") < col("readings"), col("rainfall_mm"))
    ranges = (
        outcome_counts.groupBy("extreme_temp")
        .agg(
            F.sum("readings").alias("readings"),
            F.min(stop_rainfall).alias("driest_stop"),
            F.max(stop_rainfall).alias("wettest_stop"),
            F.min(work_rainfall).alias("driest_work"),
            F.max(work_rainfall).alias("wettest_work"),
            percentile_approx("rainfall_mm", 0.5).alias("usual_rain"),
        )
        .collect()
    )

    coefficients = None
    if _outcomes_overlap(ranges):
        # Centre rainfall on one group's median to keep the equations well conditioned.
        median_rainfall = ranges[0].usual_rain
        centred = outcome_counts.withColumn(
            "rainfall_mm", col("rainfall_mm") - median_rainfall
        )
        coefficients = _fit_logistic(centred, features)
        coefficients[0] -= coefficients[1] * float(median_rainfall)
    num_readings = lit(sum(row.readings for row in ranges)).cast("bigint")
    table = _build_coefficient_table(weather.sparkSession, features, coefficients)
    return table.withColumn("training_rows", num_readings)


def _outcomes_overlap(ranges: Sequence[Row]) -> bool:
    """Check for a unique finite likelihood maximum, given rainfall ranges per temperature group.

    One exists unless the outcomes are completely or quasi-completely separated. So both groups
    need both outcomes, and rainfall must not separate the outcomes in the same direction in both
    groups.
    """
    if len(ranges) < 2 or any(bound is None for row in ranges for bound in row):
        return False
    worked_in_more_rain = any(row.wettest_work > row.driest_stop for row in ranges)
    stopped_in_more_rain = any(row.wettest_stop > row.driest_work for row in ranges)
    return worked_in_more_rain and stopped_in_more_rain


def _fit_logistic(outcome_counts: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Fit the maximum-likelihood intercept and coefficients for ``stops`` out of ``readings``.

    Each step of Newton's method is one Spark aggregation. A step that lowers the likelihood is
    halved; Spark ML's generalised linear model lacks step halving and diverges on one bad reading.
    """
    x = ["1D", *(f"double({name})" for name in features)]
    gradient = ", ".join(
        f"sum((stops * exp(-if_work) - works * exp(-if_stop)) * {a})" for a in x
    )
    hessian = ", ".join(
        f"sum(readings * exp(-if_stop - if_work) * {a} * {b})" for a in x for b in x
    )

    def evaluate(coefficients: np.ndarray) -> Row:
        logit = " + ".join(
            f"{value:.17e} * {name}" for value, name in zip(coefficients, x)
        )
        # Compute the log loss of each outcome in a form that avoids overflow.
        losses = outcome_counts.selectExpr(
            "*",
            "readings - stops AS works",
            f"greatest(-({logit}), 0) + log1p(exp(-abs({logit}))) AS if_stop",
            f"greatest({logit}, 0) + log1p(exp(-abs({logit}))) AS if_work",
        )
        return losses.selectExpr(
            "sum(stops * if_stop + works * if_work) AS loss",
            f"array({gradient}) AS gradient",
            f"array({hessian}) AS curvature",
        ).first()

    best = np.zeros(len(x))
    step = np.zeros(len(x))
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial = evaluate(best + step)
        if trial.loss > best_loss * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
            continue
        best, best_loss = best + step, trial.loss
        step = np.linalg.solve(
            np.reshape(trial.curvature, (len(x), -1)), trial.gradient
        )
        if step @ trial.gradient < _CONVERGENCE_TOLERANCE:
            return best + step
    raise ArithmeticError(
        f"The logistic fit did not settle in {_MAX_NEWTON_STEPS} steps."
    )


def fit_delay_weights(metrics: DataFrame, model: RiskModel = MODEL_V2) -> DataFrame:
    """Regress the delay in days on the points of the model's other components by least squares.

    Spark sums the delays per combination of points, of which the bands allow only a few. The sums
    are integers, so solving the normal equations and detecting collinearity are both exact.
    """
    delay_col = "actual_delay_days"
    features = {
        part.metric: part.points()
        for part in model.components
        if part.metric != delay_col
    }
    groups = (
        metrics.dropna(subset=delay_col)
        .groupBy(array(lit(1), *features.values()).alias("x"))
        .agg(
            count("*").alias("n"),
            F.sum(delay_col).alias("y"),
            F.sum(col(delay_col).cast("decimal(10,0)") * col(delay_col)).alias("yy"),
        )
        .collect()
    )
    terms = range(len(features) + 1)
    gram = [
        [sum(row.n * row.x[i] * row.x[j] for row in groups) for j in terms]
        for i in terms
    ]
    moments = [sum(row.y * row.x[i] for row in groups) for i in terms]
    num_projects = gram[0][0]
    coefficients = _solve_normal_equations(gram, moments)
    r_squared = None
    if coefficients is not None:
        mean_correction = Fraction(moments[0] ** 2, num_projects)
        ss_explained = (
            sum(c * moment for c, moment in zip(coefficients, moments))
            - mean_correction
        )
        ss_total = sum(int(row.yy) for row in groups) - mean_correction
        r_squared = float(ss_explained / ss_total) if ss_total else None
    return _build_coefficient_table(
        metrics.sparkSession, list(features), coefficients
    ).withColumns(
        {
            "r_squared": lit(r_squared).cast("double"),
            "training_rows": lit(num_projects).cast("bigint"),
        }
    )


def _solve_normal_equations(
    gram: list[list[int]], moments: list[int]
) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination, or return None on a zero pivot (singular Gram matrix)."""
    rows = [
        [Fraction(value) for value in (*row, moment)]
        for row, moment in zip(gram, moments)
    ]
    for i in range(len(rows)):
        if not rows[i][i]:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [value - row[i] * p for value, p in zip(row, pivot_row)] for row in rows
        ]
        rows[i] = pivot_row
    return [row[-1] for row in rows]
