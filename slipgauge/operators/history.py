"""Month-end snapshots of risk scores and progress, with derived alerts and forecasts.

Records are not exploded across every month in which they are valid. Each emits a positive delta in
the month it takes effect and a negative delta when it expires; a running sum per project then gives
the monthly totals. The cost therefore scales with the log size plus the number of project-months,
and no window partition has more rows than the period has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from slipgauge import codes
from slipgauge.functions.dates import Period
from slipgauge.functions.numbers import clamp, mean, percent
from slipgauge.operators import rollups
from slipgauge.operators.progress import HORIZONS
from slipgauge.operators.rollups import REPORT_ORDER, RISK_COUNTS, has_status
from slipgauge.operators.scoring import delay_days, score, with_derived_metrics
from slipgauge.operators.tables import latest_per_key, union_by_name
from slipgauge.risk_model import MODEL_V2
from slipgauge.sources.portfolio import Portfolio


def _project_month_window() -> WindowSpec:
    return Window.partitionBy("project_id").orderBy("month_end")


def _with_month_end(df: DataFrame, date_column: str, period: Period) -> DataFrame:
    as_of_df = df.where(period.has_seen(date_column))
    return as_of_df.withColumn("month_end", period.first_month_end_from(date_column))


def _task_states(
    updates: DataFrame, period: Period, *columns: Column | str
) -> DataFrame:
    """Return each task's latest report per month, valid over ``[month_end, until)``."""
    keys = ["task_id", "month_end"]
    reports = _with_month_end(updates, "update_date", period).select(
        *keys, *REPORT_ORDER, *columns
    )
    valid_until = lead("month_end").over(
        Window.partitionBy("task_id").orderBy("month_end")
    )
    return latest_per_key(reports, keys, REPORT_ORDER).withColumn("until", valid_until)


def _states_to_deltas(states: DataFrame, **measures: Column) -> DataFrame:
    """Emit each state's measures as project deltas: positive at its start, negative at its end."""
    signed_dates = expr("stack(2, month_end, 1, until, -1)")
    return (
        states.select("*", signed_dates.alias("booked_on", "sign"))
        .where("booked_on IS NOT NULL")
        .select(
            "project_id",
            col("booked_on").alias("month_end"),
            *(
                (measure * col("sign")).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def monthly_risk_history(portfolio: Portfolio, period: Period = Period()) -> DataFrame:
    """Return each project's metrics and risk score at every month end since its start.

    The delay comes from the project's latest revision as of that month end. The task plan and the
    issues have no history, so the current task total and issue status are used for all months.
    """
    is_blocked = has_status(codes.BLOCKED).alias("blocked")
    blocked_states = _task_states(
        portfolio.updates, period, "project_id", is_blocked
    ).where("blocked")
    work_stops = rollups.work_stops(portfolio.weather, "weather_date")
    issues = rollups.open_issues(portfolio.issues, "reported_date")
    planned_tasks = portfolio.tasks.withColumn("counted_from", lit(period.first))
    revision = struct(
        "revision_date", "revision_id", delay_days().alias("actual_delay_days")
    )

    def to_events(
        df: DataFrame, date_column: str, name: str, value: Column | int = 1
    ) -> DataFrame:
        dated = _with_month_end(df, date_column, period)
        return dated.select("project_id", "month_end", lit(value).alias(name))

    date_spine = (
        portfolio.projects.withColumn("month_end", explode(period.month_ends()))
        .where("start_date IS NULL OR start_date <= month_end")
        .select("project_id", "month_end", lit(True).alias("wanted"))
    )
    deltas = union_by_name(
        [
            date_spine,
            to_events(planned_tasks, "counted_from", "total_tasks"),
            _states_to_deltas(blocked_states, blocked_tasks_count=lit(1)),
            to_events(work_stops, "weather_date", "work_stop_days"),
            to_events(issues, "reported_date", "open_issues"),
        ]
    )
    keys = ["project_id", "month_end"]
    monthly_deltas = deltas.groupBy(*keys).agg(
        F.max("wanted").alias("wanted"),
        *(F.sum(name).alias(name) for name in RISK_COUNTS),
    )
    revisions = to_events(portfolio.revisions, "revision_date", "revision", revision)
    running_totals = {
        name: F.sum(name).over(_project_month_window()) for name in RISK_COUNTS
    }
    metrics = (
        monthly_deltas.join(latest_per_key(revisions, keys, ["revision"]), keys, "full")
        .withColumns(
            {
                **running_totals,
                "revision": F.max("revision").over(_project_month_window()),
            }
        )
        .where("wanted")
        .fillna(0, RISK_COUNTS)
        .select(*keys, *RISK_COUNTS, "revision.actual_delay_days")
    )
    scored = score(with_derived_metrics(metrics))
    return scored.select(*keys, *MODEL_V2.metrics, "risk_score", "risk_category")


def risk_threshold_alerts(history: DataFrame) -> DataFrame:
    """Return one row for each month-over-month change in a project's risk category."""
    window = _project_month_window()
    score_increased = col("risk_score") > col("previous_score")
    return (
        history.withColumns(
            {
                "month_no": row_number().over(window),
                "previous_score": lag("risk_score").over(window),
                "previous_category": lag("risk_category").over(window),
            }
        )
        .where("previous_category IS DISTINCT FROM risk_category")
        .withColumn(
            "months_in_previous", col("month_no") - lag("month_no").over(window)
        )
        .where("month_no > 1")
        .select(
            "project_id",
            "month_end",
            "previous_score",
            "risk_score",
            "previous_category",
            "risk_category",
            when(score_increased, "up").otherwise("down").alias("direction"),
            "months_in_previous",
        )
    )


def risk_score_forecast(
    history: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Forecast each project's risk score from its least-squares trend over ``history``."""
    slope = regr_slope("risk_score", unix_date("month_end"))
    projected_score = col("current_score") + col("slope") * col("horizon_days")
    return (
        history.groupBy("project_id")
        .agg(
            max_by("risk_score", "month_end").alias("current_score"),
            coalesce(slope, lit(0.0)).alias("slope"),
        )
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .withColumn("projected_score", clamp(projected_score, 0.0, 100.0))
        .select("project_id", "horizon_days", "current_score", "projected_score")
    )


def risk_score_backtest(history: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Measure additional schedule slippage over the following months, by risk category.

    A project-month is included only if the delay is known both then and ``months_ahead`` later.
    """
    future_delay = lead("actual_delay_days", months_ahead).over(_project_month_window())
    return (
        history.withColumn("slip", future_delay - col("actual_delay_days"))
        .where("slip IS NOT NULL")
        .groupBy("risk_category")
        .agg(
            count("*").alias("project_months"),
            mean("slip").alias("avg_further_slip_days"),
            percent(count_if(col("slip") > 0), count("*")).alias("slipped_pct"),
        )
    )


def project_progress_curve(
    tasks: DataFrame, updates: DataFrame, period: Period = Period()
) -> DataFrame:
    """Return task-weighted planned and actual progress per project and month end.

    Tasks with no report yet count as 0%. The deltas are decimals, so reversing a superseded report
    introduces no floating-point error.
    """
    weight = col("task_weight_pct")
    weighted_tasks = tasks.where(col("project_id").isNotNull() & (weight > 0))
    states = _task_states(
        updates, period, "planned_pct_complete", "actual_pct_complete"
    )
    deltas = _states_to_deltas(
        states.join(weighted_tasks, "task_id"),
        planned=weight * col("planned_pct_complete"),
        actual=weight * col("actual_pct_complete"),
    )
    date_spine = (
        weighted_tasks.groupBy("project_id")
        .agg(F.sum(weight).cast("double").alias("total_weight"))
        .withColumn("month_end", explode(period.month_ends()))
    )

    def weighted_mean(column: str) -> Column:
        running_total = coalesce(F.sum(column).over(_project_month_window()), lit(0))
        return (running_total.cast("double") / col("total_weight")).alias(
            f"{column}_pct"
        )

    planned = col("planned_pct")
    actual = col("actual_pct")
    return (
        union_by_name([date_spine, deltas])
        .groupBy("project_id", "month_end")
        .agg(
            *(F.sum(name).alias(name) for name in ("total_weight", "planned", "actual"))
        )
        .select(
            "project_id", "month_end", weighted_mean("planned"), weighted_mean("actual")
        )
        .withColumn("schedule_index", when(planned > 0, actual / planned))
    )
