"""Star schema fact tables: progress reports, issues, weather, and scored project metrics.

The ``describe_*`` functions are row-level transformations, so they also work on streams and on
incoming corrections. The ``fact_*`` functions deduplicate the logs first.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    expr,
    get,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
)

from slipgauge import codes, schemas
from slipgauge.functions.conditions import flag, map_codes
from slipgauge.functions.dates import month_number
from slipgauge.functions.numbers import round_to_decimal
from slipgauge.operators import rollups, scoring
from slipgauge.operators.dimensions import dim_projects
from slipgauge.operators.skew import find_heavy_keys
from slipgauge.operators.tables import clean_dates, conform_schema
from slipgauge.risk_model import MODEL_V2, RiskModel
from slipgauge.schemas import Table
from slipgauge.sources.portfolio import Portfolio

# Maps rollup column names to their published names in the project fact table.
_PUBLISHED_NAMES = {
    "critical_tasks": "critical_tasks_count",
    "avg_completion": "avg_completion_pct",
    "avg_velocity": "avg_progress_velocity",
    "blocked_count": "blocked_tasks_count",
    "completed_count": "completed_tasks_count",
    "in_progress_count": "in_progress_tasks_count",
    "material_delays": "material_delay_count",
    "labour_delays": "labour_shortage_count",
    "weather_delays": "weather_impact_count",
    "approval_delays": "approval_pending_count",
    "avg_approval_delay": "avg_approval_delay_days",
}

# Session config: approximate maximum rows per write partition, each sorted by one Spark task.
WRITE_PARTITION_ROWS = "spark.slipgauge.laneRows"
_DEFAULT_WRITE_PARTITION_ROWS = "500000"

# To keep all cores busy on small inputs, partitions can shrink to this fraction of the maximum.
_MIN_PARTITION_FRACTION = 0.1

# Ranges of 2 ** 10 consecutive ids stay in the same partition.
_ID_RANGE_BITS = 10


def is_heavy_rain() -> Column:
    return col("rainfall_mm") > codes.HEAVY_RAIN_MM


def is_extreme_temperature() -> Column:
    return ~col("temperature_c").between(codes.EXTREME_COLD_C, codes.EXTREME_HEAT_C)


def describe_progress(updates: DataFrame) -> DataFrame:
    """Clean each report's finish date and add actual versus planned progress metrics."""
    actual = col("actual_pct_complete")
    planned = col("planned_pct_complete")
    return clean_dates(updates, ["actual_finish_date"]).withColumns(
        {
            "progress_variance": round_to_decimal(actual - planned, 2),
            "progress_velocity": when(
                planned > 0, round_to_decimal(actual / planned, 3)
            ),
            "days_since_start": datediff("update_date", "actual_start_date"),
            "is_completed": flag(actual >= 100),
            "is_delayed": flag(actual < planned),
        }
    )


def describe_issues(issues: DataFrame) -> DataFrame:
    """Flag open issues, add a numeric severity score and drop ``resolved_date``."""
    return issues.drop("resolved_date").withColumns(
        {
            "is_open": flag(col("issue_status") == codes.OPEN),
            "severity_score": map_codes("severity", codes.ISSUE_SEVERITY_SCORES, 0),
        }
    )


def describe_weather(weather: DataFrame) -> DataFrame:
    """Flag work stops, heavy rain and extreme temperatures, and add a numeric severity score."""
    scores = codes.WEATHER_SEVERITY_SCORES
    return weather.withColumns(
        {
            "work_stopped": flag(col("work_stop_flag") == codes.YES),
            "severity_score": map_codes(
                "weather_severity", scores, scores[codes.NORMAL]
            ),
            "heavy_rainfall_flag": flag(is_heavy_rain()),
            "extreme_temp_flag": flag(is_extreme_temperature()),
        }
    )


def _plan_write_partitions(df: DataFrame) -> tuple[int, Column]:
    """Return the partition count and a partition id expression over ``_month`` and ``_spread``.

    Large months get dedicated partitions in proportion to their row count; small months share the
    first partitions.
    """
    spark = df.sparkSession
    month_sizes = dict(df.groupBy("_month").count().collect())
    max_rows = int(spark.conf.get(WRITE_PARTITION_ROWS, _DEFAULT_WRITE_PARTITION_ROWS))
    rows_per_core = sum(month_sizes.values()) / spark.sparkContext.defaultParallelism
    capacity = min(max_rows, max(rows_per_core, max_rows * _MIN_PARTITION_FRACTION))
    large_months = {
        month: size
        for month, size in sorted(month_sizes.items())
        if size > capacity / 2
    }
    num_shared = max(
        1,
        math.ceil((sum(month_sizes.values()) - sum(large_months.values())) / capacity),
    )
    shared_id = pmod("_month", num_shared)
    if not large_months:
        return num_shared, shared_id
    bucket_counts = [math.ceil(size / capacity) for size in large_months.values()]
    *offsets, num_partitions = accumulate(bucket_counts, initial=num_shared)
    index = array_position(lit(list(large_months)), col("_month")).cast("int") - 1
    dedicated_id = get(lit(offsets), index) + pmod(
        F.hash("_spread"), get(lit(bucket_counts), index)
    )
    return num_partitions, coalesce(dedicated_id, shared_id)


def _deduplicate_by_month(
    df: DataFrame, table: Table, colocate_by: str | None = None
) -> DataFrame:
    """Deduplicate rows and repartition them by month for writing, in a single shuffle.

    The partition count scales with the row count, so larger inputs use more tasks rather than
    larger ones. Rows with the same month and ``colocate_by`` value share a partition, and so a
    file, unless that value is a heavy key. Heavily duplicated rows are deduplicated up front.
    """
    if heavy_keys := find_heavy_keys(df, table.key):
        regular_df, heavy_df = heavy_keys.split(df)
        df = regular_df.union(heavy_df.distinct())
    id_range = shiftright(table.key, _ID_RANGE_BITS)
    keyed_df = df
    distribution_key = col(colocate_by) if colocate_by else id_range
    if colocate_by and (heavy_keys := find_heavy_keys(df, colocate_by)):
        keyed_df = heavy_keys.with_pieces(df)
        distribution_key = when(col("_pieces") > 1, id_range).otherwise(
            distribution_key
        )
    keyed_df = keyed_df.withColumns(
        {"_month": month_number(table.month_column), "_spread": distribution_key}
    )
    num_partitions, partition_id = _plan_write_partitions(keyed_df)
    dedup_window = Window.partitionBy(table.key, "_month", "_lane").orderBy(table.key)
    return (
        keyed_df.select(*df.columns, partition_id.alias("_lane"))
        .repartitionById(num_partitions, "_lane")
        .withColumn("_month", month_number(table.month_column))
        .withColumn("_copy", row_number().over(dedup_window))
        .where("_copy = 1")
        .select(*df.columns)
    )


def fact_task_progress(updates: DataFrame) -> DataFrame:
    """Return one enriched row per progress report.

    A task's reports are co-located by month, so finding its latest report shuffles only one row
    per month.
    """
    return describe_progress(
        _deduplicate_by_month(updates, schemas.FACT_TASK_PROGRESS, "task_id")
    )


def fact_issues(issues: DataFrame) -> DataFrame:
    """Return one enriched row per issue."""
    return describe_issues(_deduplicate_by_month(issues, schemas.FACT_ISSUES))


def fact_weather_impact(weather: DataFrame) -> DataFrame:
    """Return one enriched row per weather reading."""
    return describe_weather(_deduplicate_by_month(weather, schemas.FACT_WEATHER_IMPACT))


def join_project_rollups(portfolio: Portfolio, has_copies: bool = True) -> DataFrame:
    """Join the unrounded task, progress, issue and weather rollups to the project dimension.

    The rollups are already partitioned by project, so the joins do not reshuffle them.
    """
    joined = dim_projects(portfolio.projects)
    for rollup in (
        rollups.task_counts(portfolio.tasks),
        rollups.task_progress_summary(portfolio.updates),
        rollups.delay_reason_counts(portfolio.updates, has_copies),
        rollups.issue_counts(portfolio.issues, has_copies),
        rollups.weather_counts(portfolio.weather, has_copies),
    ):
        joined = joined.join(rollup, "project_id", "left")
    return joined


def fact_project_metrics(
    portfolio: Portfolio, model: RiskModel = MODEL_V2, has_copies: bool = True
) -> DataFrame:
    """Return one row per project with its 22 measures (0 if missing) and its risk score.

    Disable ``has_copies`` only if the update, issue and weather logs are known to have unique ids.
    """
    measure_exprs = {
        name: expr(f"try_cast(coalesce({name}, 0) AS {data_type.simpleString()})")
        for name, data_type in schemas.PROJECT_MEASURES.items()
    }
    metrics = (
        join_project_rollups(portfolio, has_copies)
        .join(rollups.dependency_counts(portfolio.dependencies), "project_id", "left")
        .withColumn("velocity", scoring.velocity())
        .withColumnsRenamed(_PUBLISHED_NAMES)
        .withColumns(measure_exprs)
    )
    scored = scoring.score(scoring.with_derived_metrics(metrics), model)
    return conform_schema(scored, schemas.FACT_PROJECT_METRICS)
