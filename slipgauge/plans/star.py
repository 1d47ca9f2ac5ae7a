"""Jobs that build, write, publish and export the star schema.

Jobs named after a table, and ``build_star_schema``, do a full rebuild from the inputs. The others
reuse the stored tables, including all corrections, unless the inputs have been replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge import publishing, refreshing, schemas
from slipgauge.operators import dimensions, facts
from slipgauge.operators.calendar import daily_activity
from slipgauge.operators.tables import table_row_counts
from slipgauge.risk_model import MODEL_V1, MODEL_V2
from slipgauge.schemas import Table
from slipgauge.sources.csv_folders import csv_ingest
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse

FIRST_FORMULA_FACT = "FirstFormulaProjectMetrics"


def _load_validated_inputs(spark: SparkSession, data_dir: str) -> Portfolio:
    """Load inputs with schema validation so that a missing column is never published as nulls."""
    return Portfolio.from_parquet(spark, data_dir, strict=True)


def _build(
    table: Table, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return publishing.build_table(
        _load_validated_inputs(spark, data_dir), Warehouse(spark, output_dir), table
    )


def dim_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the project dimension, with each project's delay and actual duration."""
    return _build(schemas.DIM_PROJECTS, spark, data_dir, output_dir)


def dim_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the task dimension, a typed copy of the baseline plan with validated keys."""
    return _build(schemas.DIM_TASKS, spark, data_dir, output_dir)


def dim_delay_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delay reason dimension, with each reason's surrogate key and category."""
    return _build(schemas.DIM_DELAY_REASONS, spark, data_dir, output_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day in the data model's date range, for slicing reports by time."""
    return dimensions.portfolio_calendar(Portfolio.from_parquet(spark, data_dir))


def fact_task_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated progress reports in month partitions with variance, velocity and flags."""
    return _build(schemas.FACT_TASK_PROGRESS, spark, data_dir, output_dir)


def fact_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated issues in month partitions with an open flag and a numeric severity."""
    return _build(schemas.FACT_ISSUES, spark, data_dir, output_dir)


def fact_weather_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated weather readings in month partitions, flagging stoppages and extremes."""
    return _build(schemas.FACT_WEATHER_IMPACT, spark, data_dir, output_dir)


def fact_project_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each project's 22 measures and risk score so that reports avoid scanning the logs."""
    return _build(schemas.FACT_PROJECT_METRICS, spark, data_dir, output_dir)


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three dimension and four fact tables, and return their row counts."""
    star = publishing.build_star(
        _load_validated_inputs(spark, data_dir), Warehouse(spark, output_dir)
    )
    return table_row_counts(star)


def publish_report_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the star tables and four reports for SQL queries, and return report row counts."""
    warehouse = Warehouse(spark, output_dir)
    refreshing.current_star(_load_validated_inputs(spark, data_dir), warehouse)
    return table_row_counts(publishing.publish_views(warehouse)).toDF(
        "view_name", "row_count"
    )


def serve_stored_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the four reports from the warehouse, reading inputs only if a star table is missing."""
    warehouse = Warehouse(spark, output_dir)
    if not all(warehouse.current(table.name) for table in schemas.STAR_TABLES):
        refreshing.current_star(_load_validated_inputs(spark, data_dir), warehouse)
    return publishing.serve_reports(spark, warehouse.root)


def publish_calendar_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension, and return daily progress, issues and stoppages."""
    warehouse = Warehouse(spark, output_dir)
    star = refreshing.current_star(_load_validated_inputs(spark, data_dir), warehouse)
    fact_tables = (
        schemas.FACT_TASK_PROGRESS,
        schemas.FACT_ISSUES,
        schemas.FACT_WEATHER_IMPACT,
    )
    activity = daily_activity(
        refreshing.publish_date_dimension(warehouse),
        *(star[t.name] for t in fact_tables),
    )
    publishing.publish_views(warehouse)
    return activity


def export_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star tables and reports as CSV, and read back the largest (the progress fact)."""
    warehouse = Warehouse(spark, output_dir)
    star = refreshing.current_star(_load_validated_inputs(spark, data_dir), warehouse)
    folder = publishing.export_all(
        warehouse, star | publishing.views_for_export(warehouse)
    )
    largest_table = schemas.FACT_TASK_PROGRESS
    return csv_ingest(spark, f"{folder}/{largest_table.name.lower()}", largest_table)


def rescore_project_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the stored project fact from the v1 risk model to v2, and return both scores.

    The v1 fact is computed once per extract and stored separately from the live table, so a rerun
    neither recomputes rollups nor exposes the old scores to readers again.
    """
    portfolio = _load_validated_inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    extract = portfolio.extract(*schemas.INPUTS)
    if not warehouse.is_labelled(FIRST_FORMULA_FACT, extract):
        v1_metrics = facts.fact_project_metrics(portfolio, MODEL_V1)
        warehouse.write(FIRST_FORMULA_FACT, v1_metrics, label=extract)
    v1_fact = warehouse.read(FIRST_FORMULA_FACT)
    if not warehouse.is_labelled(schemas.FACT_PROJECT_METRICS.name, extract):
        warehouse.store(schemas.FACT_PROJECT_METRICS, v1_fact, extract)
    v2_fact = publishing.rescore_stored(warehouse, MODEL_V2)
    score_cols = ("project_id", "risk_score", "risk_category")
    old_scores = v1_fact.select(*score_cols).toDF(
        "project_id", "old_score", "old_category"
    )
    return old_scores.join(v2_fact.select(*score_cols), "project_id", "right")
