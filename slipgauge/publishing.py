"""Pipeline stages that turn the six inputs into warehouse tables, views and exports.

A stage that is given a ``label`` skips any output already published under that label, which lets
an interrupted run resume. Star tables are labelled with the fingerprint of their source inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slipgauge import schemas
from slipgauge.operators import dimensions, facts, reports, scoring
from slipgauge.operators.tables import union_by_name, table_row_counts
from slipgauge.risk_model import RiskModel
from slipgauge.schemas import FACT_PROJECT_METRICS, Table
from slipgauge.session import checkpoint, map_concurrently, small_splits
from slipgauge.sources.csv_folders import check_export, csv_export, csv_ingest, find_csv
from slipgauge.sources.files import fingerprint
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Version, Warehouse

EXPORTS = "exports"
INPUT_ROW_COUNTS = "InputRowCounts"

# Source input and builder for each star table except the project fact, which uses all six inputs.
_BUILDERS: dict[Table, tuple[Table, Callable[[DataFrame], DataFrame]]] = {
    schemas.DIM_PROJECTS: (schemas.PROJECTS, dimensions.dim_projects),
    schemas.DIM_TASKS: (schemas.TASKS, dimensions.dim_tasks),
    schemas.DIM_DELAY_REASONS: (schemas.UPDATES, dimensions.dim_delay_reasons),
    schemas.FACT_TASK_PROGRESS: (schemas.UPDATES, facts.fact_task_progress),
    schemas.FACT_ISSUES: (schemas.ISSUES, facts.fact_issues),
    schemas.FACT_WEATHER_IMPACT: (schemas.WEATHER, facts.fact_weather_impact),
}


def _source_fingerprint(portfolio: Portfolio, table: Table) -> str | None:
    sources = schemas.INPUTS if table is FACT_PROJECT_METRICS else _BUILDERS[table][:1]
    return portfolio.extract(*sources)


def build_table(portfolio: Portfolio, warehouse: Warehouse, table: Table) -> DataFrame:
    """Build one star table from the inputs only, validate its primary key and publish it."""
    label = _source_fingerprint(portfolio, table)
    if table is FACT_PROJECT_METRICS:
        return warehouse.store(table, facts.fact_project_metrics(portfolio), label)
    source, build = _BUILDERS[table]
    return warehouse.store(table, build(portfolio[source]), label)


def stored_table(portfolio: Portfolio, warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a star table with its merged corrections; rebuild if missing or its inputs changed."""
    if warehouse.is_labelled(table.name, _source_fingerprint(portfolio, table)):
        return warehouse.read(table.name)
    return build_table(portfolio, warehouse, table)


def write_tables(
    warehouse: Warehouse,
    tables: Iterable[Table],
    get_df: Callable[[Table], DataFrame],
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Publish several tables concurrently and return the stored DataFrames by table name."""

    def write(table: Table) -> tuple[str, DataFrame]:
        if warehouse.is_labelled(table.name, label):
            return table.name, warehouse.read(table.name)
        return table.name, warehouse.store(table, get_df(table), label)

    return dict(map_concurrently(warehouse.spark, write, tables))


def build_star(
    portfolio: Portfolio, warehouse: Warehouse, keep_stored: bool = False
) -> dict[str, DataFrame]:
    """Publish the three dimensions and four facts; ``keep_stored`` skips up-to-date tables."""
    build = partial(stored_table if keep_stored else build_table, portfolio, warehouse)
    label = _source_fingerprint(portfolio, FACT_PROJECT_METRICS)
    with small_splits(warehouse.spark):
        map_concurrently(warehouse.spark, build, _BUILDERS)
        if not (
            keep_stored and warehouse.is_labelled(FACT_PROJECT_METRICS.name, label)
        ):
            warehouse.store(
                FACT_PROJECT_METRICS, _project_fact(portfolio, warehouse), label
            )
    return read_star(warehouse)


def _project_fact(portfolio: Portfolio, warehouse: Warehouse) -> DataFrame:
    """Compute the project fact for the inputs. The detail facts must already be stored.

    Until corrections are merged into them, the detail facts are the deduplicated input logs, so
    aggregating from them avoids a second shuffle of each log.
    """
    fact_names = {
        source: table.name
        for table, (source, _) in _BUILDERS.items()
        if table.month_column
    }
    if any(map(warehouse.basis, fact_names.values())):
        return facts.fact_project_metrics(portfolio)

    def read_table(table: Table) -> DataFrame:
        return (
            warehouse.read(fact_names[table])
            if table in fact_names
            else portfolio[table]
        )

    return facts.fact_project_metrics(Portfolio(read_table), has_copies=False)


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the seven stored star tables by name. Raise ``InputError`` if any is missing."""
    return {table.name: warehouse.read(table.name) for table in schemas.STAR_TABLES}


def load_scored_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current project fact if ``data_dir`` is a warehouse; otherwise score its inputs."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.current(FACT_PROJECT_METRICS.name):
        return scoring.with_derived_metrics(warehouse.read(FACT_PROJECT_METRICS.name))
    return scoring.scored_projects(Portfolio.from_parquet(spark, data_dir))


def project_reports(project_fact: DataFrame) -> dict[str, DataFrame]:
    """Return the three reports that depend only on the project fact, keyed by view name."""
    return {
        "vw_ProjectRiskSummary": reports.project_risk_summary(project_fact),
        "vw_ContractorPerformance": reports.contractor_performance(project_fact),
        "vw_LocationRisk": reports.location_risk(project_fact),
    }


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any existing view of that name."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the stored star tables and the four reports as views, and return the report views.

    Only the warehouse is required, so an existing build can be opened from any session.
    """
    star = read_star(warehouse)
    if warehouse.current(schemas.DIM_DATE.name):
        star[schemas.DIM_DATE.name] = warehouse.read(schemas.DIM_DATE.name)
    views = project_reports(star[FACT_PROJECT_METRICS.name])
    views["vw_CriticalPathRisk"] = reports.critical_path_risk(
        star[schemas.DIM_TASKS.name], star[schemas.FACT_TASK_PROGRESS.name]
    )
    register_views(star | views)
    return {name: warehouse.spark.table(name) for name in views}


def views_for_export(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run ``publish_views`` and checkpoint the report that scans the progress fact, for reuse."""
    views = publish_views(warehouse)
    with small_splits(warehouse.spark):
        return views | {"vw_CriticalPathRisk": checkpoint(views["vw_CriticalPathRisk"])}


def serve_reports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Union the four reports of a stored build, tagged by view name. No inputs are required."""
    views = publish_views(Warehouse(spark, warehouse_dir))
    return union_by_name(
        spark.sql(f"SELECT '{name}' AS view_name, * FROM {name}") for name in views
    )


def export_all(
    warehouse: Warehouse, dataframes: Mapping[str, DataFrame], label: str | None = None
) -> str:
    """Export each DataFrame as CSV under its lowercased name, and return the parent directory.

    The exports are published together, and only after all record counts have been verified.
    """
    if not warehouse.is_labelled(EXPORTS, label):
        staging_dir = warehouse.draft(EXPORTS)

        def export(name: str) -> None:
            target_path = warehouse.path(EXPORTS, f"{staging_dir}/{name.lower()}")
            row_count = dataframes[name].count()
            csv_export(dataframes[name], target_path, row_count)
            check_export(dataframes[name], target_path, row_count)

        map_concurrently(warehouse.spark, export, dataframes)
        warehouse.publish(EXPORTS, Version(staging_dir, label))
    return warehouse.location(EXPORTS)


def rescore_stored(warehouse: Warehouse, model: RiskModel) -> DataFrame:
    """Rescore the stored project fact with ``model``, publish it and refresh its views."""
    rescored_df = scoring.rescore(warehouse.read(FACT_PROJECT_METRICS.name), model)
    version = warehouse.current(FACT_PROJECT_METRICS.name)
    stored_df = warehouse.store(
        FACT_PROJECT_METRICS, rescored_df, version.label, version.basis
    )
    register_views({FACT_PROJECT_METRICS.name: stored_df, **project_reports(stored_df)})
    return stored_df


def run_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest six CSV inputs, build the star schema, publish and export; return the ranked projects.

    All inputs and their headers are checked before anything is written. Each table is labelled with
    a fingerprint of the input files, so a restart rebuilds only incomplete or stale outputs.
    """
    warehouse = Warehouse(spark, output_dir)
    # Raw inputs are stored as is, duplicates included, so skip primary key validation.
    raw_tables = (replace(table, key=None) for table in schemas.INPUTS)
    paths = {table: find_csv(spark, input_dir, table) for table in raw_tables}
    raw_dfs = map_concurrently(
        spark, lambda table: csv_ingest(spark, paths[table], table), paths
    )
    label = fingerprint(spark, list(paths.values()))

    inputs = write_tables(warehouse, paths, dict(zip(paths, raw_dfs)).get, label)
    if not warehouse.is_labelled(INPUT_ROW_COUNTS, label):
        warehouse.write(INPUT_ROW_COUNTS, table_row_counts(inputs), label=label)
    star = build_star(Portfolio.from_frames(inputs, label), warehouse, keep_stored=True)
    is_exported = warehouse.is_labelled(EXPORTS, label)
    views = publish_views(warehouse) if is_exported else views_for_export(warehouse)
    export_all(warehouse, star | views, label)
    return views["vw_ProjectRiskSummary"]
