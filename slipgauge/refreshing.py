"""Incremental refresh of the stored star schema from delivered corrections.

A stored table's ``basis`` is its high-water mark: the number of delivery loads merged into it,
published atomically with its rows. Each function here processes only the loads past that mark, so
it is idempotent and safe to interrupt and rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from slipgauge import publishing, schemas
from slipgauge.operators import dimensions, facts, refresh, scoring
from slipgauge.operators.skew import build_id_set
from slipgauge.operators.tables import union_by_name, upsert
from slipgauge.schemas import DEPENDENCIES, FACT_PROJECT_METRICS, UPDATES, Table
from slipgauge.session import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    small_splits,
)
from slipgauge.sources.ledger import Ledger
from slipgauge.sources.merging import merge_into
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse

# Target star table for each keyed input, and the transform that adds its derived columns.
_DETAILS: dict[Table, tuple[Table, Callable[[DataFrame], DataFrame]]] = {
    schemas.PROJECTS: (schemas.DIM_PROJECTS, dimensions.dim_projects),
    schemas.TASKS: (schemas.DIM_TASKS, dimensions.dim_tasks),
    schemas.UPDATES: (schemas.FACT_TASK_PROGRESS, facts.describe_progress),
    schemas.ISSUES: (schemas.FACT_ISSUES, facts.describe_issues),
    schemas.WEATHER: (schemas.FACT_WEATHER_IMPACT, facts.describe_weather),
}


def merge_deliveries(
    portfolio: Portfolio, warehouse: Warehouse, source: Table
) -> DataFrame:
    """Merge the delivered files for one input into its star table, and return that table."""
    table, _ = _DETAILS[source]
    run_concurrently(
        warehouse.spark,
        lambda: publishing.stored_table(portfolio, warehouse, table),
        lambda: Ledger(warehouse).load(portfolio.deliveries, [source]),
    )
    return _merge_loads(warehouse, source)


def refresh_star(portfolio: Portfolio, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Apply the files delivered for all six inputs, and return the seven star tables by name."""
    ledger = Ledger(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: publishing.build_star(portfolio, warehouse, keep_stored=True),
        lambda: ledger.load(portfolio.deliveries, schemas.INPUTS),
    )
    map_concurrently(
        warehouse.spark, lambda source: _merge_loads(warehouse, source), _DETAILS
    )
    return _refresh_summary_tables(portfolio, warehouse, ledger.loads(DEPENDENCIES))


def current_star(portfolio: Portfolio, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the star tables with all corrections merged so far, rebuilding only stale tables."""
    publishing.build_star(portfolio, warehouse, keep_stored=True)
    dependency_loads = warehouse.basis(FACT_PROJECT_METRICS.name).get(
        DEPENDENCIES.name, 0
    )
    return _refresh_summary_tables(portfolio, warehouse, dependency_loads)


def publish_date_dimension(warehouse: Warehouse) -> DataFrame:
    """Publish a date dimension covering the date range of the stored tables."""
    calendar_df = dimensions.portfolio_calendar(_stored_inputs(warehouse))
    return warehouse.store(
        schemas.DIM_DATE, calendar_df, basis=_get_merged_basis(warehouse)
    )


def _merge_loads(warehouse: Warehouse, source: Table) -> DataFrame:
    (table, transform), ledger = _DETAILS[source], Ledger(warehouse)
    merged_loads = warehouse.basis(table.name).get(source.name, 0)
    total_loads = ledger.loads(source)
    if merged_loads == total_loads:
        return warehouse.read(table.name)
    changes_df = transform(ledger.winners(source, since=merged_loads))
    return merge_into(warehouse, table, changes_df, {source.name: total_loads})


def _stored_inputs(
    warehouse: Warehouse, dependencies: DataFrame | None = None
) -> Portfolio:
    """Return a portfolio that reads the stored detail tables instead of their source inputs."""
    detail_dfs = {
        source: warehouse.read(table.name) for source, (table, _) in _DETAILS.items()
    }
    return Portfolio((detail_dfs | {DEPENDENCIES: dependencies}).get)


def _get_merged_basis(warehouse: Warehouse) -> dict:
    return {
        k: v
        for table, _ in _DETAILS.values()
        for k, v in warehouse.basis(table.name).items()
    }


def _refresh_summary_tables(
    portfolio: Portfolio, warehouse: Warehouse, dependency_loads: int
) -> dict[str, DataFrame]:
    """Refresh the summary tables to reflect the loads merged into the detail tables."""
    merged_basis = _get_merged_basis(warehouse)

    def refresh_delay_reasons() -> None:
        table = schemas.DIM_DELAY_REASONS
        basis = warehouse.basis(schemas.FACT_TASK_PROGRESS.name)
        if (version := warehouse.current(table.name)).basis != basis:
            reasons = dimensions.dim_delay_reasons(
                warehouse.read(schemas.FACT_TASK_PROGRESS.name)
            )
            warehouse.store(table, reasons, version.label, basis)

    def refresh_calendar() -> None:
        if (
            version := warehouse.current(schemas.DIM_DATE.name)
        ) and version.basis != merged_basis:
            publish_date_dimension(warehouse)

    def refresh_metrics() -> None:
        basis = merged_basis | (
            {DEPENDENCIES.name: dependency_loads} if dependency_loads else {}
        )
        if (version := warehouse.current(FACT_PROJECT_METRICS.name)).basis != basis:
            metrics = _recompute_affected_projects(
                portfolio, warehouse, version.basis, basis
            )
            warehouse.store(FACT_PROJECT_METRICS, metrics, version.label, basis)

    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark, refresh_delay_reasons, refresh_calendar, refresh_metrics
        )
    return publishing.read_star(warehouse)


def _recompute_affected_projects(
    portfolio: Portfolio, warehouse: Warehouse, old_basis: dict, new_basis: dict
) -> DataFrame:
    """Return the project fact, recomputing projects affected by loads between the two bases."""
    ledger = Ledger(warehouse)
    dependencies = portfolio.dependencies
    if dependency_loads := new_basis.get(DEPENDENCIES.name):
        dependencies = union_by_name(
            [dependencies, ledger.rows(DEPENDENCIES, until=dependency_loads)]
        )
    inputs = _stored_inputs(warehouse, dependencies)
    stored_df = warehouse.read(FACT_PROJECT_METRICS.name)

    row_versions = {}
    for source in schemas.INPUTS:
        since, until = sorted(
            basis.get(source.name, 0) for basis in (old_basis, new_basis)
        )
        if since < until:
            row_versions[source] = ledger.rows(source, since, until)
            if source.key:
                history_df = union_by_name([portfolio[source], ledger.rows(source)])
                row_versions[source] = build_id_set(
                    row_versions[source], source.key
                ).keep(history_df)

    common_cols = [
        name for name in inputs.projects.columns if name in stored_df.columns
    ]
    changed_dfs = [
        inputs.projects.select(common_cols).subtract(stored_df.select(common_cols)),
        *row_versions.values(),
    ]
    if UPDATES in row_versions:
        # A different progress report may now be the task's latest, and it can refer to any project.
        task_projects = inputs.updates.select("task_id", "project_id").distinct()
        changed_dfs.append(
            refresh.filter_reports_by_tasks(task_projects, row_versions[UPDATES])
        )
    affected_ids = checkpoint(
        union_by_name(df.select("project_id") for df in changed_dfs).distinct()
    )
    affected_inputs = refresh.filter_portfolio(inputs, affected_ids)
    recomputed_df = facts.fact_project_metrics(affected_inputs, has_copies=False)
    return scoring.rescore(upsert(stored_df, checkpoint(recomputed_df), ["project_id"]))
