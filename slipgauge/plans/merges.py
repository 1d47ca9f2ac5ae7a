"""Jobs that merge revisions and delivered corrections into warehouse tables.

Each job is safe to interrupt and rerun: table updates are atomic and merges are idempotent.
A delivered file is parsed only once, and its rejected records go to ``ImportQuarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from slipgauge import codes, publishing, refreshing
from slipgauge.functions.dates import month_number
from slipgauge.operators import dimensions, refresh, revisions, rollups
from slipgauge.operators.skew import salted_join
from slipgauge.operators.tables import latest_per_key, upsert
from slipgauge.schemas import (
    DIM_PROJECTS,
    FACT_PROJECT_METRICS,
    FACT_TASK_PROGRESS,
    ISSUES,
    KEYED_INPUTS,
    REVISIONS,
    UPDATES,
)
from slipgauge.session import checkpoint, map_concurrently, run_concurrently
from slipgauge.sources.deliveries import DELIVERY_ORDER
from slipgauge.sources.ledger import Ledger
from slipgauge.sources.merging import merge_into
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse

EXTRACT_COUNTS = "ExtractRiskCounts"
RISK_SCORES = "RiskScores"
PROGRESS_MONTHS = "ProgressMonths"
PROGRESS_ARRIVALS = "ProgressArrivals"


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Portfolio, Warehouse]:
    return Portfolio.from_parquet(spark, data_dir, strict=True), Warehouse(
        spark, output_dir
    )


def merge_project_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each project's latest revision into the project dimension and report merge actions."""
    portfolio, warehouse = _open(spark, data_dir, output_dir)
    latest = checkpoint(revisions.latest_revisions(portfolio.revisions))
    merged = publishing.stored_table(portfolio, warehouse, DIM_PROJECTS)
    if warehouse.basis(DIM_PROJECTS.name).get(REVISIONS.name) != portfolio.extract(
        REVISIONS
    ):
        source_versions = {REVISIONS.name: portfolio.extract(REVISIONS)}
        merged = merge_into(
            warehouse, DIM_PROJECTS, dimensions.dim_projects(latest), source_versions
        )
    return (
        merged.select(
            "project_id",
            "project_name",
            "contractor_name",
            "current_project_status",
            "revised_end_date",
            "actual_delay_days",
        )
        .join(revisions.merge_actions(portfolio.projects, latest), "project_id", "left")
        .fillna("unchanged", "merge_action")
    )


def project_schedule_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each project's end date, status and contractor."""
    history = revisions.schedule_history(
        Portfolio.from_parquet(spark, data_dir).revisions
    )
    return Warehouse(spark, output_dir).write("ProjectScheduleHistory", history)


def merge_issue_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered issues into the issue fact, and return it with each row's source file."""
    portfolio, warehouse = _open(spark, data_dir, output_dir)
    merged = refreshing.merge_deliveries(portfolio, warehouse, ISSUES)
    lineage = Ledger(warehouse).rows(ISSUES).select("issue_id", *DELIVERY_ORDER)
    source_files = latest_per_key(lineage, ["issue_id"], DELIVERY_ORDER).select(
        "issue_id", "file_id"
    )
    return merged.join(source_files, "issue_id", "left")


def incremental_progress_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered reports into the progress fact, rewriting only affected month partitions.

    Returns a monthly summary. A delivered report counts as replaced if its id exists in the
    progress log, and as inserted otherwise.
    """
    portfolio, warehouse = _open(spark, data_dir, output_dir)
    refreshing.merge_deliveries(portfolio, warehouse, UPDATES)
    refresh_jobs = [
        lambda: _refresh_progress_months(warehouse),
        lambda: _refresh_progress_arrivals(portfolio, warehouse),
    ]
    return refresh.monthly_load_summary(*run_concurrently(spark, *refresh_jobs))


def _refresh_progress_months(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the monthly counts, recomputing only partitions that have changed."""
    partitions = warehouse.current(FACT_TASK_PROGRESS.name).parts
    processed = warehouse.basis(PROGRESS_MONTHS)
    stale_months = [
        int(month)
        for month in partitions | processed
        if partitions.get(month) != processed.get(month)
    ]
    if processed and not stale_months:
        return warehouse.read(PROGRESS_MONTHS)
    counts = refresh.monthly_counts(
        warehouse.read(FACT_TASK_PROGRESS.name, stale_months)
    )
    if processed:
        is_unchanged = ~month_number("month_start").isin(stale_months)
        counts = counts.union(warehouse.read(PROGRESS_MONTHS).where(is_unchanged))
    return warehouse.write(PROGRESS_MONTHS, counts, basis=partitions)


def _refresh_progress_arrivals(portfolio: Portfolio, warehouse: Warehouse) -> DataFrame:
    """Upsert unprocessed loads into the table of delivered reports and return it."""
    ledger = Ledger(warehouse)
    extract = portfolio.extract(UPDATES)
    is_current = warehouse.is_labelled(PROGRESS_ARRIVALS, extract)
    watermark = warehouse.basis(PROGRESS_ARRIVALS)[UPDATES.name] if is_current else 0
    if watermark == ledger.loads(UPDATES):
        return warehouse.read(PROGRESS_ARRIVALS)
    arrivals = refresh.progress_arrivals(
        ledger.winners(UPDATES, watermark), portfolio.updates
    )
    if watermark:
        arrivals = upsert(
            warehouse.read(PROGRESS_ARRIVALS), checkpoint(arrivals), ["update_id"]
        )
    source_versions = {UPDATES.name: ledger.loads(UPDATES)}
    return warehouse.write(
        PROGRESS_ARRIVALS, arrivals, label=extract, basis=source_versions
    )


def refresh_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore projects affected by delivered files, and return each project's old and new score.

    The logs are fully aggregated only once per input extract. Later refreshes are incremental,
    using the stored counts and the rows affected by deliveries. If the warehouse has a project
    fact table, its star schema is also refreshed so that the reports show the same scores.
    """
    portfolio, warehouse = _open(spark, data_dir, output_dir)
    ledger = Ledger(warehouse)
    extract = portfolio.extract(*KEYED_INPUTS)
    if not warehouse.is_labelled(EXTRACT_COUNTS, extract):
        inputs = (
            portfolio.tasks,
            portfolio.updates,
            portfolio.issues,
            portfolio.weather,
        )
        warehouse.write(EXTRACT_COUNTS, rollups.risk_counts(*inputs), label=extract)
    counts = warehouse.read(EXTRACT_COUNTS)
    baseline_scores = refresh.score_from_counts(portfolio.projects, counts)
    if not warehouse.is_labelled(RISK_SCORES, extract):
        warehouse.write(RISK_SCORES, baseline_scores, label=extract)

    ledger.load(portfolio.deliveries, KEYED_INPUTS)
    source_versions = {table.name: ledger.loads(table) for table in KEYED_INPUTS}
    if warehouse.basis(RISK_SCORES) != source_versions:
        latest_rows = dict(
            zip(KEYED_INPUTS, map_concurrently(spark, ledger.winners, KEYED_INPUTS))
        )
        rescored = checkpoint(refresh.rescore_affected(portfolio, latest_rows, counts))
        # Projects affected only by superseded deliveries revert to their baseline scores.
        merged = upsert(baseline_scores, rescored, ["project_id"])
        warehouse.write(
            RISK_SCORES, merged, key="project_id", label=extract, basis=source_versions
        )
    if warehouse.current(FACT_PROJECT_METRICS.name):
        refreshing.refresh_star(portfolio, warehouse)
        publishing.publish_views(warehouse)
    old_scores = baseline_scores.toDF("project_id", "old_score", "old_category")
    return old_scores.join(warehouse.read(RISK_SCORES), "project_id", "right")


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries for all six inputs into the star schema, then refresh views and exports.

    Returns the project fact enriched from the refreshed views with each project's traffic-light
    indicator, contractor and city mean risk scores, and blocked critical task count.
    """
    portfolio, warehouse = _open(spark, data_dir, output_dir)
    star = refreshing.refresh_star(portfolio, warehouse)
    views = publishing.views_for_export(warehouse)
    versions = " ".join(warehouse.current(name).folder for name in star)
    publishing.export_all(warehouse, star | views, label=versions)

    report = fact = star[FACT_PROJECT_METRICS.name]
    peer_groups = {
        "contractor_avg_risk": ("vw_ContractorPerformance", array("contractor_name")),
        "location_avg_risk": ("vw_LocationRisk", array("state", "city")),
    }
    for name, (view, join_key) in peer_groups.items():
        avg_scores = views[view].select(join_key, "avg_risk_score").toDF("peers", name)
        report = report.withColumn("peers", join_key)
        keyed_fact = fact.withColumn("peers", join_key)
        report = salted_join(
            report, avg_scores, "peers", spread_by="project_id", like=keyed_fact
        )
    blocked = views["vw_CriticalPathRisk"].where(
        col("risk_level") == codes.CRITICAL_RISK
    )
    risk_indicators = views["vw_ProjectRiskSummary"].select(
        "project_id", "risk_indicator"
    )
    return (
        report.join(risk_indicators, "project_id")
        .join(
            rollups.count_per_project(critical_risk_tasks=blocked), "project_id", "left"
        )
        .fillna(0, "critical_risk_tasks")
        .select(*fact.columns, "risk_indicator", *peer_groups, "critical_risk_tasks")
    )
