"""Jobs that clean and standardise the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.operators import cleaning
from slipgauge.operators.cleaning import REPAIR_COUNT_COLUMNS
from slipgauge.operators.scoring import scored_projects
from slipgauge.operators.tables import union_by_name
from slipgauge.schemas import INPUTS, ISSUES, PROJECTS, TASKS, UPDATES, WEATHER, Table
from slipgauge.session import map_concurrently
from slipgauge.sources.portfolio import Portfolio, parquet_path
from slipgauge.sources.warehouse import Version, Warehouse

CLEAN_INPUTS = "CleanInputs"

_LOGS = (UPDATES, ISSUES, WEATHER)


def contractor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each contractor's name variants, choose a canonical name, and flag typos."""
    return cleaning.contractor_name_variants(
        Portfolio.from_parquet(spark, data_dir).projects
    )


def clean_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six inputs with cleaned codes, names and dates, and return old and new scores.

    The tables are published together as a data folder, at ``Warehouse.location("CleanInputs")``.
    """
    raw = Portfolio.from_parquet(spark, data_dir, strict=True)
    warehouse = Warehouse(spark, output_dir)
    version = warehouse.draft(CLEAN_INPUTS)
    folder = warehouse.path(CLEAN_INPUTS, version)

    def write_clean_table(table: Table) -> None:
        df = (
            cleaning.standardise_contractor_names(raw.projects)
            if table is PROJECTS
            else raw[table]
        )
        df = df.distinct() if table in _LOGS else df
        cleaning.repair_rows(df, table).write.parquet(parquet_path(folder, table))

    map_concurrently(spark, write_clean_table, INPUTS)
    warehouse.publish(CLEAN_INPUTS, Version(version))

    repairs = union_by_name(
        cleaning.find_repaired_rows(raw[table], table) for table in (TASKS, *_LOGS)
    )
    repair_counts = repairs.groupBy("project_id").agg(
        *(F.sum(c).alias(c) for c in REPAIR_COUNT_COLUMNS)
    )
    score_cols = ("risk_score", "risk_category")
    old_score_cols = ("old_score", "old_category")
    old_scores = (
        scored_projects(raw)
        .select("project_id", *score_cols)
        .toDF("project_id", *old_score_cols)
    )
    return (
        scored_projects(Portfolio.from_parquet(spark, folder))
        .join(old_scores, "project_id")
        .join(repair_counts, "project_id", "left")
        .fillna(0, REPAIR_COUNT_COLUMNS)
        .select(
            "project_id",
            "contractor_name",
            *REPAIR_COUNT_COLUMNS,
            *old_score_cols,
            *score_cols,
        )
    )
