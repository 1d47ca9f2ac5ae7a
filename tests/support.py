"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType

from slipgauge import Warehouse, schemas
from slipgauge.definitions import build_query
from slipgauge.schemas import Table

SOURCES = (
    *schemas.INPUTS,
    schemas.REVISIONS,
    schemas.DELIVERIES,
    schemas.SCORING_BANDS,
)

# Maps each warehouse table and view to the name of its SQL definition.
DEFINITIONS = {
    "DimProjects": "dim_projects",
    "DimTasks": "dim_tasks",
    "DimDelayReasons": "dim_delay_reasons",
    "FactProjectMetrics": "fact_project_metrics",
    "FactTaskProgress": "fact_task_progress",
    "FactIssues": "fact_issues",
    "FactWeatherImpact": "fact_weather_impact",
    "vw_ProjectRiskSummary": "project_risk_summary",
    "vw_ContractorPerformance": "contractor_performance",
    "vw_LocationRisk": "location_risk",
    "vw_CriticalPathRisk": "critical_path_risk",
}


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from partial rows; dates may be ISO strings and decimals numbers."""

    def coerce_value(name: str, value):
        dtype = table.columns[name]
        if isinstance(dtype, DateType) and isinstance(value, str):
            return date.fromisoformat(value)
        return (
            Decimal(str(value))
            if isinstance(dtype, DecimalType) and value is not None
            else value
        )

    typed_rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_dataframe(
    spark: SparkSession, table: Table, columns: str, *rows: tuple
) -> DataFrame:
    """Create an input DataFrame with the given columns populated and all others null."""
    return spark.createDataFrame(arrow_table(table, make_records(columns, *rows)))


def write_table(data_dir: Path | str, table: Table, rows: list[dict]) -> None:
    pq.write_table(arrow_table(table, rows), f"{data_dir}/{table.name}.parquet")


def write_folder(folder: Path, **rows: list[dict]) -> str:
    """Write every source table to the folder, empty unless rows are passed under its name."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCES:
        write_table(folder, table, rows.get(table.name, []))
    return str(folder)


def read_rows(data_dir: str, table: Table, *columns: str) -> list[dict]:
    path = f"{data_dir}/{table.name}.parquet"
    return pq.read_table(path, columns=list(columns) or None).to_pylist()


def write_deliveries(data_dir, *files):
    """Overwrite the deliveries table from (source table, day of April 2025, CSV text) tuples."""
    rows = (
        (n, table, date(2025, 4, day), text)
        for n, (table, day, text) in enumerate(files)
    )
    columns = "file_id source_table received_date csv_text"
    write_table(data_dir, schemas.DELIVERIES, make_records(columns, *rows))


def read_exported_records(folder: Path) -> list[dict]:
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with each source table registered as a view."""
    with duckdb.connect() as connection:
        for table in SOURCES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run a job's SQL definition in DuckDB and return the rows."""
    return query_duckdb(data_dir, build_query(name)).to_pylist()


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        def sort_key(row: tuple) -> str:
            return repr(
                [value for value in row if not isinstance(value, float | Decimal)]
            )

        return sorted(
            (tuple(r.values() if isinstance(r, dict) else r) for r in rows),
            key=sort_key,
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if len(left) != len(right) or not all(map(values_match, left, right))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql_definition(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that column names, types and rows match the result of a SQL definition."""
    expected = query_duckdb(data_dir, build_query(name))
    schema = to_arrow_schema(actual.schema)
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected.to_pylist())


@contextmanager
def stopped_before_publishing(name: str, times_allowed: int = 0):
    """Let the table publish `times_allowed` times, then inject an error that must fail the job."""
    original_publish, calls = Warehouse.publish, []

    def publish_or_fail(self, table, version):
        calls.append(table)
        if table == name and calls.count(name) > times_allowed:
            raise InterruptedError("stopped for the test")
        original_publish(self, table, version)

    with mock.patch.object(Warehouse, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value):
    """Temporarily set a Spark config. On exit it reverts to the default, not the previous value."""
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)
