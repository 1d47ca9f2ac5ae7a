"""A portfolio's raw tables, each loaded lazily with its declared schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from slipgauge import schemas
from slipgauge.operators.tables import conform_schema, require_columns
from slipgauge.schemas import Table
from slipgauge.sources.files import Files, fingerprint


def parquet_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


class Portfolio:
    """Provides input tables to jobs, independent of the underlying source."""

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        fingerprint_fn: Callable[[Table], str] | None = None,
    ):
        self._open = cache(read_table)
        self._identify = fingerprint_fn and cache(fingerprint_fn)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, strict: bool = False
    ) -> Portfolio:
        """Create a portfolio from tables stored as ``<data_dir>/<table name>.parquet``.

        Columns are resolved by name. A missing column fails any job that reads it or, if
        ``strict``, raises ``InputError`` as soon as its table is opened.
        """
        files = Files(spark, str(data_dir))

        def read_table(table: Table) -> DataFrame:
            df = spark.read.schema(table.schema).parquet(parquet_path(data_dir, table))
            file_columns = files.parquet_columns(df)
            if strict:
                require_columns(file_columns, table)
            missing_column_errors = {
                name: raise_error(f"{table.name} lacks the column {name}.").cast(
                    data_type
                )
                for name, data_type in table.columns.items()
                if name not in file_columns
            }
            return (
                df.withColumns(missing_column_errors) if missing_column_errors else df
            )

        return cls(
            read_table,
            lambda table: fingerprint(spark, [parquet_path(data_dir, table)]),
        )

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], label: str | None = None
    ) -> Portfolio:
        """Create a portfolio from DataFrames keyed by table name, versioned by ``label``."""
        fingerprint_fn = (lambda table: label) if label else None
        return cls(
            lambda table: conform_schema(frames[table.name], table), fingerprint_fn
        )

    def extract(self, *tables: Table) -> str | None:
        """Return a fingerprint that changes when any of the tables does, or None if unavailable."""
        return self._identify and ", ".join(map(self._identify, tables))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def projects(self) -> DataFrame:
        return self[schemas.PROJECTS]

    @property
    def tasks(self) -> DataFrame:
        return self[schemas.TASKS]

    @property
    def updates(self) -> DataFrame:
        return self[schemas.UPDATES]

    @property
    def issues(self) -> DataFrame:
        return self[schemas.ISSUES]

    @property
    def weather(self) -> DataFrame:
        return self[schemas.WEATHER]

    @property
    def dependencies(self) -> DataFrame:
        return self[schemas.DEPENDENCIES]

    @property
    def revisions(self) -> DataFrame:
        return self[schemas.REVISIONS]

    @property
    def deliveries(self) -> DataFrame:
        return self[schemas.DELIVERIES]

    @property
    def scoring_bands(self) -> DataFrame:
        return self[schemas.SCORING_BANDS]
