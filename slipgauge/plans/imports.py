"""Jobs that ingest delivered CSV files into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipgauge.schemas import INPUTS, UPDATES
from slipgauge.sources import deliveries
from slipgauge.sources.ledger import Ledger
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse


def csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new files into ``delivered_<input>`` tables and return a load report for all files."""
    files = Portfolio.from_parquet(spark, data_dir).deliveries
    return Ledger(Warehouse(spark, output_dir)).load(files, INPUTS)


def csv_import_progress_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all delivered progress reports as typed rows with source file and record lineage."""
    records = deliveries.read_records(
        Portfolio.from_parquet(spark, data_dir).deliveries, [UPDATES]
    )
    accepted = deliveries.accepted_rows(records, UPDATES).drop("received_date")
    return Warehouse(spark, output_dir).write("DeliveredProgress", accepted)


def csv_import_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected records with their raw text, and return them without that column."""
    records = deliveries.read_records(
        Portfolio.from_parquet(spark, data_dir).deliveries
    )
    rejected = deliveries.rejected_records(records)
    return (
        Warehouse(spark, output_dir)
        .write("RejectedRecords", rejected)
        .drop("record_text")
    )
