"""Command-line interface to list and run jobs, run the CSV pipeline, rescore and query."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slipgauge import publishing
from slipgauge.errors import AuditError, InputError
from slipgauge.jobs import JOBS
from slipgauge.operators.reports import project_risk_summary
from slipgauge.risk_model import RiskModel
from slipgauge.session import get_session
from slipgauge.sources.csv_folders import csv_export
from slipgauge.sources.warehouse import Warehouse

# Option parsers, keyed by the job parameter's type annotation. Other types are read as strings.
_OPTION_TYPES = {"int": int, "date": date.fromisoformat}


def rescore(spark: SparkSession, output_dir: str, model_file: str) -> DataFrame:
    """Rescore the stored project fact table with a JSON risk model, and rank the projects."""
    model = RiskModel.from_json(Path(model_file).read_text("utf-8"))
    return project_risk_summary(
        publishing.rescore_stored(Warehouse(spark, output_dir), model)
    )


def query(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a SQL query on an existing warehouse's tables and views, without the source data."""
    publishing.publish_views(Warehouse(spark, warehouse_dir))
    return spark.sql(sql)


_COMMANDS = {
    "run_from_csv": publishing.run_from_csv,
    "rescore": rescore,
    "query": query,
    **JOBS,
}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an option for each job parameter after the session, plus the output options."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print the first rows"
    )
    output.add_argument(
        "--parquet", metavar="FOLDER", help="save the result in a new folder"
    )
    output.add_argument(
        "--csv", metavar="FOLDER", help="save the result in a new folder"
    )


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "slipgauge", description="Schedule-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = _COMMANDS,
) -> int:
    options = vars(_build_parser(jobs).parse_args(argv))
    command, show, parquet, csv = map(
        options.pop, ("command", "show", "parquet", "csv")
    )
    try:
        result = jobs[command](
            SparkSession.getActiveSession() or get_session(), **options
        )
    except (InputError, AuditError) as error:
        print(f"slipgauge: {error}", file=sys.stderr)
        return 1
    if parquet:
        result.write.parquet(parquet)
    elif csv:
        csv_export(result, csv)
    else:
        result.show(show, truncate=False)
    return 0
