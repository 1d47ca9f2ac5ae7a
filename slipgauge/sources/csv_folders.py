"""CSV table I/O. Format: UTF-8, a header per file, ISO dates, doubled quotes and NULL for null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_count,
    when,
)

from slipgauge.errors import AuditError, InputError
from slipgauge.functions.parsing import NULL_TEXT, is_blank, parse
from slipgauge.operators.tables import require_columns
from slipgauge.schemas import TEXT, Table
from slipgauge.sources.files import Files

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable, so cap the size of each exported file.
_RECORDS_PER_FILE = 1_000_000

# Session config: tables above this row count (too large for a spreadsheet anyway) are gzipped.
PLAIN_CSV_ROWS = "spark.slipgauge.plainCsvRows"
_DEFAULT_PLAIN_CSV_ROWS = "1048575"


def find_csv(spark: SparkSession, input_dir: str, table: Table) -> str:
    """Locate the ``<table name>`` directory or the ``<table name>.csv`` file in ``input_dir``."""
    stem = f"{str(input_dir).rstrip('/')}/{table.name}"
    fs = Files(spark, stem)
    for path in (stem, f"{stem}.csv"):
        if any(not name.startswith(("_", ".")) for name in fs.names(path)):
            return path
    raise InputError(
        f"The input {table.name} is missing: found no {stem}/ and no {stem}.csv."
    )


def csv_ingest(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or directory into the table's schema, matching columns by header name.

    Extra columns are ignored. A missing required column raises ``InputError`` immediately. Invalid
    values, wrong field counts or mismatched headers fail the read instead of losing data.
    """
    reader = spark.read.options(**_DIALECT, enforceSchema=False, mode="FAILFAST")
    raw_df = reader.csv(path, multiLine=not _is_splittable(spark, path))
    renames = {
        old: new for old, new in table.aliases.items() if new not in raw_df.columns
    }
    defaults = {
        name: lit(NULL_TEXT) for name in table.optional if name not in raw_df.columns
    }
    raw_df = raw_df.withColumnsRenamed(renames).withColumns(defaults)
    require_columns(raw_df.columns, table)
    return raw_df.select(
        *(_parse_column(table, name).alias(name) for name in table.columns)
    )


def _is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether files can be split across tasks, which gzip and quoted line breaks prevent."""
    lines = spark.read.text(path)
    quote_count = regexp_count("value", lit('"'))
    if all(file.endswith(".gz") for file in lines.inputFiles()):
        return False
    return lines.where(quote_count % 2 == 1).isEmpty()


def _parse_column(table: Table, name: str) -> Column:
    field, dtype = col(name), table.columns[name]
    if dtype == TEXT:
        # Spark reads an empty field as null, but this format treats it as an empty string.
        return nullif(coalesce(field, lit("")), lit(NULL_TEXT))
    error_message = concat(
        lit(f"{table.name}.{name} is not a {dtype.simpleString()}: "), field
    )
    return when(
        ~is_blank(field), coalesce(parse(field, dtype), raise_error(error_message))
    )


def csv_export(df: DataFrame, path: str, row_count: int | None = None) -> None:
    """Write ``df`` to a new CSV directory, gzipped if ``row_count`` is over the session's limit."""
    limit = int(df.sparkSession.conf.get(PLAIN_CSV_ROWS, _DEFAULT_PLAIN_CSV_ROWS))
    compression = "gzip" if row_count and row_count > limit else None
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(path, nullValue=NULL_TEXT, emptyValue="", compression=compression)


def check_export(df: DataFrame, path: str, row_count: int | None = None) -> None:
    """Raise ``AuditError`` if the exported record count differs from the source row count."""
    reader = df.sparkSession.read.options(**_DIALECT, multiLine=True)
    actual = reader.schema(df.schema).csv(path).count()
    expected = df.count() if row_count is None else row_count
    if actual != expected:
        raise AuditError(f"{path} holds {actual} records instead of {expected}.")
