"""Generic table operations: schema enforcement, unions, counts, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, struct, unix_date

from slipgauge.errors import InputError
from slipgauge.functions.parsing import parse
from slipgauge.schemas import DATE, Table


def require_columns(actual_cols: Sequence[str], table: Table) -> None:
    """Raise ``InputError`` if any declared column is missing from ``actual_cols``."""
    missing = [name for name in table.columns if name not in actual_cols]
    if missing:
        raise InputError(f"{table.name} lacks the column(s) {', '.join(missing)}.")


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to their types."""
    require_columns(df.columns, table)
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype.simpleString()}) {name}"
            for name, dtype in table.columns.items()
        )
    )


def clean_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as dates. Values that are not valid YYYY-MM-DD dates become null."""
    return df.withColumns({name: parse(col(name), DATE) for name in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def preview(
    df: DataFrame, n: int = 5, columns: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    first_rows = (df.orderBy(*order_by) if order_by else df).limit(n)
    return first_rows.select(*columns) if columns else first_rows


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of a key column, with their row counts."""
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
        .where("row_count > 1 OR key_value IS NULL")
    )


def is_unique_id(df: DataFrame, key: str) -> bool:
    """Check whether an integer or date column is unique and non-null.

    Consecutive ids are packed into 64-bit masks, which greatly reduces the shuffle for dense ids.
    """
    if df.schema[key].dataType == DATE:
        df = df.withColumn(key, unix_date(key))
    bucket_counts = df.groupBy(shiftright(key, 6)).agg(
        count("*").alias("row_count"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({key} & 63))))").alias("id_count"),
    )
    return not bucket_counts.selectExpr(
        "count_if(row_count IS DISTINCT FROM id_count)"
    ).first()[0]


def without_copies(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate a log table to one row per ``key``, keeping the given columns.

    Rows with the same key are exact duplicates, so a hash aggregate on just the required columns
    is enough. Partial aggregation collapses any number of duplicates before the shuffle.
    """
    return df.select(key, *columns).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a ranking window: each input partition shuffles only one row per
    key, so a skewed key costs no more than any other.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all ``target`` rows whose keys appear in ``changes``, and insert the new rows."""
    return join_null_safe(target, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )
