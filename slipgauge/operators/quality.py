"""Data quality checks on the raw inputs. Row counts include duplicates."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, translate, trim, when

from slipgauge import codes
from slipgauge.functions.conditions import first_match
from slipgauge.functions.parsing import parse
from slipgauge.operators.tables import key_violations, union_by_name, without_copies
from slipgauge.schemas import (
    DATE,
    DEPENDENCIES,
    INPUTS,
    ISSUES,
    KEYED_INPUTS,
    TASKS,
    TEXT,
    UPDATES,
    WEATHER,
    Table,
)
from slipgauge.sources.portfolio import Portfolio

# Foreign keys to projects and to tasks, as (table, column) pairs.
_PROJECT_FOREIGN_KEYS = [
    (table, "project_id") for table in (TASKS, UPDATES, ISSUES, WEATHER, DEPENDENCIES)
]
_TASK_FOREIGN_KEYS = [
    (UPDATES, "task_id"),
    (ISSUES, "task_id"),
    (DEPENDENCIES, "predecessor_task_id"),
    (DEPENDENCIES, "successor_task_id"),
]

# The codes that the business rules recognise in each coded column.
KNOWN_CODES = {
    (TASKS, "critical_flag"): (codes.YES, codes.NO),
    (UPDATES, "status_flag"): (codes.IN_PROGRESS, codes.BLOCKED, codes.COMPLETED),
    (UPDATES, "delay_reason_code"): (codes.NO_DELAY, *codes.REASON_CATEGORIES),
    (ISSUES, "issue_type"): (codes.NCR, codes.RFI, codes.SAFETY),
    (ISSUES, "severity"): tuple(codes.ISSUE_SEVERITY_SCORES),
    (ISSUES, "issue_status"): (codes.OPEN, codes.CLOSED),
    (WEATHER, "weather_severity"): tuple(codes.WEATHER_SEVERITY_SCORES),
    (WEATHER, "work_stop_flag"): (codes.YES, codes.NO),
}

_SOURCE_LABEL_COLUMNS = ("table_name", "column_name")


def _source_labels(table: Table, column: str) -> tuple[Column, Column]:
    return lit(table.name).alias("table_name"), lit(column).alias("column_name")


def input_key_violations(portfolio: Portfolio) -> DataFrame:
    """Return the null and duplicate primary keys of every keyed input."""
    return union_by_name(
        key_violations(portfolio[table], table.key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in KEYED_INPUTS
    )


def _check_foreign_keys(
    portfolio: Portfolio,
    foreign_keys: Sequence[tuple[Table, str]],
    parent_df: DataFrame,
) -> DataFrame:
    """Count null, orphaned and cross-project references for each distinct foreign key value.

    ``parent_df`` must have ``target`` and ``owner`` columns. Rows are aggregated before the join,
    so frequent values do not cause skew.
    """
    reference_counts = union_by_name(
        portfolio[table]
        .groupBy(col(column).alias("target"), col("project_id").alias("named_project"))
        .count()
        .select(*_source_labels(table, column), "*")
        for table, column in foreign_keys
    )
    target = col("target")
    row_count = col("count")
    return reference_counts.join(
        parent_df.withColumn("known", lit(True)), "target", "left"
    ).select(
        *_SOURCE_LABEL_COLUMNS,
        row_count.alias("total_rows"),
        when(target.isNull(), row_count).alias("null_rows"),
        when(target.isNotNull() & col("known").isNull(), row_count).alias(
            "unknown_rows"
        ),
        when(col("owner") != col("named_project"), row_count).alias(
            "other_project_rows"
        ),
    )


def broken_references(portfolio: Portfolio) -> DataFrame:
    """Count null, orphaned and cross-project references for each project or task foreign key."""
    projects = portfolio.projects.selectExpr(
        "project_id AS target", "project_id AS owner"
    )
    tasks = portfolio.tasks.selectExpr("task_id AS target", "project_id AS owner")
    labels = (
        struct(*_source_labels(*fk))
        for fk in _PROJECT_FOREIGN_KEYS + _TASK_FOREIGN_KEYS
    )
    results = union_by_name(
        [
            _check_foreign_keys(portfolio, _PROJECT_FOREIGN_KEYS, projects),
            _check_foreign_keys(portfolio, _TASK_FOREIGN_KEYS, tasks),
            # Add a row per foreign key so that empty tables are reported too.
            tasks.sparkSession.tvf.inline(array(*labels)),
        ]
    )
    count_columns = [
        name for name in results.columns if name not in _SOURCE_LABEL_COLUMNS
    ]
    return (
        results.groupBy(*_SOURCE_LABEL_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .fillna(0)
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls, empty strings and literal ``None`` strings per column in a single scan."""

    def build_profile_expr(name: str, is_string: bool) -> str:
        empty_count = f"count_if(`{name}` = '')" if is_string else "0L"
        none_count = f"count_if(`{name}` = '{codes.NO_DELAY}')" if is_string else "0L"
        return (
            f"struct('{name}' AS column_name, count(*) AS total_rows,"
            f" count(*) - count(`{name}`) AS null_rows, {empty_count} AS empty_rows, {none_count} AS none_rows)"
        )

    profile_exprs = ", ".join(
        build_profile_expr(field.name, field.dataType == TEXT) for field in df.schema
    )
    return df.selectExpr(f"inline(array({profile_exprs}))").selectExpr(
        "*", "null_rows + empty_rows + none_rows = total_rows AS all_missing"
    )


def missing_value_profile(portfolio: Portfolio) -> DataFrame:
    """Count the missing values in every column of the six inputs."""
    return union_by_name(
        count_missing_values(portfolio[table]).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in INPUTS
    )


def match_known_code(column: str, known_codes: Sequence[str]) -> Column:
    """Return the matching known code, ignoring case and surrounding spaces, or null if none."""
    # Unlike ``lower``, ``translate`` does not case-fold non-ASCII letters into ASCII ones.
    normalised = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return first_match(
        ((normalised == code.lower(), code) for code in known_codes), None
    )


def find_unknown_codes(
    df: DataFrame, column: str, known_codes: Sequence[str]
) -> DataFrame:
    """Return each value not in ``known_codes`` with its row count and likely intended code."""
    return (
        df.where(~col(column).isin(*known_codes))
        .groupBy(col(column).alias("found_value"))
        .agg(count("*").alias("row_count"))
        .withColumn("likely_code", match_known_code("found_value", known_codes))
    )


def unknown_code_audit(portfolio: Portfolio) -> DataFrame:
    """Return the unknown values in every coded column of the inputs."""
    return union_by_name(
        find_unknown_codes(portfolio[table], column, known_codes).select(
            *_source_labels(table, column), "*"
        )
        for (table, column), known_codes in KNOWN_CODES.items()
    )


def unreadable_finish_dates(updates: DataFrame) -> DataFrame:
    """Return deduplicated reports whose finish date is non-empty but cannot be parsed."""
    raw_date = col("found_value")
    renamed_df = updates.withColumnRenamed("actual_finish_date", "found_value")
    invalid_df = renamed_df.where((raw_date != "") & parse(raw_date, DATE).isNull())
    context_columns = ("task_id", "project_id", "update_date")
    return without_copies(invalid_df, "update_id", *context_columns, "found_value")
