"""Parsing and validation of CSV files delivered by site offices, stored one file per table row.

Spark's CSV reader cannot read from a column, apply a separate header per file or number records.
Files are therefore split into records and fields with regular expressions, and every record is
either accepted or tagged with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from slipgauge.functions.conditions import first_match, map_codes
from slipgauge.functions.parsing import NULL_TEXT, is_blank, parse
from slipgauge.schemas import INPUTS, TEXT, Table
from slipgauge.session import checkpoint

# CSV syntax. Possessive quantifiers avoid backtracking on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Records are repartitioned in chunks of this size so that large files do not cause skew.
_RECORDS_PER_CHUNK = 1000

# Sort order that sets precedence between delivered records: last write wins.
DELIVERY_ORDER = ("received_date", "file_id", "record_no")


def filter_files_for_tables(
    deliveries: DataFrame, tables: Sequence[Table] = INPUTS
) -> DataFrame:
    """Return the delivered files whose ``source_table`` is one of ``tables``."""
    return deliveries.where(col("source_table").isin([table.name for table in tables]))


def read_records(deliveries: DataFrame, tables: Sequence[Table] = INPUTS) -> DataFrame:
    """Parse and validate the files for the given tables, and checkpoint one row per record.

    ``values`` holds the record's raw strings in its table's column order. ``reason`` is null for an
    accepted record, otherwise the first of ``field_count``, ``missing_key`` and ``bad_value`` that
    applies; ``column_name`` is then the invalid column and ``record_text`` the original record.
    """

    def lookup_by_table(getter: Callable[[Table], object]) -> Column:
        return map_codes("source_table", {t.name: lit(getter(t)) for t in tables}, None)

    column_names = lookup_by_table(lambda table: list(table.columns))
    type_names = lookup_by_table(
        lambda table: [dtype.simpleString() for dtype in table.columns.values()]
    )
    key = lookup_by_table(lambda table: table.key)
    non_string_types = {
        dtype for table in tables for dtype in table.columns.values()
    } - {TEXT}

    def is_invalid(value: Column, type_name: Column) -> Column:
        cases = [
            (type_name == dtype.simpleString(), parse(value, dtype).isNull())
            for dtype in non_string_types
        ]
        return first_match([(is_blank(value), False), *cases], False)

    records = _align_records_by_header(
        filter_files_for_tables(deliveries, tables), column_names
    ).withColumns(
        {
            "key_text": get(
                "values", array_position(column_names, key).cast("int") - 1
            ),
            "first_bad": array_position(
                zip_with("values", type_names, is_invalid), True
            ).cast("int"),
        }
    )
    reason = first_match(
        [
            (~col("complete"), "field_count"),
            (key.isNotNull() & is_blank(col("key_text")), "missing_key"),
            (col("first_bad") > 0, "bad_value"),
        ],
        None,
    )
    column_by_reason = {
        "missing_key": key,
        "bad_value": get(column_names, col("first_bad") - 1),
    }
    return checkpoint(
        records.withColumn("reason", reason).select(
            "source_table",
            *DELIVERY_ORDER,
            "values",
            "reason",
            map_codes("reason", column_by_reason, None).alias("column_name"),
            when(col("reason").isNotNull(), col("record_text")).alias("record_text"),
        )
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, unquote)


def _align_records_by_header(files: DataFrame, column_names: Column) -> DataFrame:
    """Explode files into one row per record, reordering fields by header to ``column_names``."""
    metadata_cols = ("source_table", "received_date", "file_id")
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    parsed_files = (
        files.select(
            *metadata_cols, regexp_extract_all(text, lit(_RECORD), 0).alias("records")
        )
        .withColumn("header", _split_fields(get("records", 0)))
        .select(
            *metadata_cols,
            "records",
            size("header").alias("width"),
            transform(
                column_names, lambda name: array_position("header", name) - 1
            ).alias("places"),
        )
    )
    numbered_records = posexplode_outer("records").alias("record_no", "record_text")
    return (
        parsed_files.select(*metadata_cols, "width", "places", numbered_records)
        .where("record_no > 0")
        .repartition("file_id", floor(col("record_no") / _RECORDS_PER_CHUNK))
        .withColumn("fields", _split_fields(col("record_text")))
        .select(
            *metadata_cols,
            col("record_no").cast("bigint"),
            "record_text",
            (size("fields") == col("width")).alias("complete"),
            transform("places", lambda index: get("fields", index.cast("int"))).alias(
                "values"
            ),
        )
    )


def accepted_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return a table's accepted records cast to its schema, with the ``DELIVERY_ORDER`` columns."""
    cast_exprs = (
        f"try_cast(nullif(values[{index}], '{NULL_TEXT}') AS {dtype.simpleString()}) AS {name}"
        for index, (name, dtype) in enumerate(table.columns.items())
    )
    accepted_df = records.where(
        (col("source_table") == table.name) & col("reason").isNull()
    )
    return accepted_df.selectExpr(*DELIVERY_ORDER, *cast_exprs)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with the details a site office needs to correct them."""
    return records.where("reason IS NOT NULL").select(
        "file_id", "record_no", "source_table", "reason", "column_name", "record_text"
    )


def file_summary(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count loaded and rejected records per file, including files with no records."""
    counts = records.groupBy("file_id").agg(
        count_if(col("reason").isNull()).alias("loaded_records"),
        count("reason").alias("rejected_records"),
    )
    return (
        files.select("file_id", "source_table")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
