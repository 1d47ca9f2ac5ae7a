"""Run vectorised functions in Spark tasks on Arrow batches of bounded size.

The functions return plain columns in schema order, which are then cast to the declared schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The vectorised functions need tens of bytes of working memory per input byte.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    doc_id = col(id_col).cast("long").alias("doc_id")
    return docs.select(doc_id, sanitise_text(text_col).alias("text"), *extra_cols)


def add_derived_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``source``. No other column leaves the JVM."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def derive_columns(values: pa.Array) -> pa.Array:
        return _to_record_batch(compute(values), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not rerun it for each use of the result.
    udf = arrow_udf(derive_columns, spark_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    unpacked = {name: col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, udf(source)).withColumns(unpacked).drop(temp_col)


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``compute`` and return the resulting rows."""
    _limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(compute, batches), schema)


def map_groups(
    dfs: Sequence[DataFrame], key: str, compute: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Call ``compute`` with each key and its rows in one or two frames. Groups must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(keys: tuple, *tables: pa.Table) -> pa.Table:
        columns = compute(keys[0].as_py(), *map(as_batch, tables))
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    # Re-alias the columns to avoid ambiguous references when one DataFrame derives from the other.
    first, *rest = (df.toDF(*df.columns).groupBy(key) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda k, a, b: process_group(k, a, b), schema
        )
    return first.applyInArrow(lambda k, a: process_group(k, a), schema)


def as_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, first releasing unused Arrow memory because NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()
    return pa.record_batch(list(columns), schema=schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)
