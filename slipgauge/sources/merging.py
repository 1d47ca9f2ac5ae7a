"""Upserts into warehouse tables that rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slipgauge.functions.dates import month_number
from slipgauge.operators.skew import build_id_set
from slipgauge.operators.tables import conform_schema
from slipgauge.schemas import Table
from slipgauge.sources.warehouse import Warehouse


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition IDs in ``df``: months, or buckets from a fixed-size set."""
    return [
        partition_id
        for (partition_id,) in df.select(partition_expr).distinct().collect()
    ]


def repartition_for_write(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance rows by output partition. Spark splits partitions too large for one task."""
    return (
        df.withColumn("_part", partition_expr).hint("rebalance", "_part").drop("_part")
    )


def merge_into(
    warehouse: Warehouse, table: Table, changes: DataFrame, basis: dict
) -> DataFrame:
    """Upsert one row per key into a table, update its ``basis``, and return the merged table.

    For a table partitioned by month, a partition is rewritten only if one of its rows is inserted,
    updated or moved to another month. All partitions are published atomically, and the table's
    label is preserved.
    """
    version = warehouse.current(table.name)
    changes = conform_schema(changes, table)
    metadata = {"label": version.label, "basis": version.basis | basis}
    count, min_key, max_key = changes.agg(
        F.count("*"), F.min(table.key), F.max(table.key)
    ).first()
    if not count:
        return warehouse.extend_basis(table.name, basis)
    upsert_keys = build_id_set(changes, table.key, at_most=count)
    if not table.month_column:
        unchanged = upsert_keys.remove(warehouse.read(table.name))
        return warehouse.store(table, unchanged.unionByName(changes), **metadata)

    def read_matched(months: list[int] | None = None) -> DataFrame:
        df = warehouse.read(table.name, months)
        return upsert_keys.keep(df.where(col(table.key).between(min_key, max_key)))

    # Finding the matched rows' months scans two columns and skips files outside the key range.
    month = month_number(table.month_column)
    combined = read_matched(collect_partition_ids(read_matched(), month)).unionByName(
        changes
    )
    affected = collect_partition_ids(
        combined.groupBy(*table.columns).count().where("count = 1"), month
    )
    if not affected:
        return warehouse.extend_basis(table.name, basis)
    unchanged = upsert_keys.remove(warehouse.read(table.name, affected))
    upserts = repartition_for_write(changes.where(month.isin(affected)), month)
    merged = unchanged.unionByName(upserts).select(*table.columns)
    return warehouse.write(
        table.name,
        merged,
        key=table.key,
        part=month,
        replacing=affected,
        check_kept=False,
        **metadata,
    )
