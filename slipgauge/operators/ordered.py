"""Skew-resistant window calculations over the ordered rows of a key.

A standard window sends all rows of a key to one Spark task. Here, heavy keys are split into
consecutive blocks. Each block is windowed independently and aggregated to one summary row; a window
over the summaries then supplies each block with the values from preceding and following blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from slipgauge.operators.skew import HeavyKeys
from slipgauge.operators.tables import join_null_safe, union_by_name
from slipgauge.session import checkpoint

# Ids within a block differ only in this many low bits, capping a block at about a million rows.
_BLOCK_ID_BITS = 20

# ``monotonically_increasing_id`` stores a row's position in its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be evaluated block by block.

    ``within`` applies the window function inside a block, ``summarise`` aggregates a block to one
    value, and ``combine`` merges the within-block result with the cross-block result.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value: Column) -> WindowCalculation:
    """Find the last non-null value before the current row. Pass a struct to include nulls."""
    return WindowCalculation(
        value,
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        coalesce,
    )


def next_value(value: Column) -> WindowCalculation:
    """Find the next row's value, or null for the last row. ``value`` must never be null."""
    return WindowCalculation(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def preceding_sum(value: Column) -> WindowCalculation:
    """Sum ``value`` over all preceding rows, giving 0 for the first row."""
    return WindowCalculation(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        lambda column, sort_key: F.sum(column),
        lambda within_block, cross_block: within_block + cross_block,
    )


def apply_block_windows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block_by: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
) -> DataFrame:
    """Add one column per calculation, windowing each block of a key separately.

    ``block_by`` lists the columns, coarsest first, that split the sort order into contiguous
    ranges.
    """

    def evaluate_level(
        level_df: DataFrame, order_by: Sequence[str], block_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(key, *block_by).orderBy(*order_by)
        within_block = level_df.withColumns(
            {
                name: calc.within(col(name), window)
                for name, calc in calculations.items()
            }
        )
        if not block_by:
            return within_block
        sort_key = struct(*order_by)
        summaries = level_df.groupBy(key, *block_by).agg(
            *(
                calc.summarise(col(name), sort_key).alias(name)
                for name, calc in calculations.items()
            )
        )
        cross_block = evaluate_level(summaries, block_by, block_by[:-1]).select(
            key, *block_by, struct(*calculations).alias("_outside")
        )
        combined_exprs = {
            name: calc.combine(col(name), col(f"_outside.{name}"))
            for name, calc in calculations.items()
        }
        joined = join_null_safe(within_block, cross_block, [key, *block_by], "inner")
        return joined.withColumns(combined_exprs).drop("_outside")

    values_df = df.withColumns(
        {name: calc.value for name, calc in calculations.items()}
    )
    return evaluate_level(values_df, order_by, block_by)


def apply_windows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
    heavy_keys: HeavyKeys | None,
) -> DataFrame:
    """Deduplicate and add one column per calculation over each key's rows, sorted by ``order_by``.

    ``order_by`` must start with a date and end with a row id. ``heavy_keys`` comes from
    ``find_heavy_keys``. Regular keys need a single sort; heavy keys are split into blocks by day
    and id range.
    """
    sort_key = struct(*order_by)
    is_duplicate = sort_key.eqNullSafe(
        lag(sort_key).over(Window.partitionBy(key).orderBy(*order_by))
    )
    regular_df, heavy_df = heavy_keys.split(df) if heavy_keys else (df, None)
    regular_df = (
        regular_df.withColumn("_is_copy", is_duplicate)
        .where("NOT _is_copy")
        .drop("_is_copy")
    )
    windowed_df = apply_block_windows(regular_df, key, order_by, [], calculations)
    if heavy_keys is None:
        return windowed_df
    *leading_columns, row_id = order_by
    blocks_df = checkpoint(heavy_df.distinct())
    blocks_df = blocks_df.withColumn("_id_range", shiftright(row_id, _BLOCK_ID_BITS))
    blocks_df = apply_block_windows(
        blocks_df, key, order_by, [*leading_columns, "_id_range"], calculations
    )
    return windowed_df.unionByName(blocks_df.drop("_id_range"))


def as_of_join(
    lookups: DataFrame, states: DataFrame, key: str, heavy_keys: HeavyKeys | None
) -> DataFrame:
    """Join each lookup row to its key's ``state`` as of the lookup's ``day``.

    Both inputs must have ``key``, ``day`` and ``row_id``. The match is the latest row of ``states``
    on or before that day, with ties broken by the highest id. A null key or day never matches. The
    inputs are unioned into one timeline, which avoids the row explosion of a range join.
    """
    timeline = union_by_name(
        [
            lookups.withColumn("_is_probe", lit(True)),
            states.dropna(subset=[key, "day"]).withColumn("_is_probe", lit(False)),
        ]
    )
    calculations = {"state": previous_value(col("state"))}
    windowed_df = apply_windows(
        timeline, key, ["day", "_is_probe", "row_id"], calculations, heavy_keys
    )
    return windowed_df.where("_is_probe").drop("_is_probe")


def add_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], key_column: str
) -> DataFrame:
    """Prepend a gapless surrogate key column starting at 1.

    Rows are sorted across partitions, and only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    position = col("_id") % (1 << _POSITION_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    surrogate_key = get(lit(list(offsets)), partition_id) + position
    return sorted_df.select(surrogate_key.alias(key_column), *df.columns)
