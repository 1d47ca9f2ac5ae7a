"""Exact and approximate per-group quantiles that avoid collecting a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, expr, floor, percentile_approx

from slipgauge.operators.ordered import apply_block_windows, preceding_sum
from slipgauge.operators.skew import uniform_salted_join
from slipgauge.session import checkpoint

# Log-scale bucketing: values within about 0.1% of each other share a block, at any magnitude.
_BLOCKS_PER_LOG_UNIT = 1024

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def quantile_name(percent: int) -> str:
    """Return the column name for a quantile, such as ``p05``."""
    return f"p{percent:02d}"


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``value_count`` and linearly interpolated quantiles per key with non-null values.

    Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This
    instead ranks the distinct values block by block and keeps only those around each quantile.
    """
    numeric_value = col(value_col).cast("double").alias("value")
    histogram = checkpoint(
        df.dropna(subset=value_col).groupBy(key, numeric_value).count()
    )
    bucketed = histogram.withColumn(
        "block", floor(asinh("value") * _BLOCKS_PER_LOG_UNIT)
    )
    window_aggs = {"smaller": preceding_sum(col("count"))}
    ranked = apply_block_windows(bucketed, key, ["value"], ["block"], window_aggs)
    group_sizes = histogram.groupBy(key).agg(F.sum("count").alias("value_count"))

    def get_value_at_rank(rank: str) -> Column:
        return expr(
            f"max(if({rank} BETWEEN smaller AND smaller + count - 1, value, NULL))"
        )

    def interpolate_quantile(percent: int) -> Column:
        scaled_rank = f"(value_count - 1) * {percent:d}"
        lower = get_value_at_rank(f"{scaled_rank} div 100")
        upper = get_value_at_rank(f"({scaled_rank} + 99) div 100")
        fraction = expr(f"{scaled_rank} % 100 / 100")
        return (lower + (upper - lower) * fraction).alias(quantile_name(percent))

    joined = uniform_salted_join(ranked, group_sizes, key, spread_by="value")
    return joined.groupBy(key, "value_count").agg(*map(interpolate_quantile, percents))


def estimated_quantiles(value_col: str, percents: Sequence[int]) -> list[Column]:
    """Build aggregates for an exact ``value_count`` and quantiles from a small mergeable sketch."""
    fractions = [percent / 100 for percent in percents]
    sketch = percentile_approx(
        col(value_col).cast("double"), fractions, _SKETCH_ACCURACY
    )
    return [
        count(value_col).alias("value_count"),
        *(
            sketch[index].alias(quantile_name(percent))
            for index, percent in enumerate(percents)
        ),
    ]
