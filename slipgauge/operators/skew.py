"""Size-based plan selection: heavy (skewed) key detection, salted joins and broadcast checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from slipgauge.session import checkpoint

# Session config: a key with more rows than this is split across multiple Spark tasks.
HEAVY_KEY_ROWS = "spark.slipgauge.heavyKeyRows"
_DEFAULT_HEAVY_KEY_ROWS = "100000"

# Expected number of sampled rows for a key at the heavy-key limit; sets the sampling fraction.
_SAMPLED_ROWS_AT_LIMIT = 200

# Maximum number of rows to broadcast, assuming a few numeric columns per row.
_MOST_BROADCAST_ROWS = 1_000_000

# Id bitmap layout: each mask covers 2 ** 6 consecutive ids, and each row of masks covers 2 ** 8.
_MASK_BITS = 6
_ID_RANGE_BITS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HeavyKeys:
    """The heavy values of ``key``. ``pieces`` maps each value's hash to its number of splits."""

    key: str
    pieces: DataFrame

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the split count ``_pieces`` (1 for light keys) without shuffling the rows."""
        hashed = rows.withColumn("_key_hash", xxhash64(self.key))
        joined = hashed.join(broadcast(self.pieces), "_key_hash", "left")
        return joined.select(
            *rows.columns, coalesce("_pieces", lit(1)).alias("_pieces")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into light-key and heavy-key DataFrames, in that order."""
        tagged = self.with_pieces(rows)
        light_rows = tagged.where("_pieces = 1")
        heavy_rows = tagged.where("_pieces > 1")
        return light_rows.drop("_pieces"), heavy_rows.drop("_pieces")


def find_heavy_keys(
    rows: DataFrame, key: str, limit: int | None = None
) -> HeavyKeys | None:
    """Return the values of ``key``, including null, with more than ``limit`` rows, or None.

    The result only selects between plans with identical, complete output. Counts can therefore be
    sampled, as Spark does for range partition bounds, and ``rows`` may be a cheap proxy for the
    data. Each split holds at least a millionth of all heavy rows, since a smaller key causes no
    meaningful skew. This keeps the set of heavy keys small enough to broadcast.
    """
    limit = limit or int(
        rows.sparkSession.conf.get(HEAVY_KEY_ROWS, _DEFAULT_HEAVY_KEY_ROWS)
    )
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample = rows.select(key).sample(fraction, seed=0)
    key_counts = sample.groupBy(xxhash64(key).alias("_key_hash")).count()
    heavy_total = (
        key_counts.where(col("count") > limit * fraction).agg(F.sum("count")).first()[0]
    )
    if not heavy_total:
        return None
    num_splits = ceil(
        col("count") / max(limit * fraction, heavy_total / _MOST_BROADCAST_ROWS)
    )
    key_splits = key_counts.select("_key_hash", num_splits.alias("_pieces"))
    return HeavyKeys(key, checkpoint(key_splits.where("_pieces > 1")))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` with few rows per key, salting heavy keys.

    Rows with a heavy key are salted by a hash of ``spread_by`` and their lookup rows are replicated
    per salt; other keys join as usual. Heavy keys are detected from ``like`` if it is given.
    """
    heavy_keys = find_heavy_keys(rows if like is None else like, key)
    if heavy_keys is None:
        return rows.join(lookup, key, how)
    num_salts = least("_pieces", lit(4 * shuffle_partitions(rows.sparkSession)))
    lookup = lookup.withColumn(
        key, col(key).try_cast(rows.schema[key].dataType.simpleString())
    )
    return _join_on_salt(
        *map(heavy_keys.with_pieces, (rows, lookup)), key, spread_by, num_salts, how
    )


def uniform_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on a low-cardinality key, salting every value across all shuffle partitions."""
    num_salts = lit(shuffle_partitions(rows.sparkSession))
    return _join_on_salt(rows, lookup, key, spread_by, num_salts, "inner")


def _join_on_salt(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    num_salts: Column,
    how: str,
) -> DataFrame:
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_pieces")


def broadcast_if_small(ids: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise use a shuffle join.

    Triggers a count unless the caller passes ``at_most``, an upper bound on the row count.
    """
    return broadcast(ids) if is_broadcastable(ids, at_most) else ids


def is_broadcastable(ids: DataFrame, at_most: int | None = None) -> bool:
    """Check whether ``broadcast_if_small`` would broadcast this DataFrame."""
    return (ids.count() if at_most is None else at_most) <= _MOST_BROADCAST_ROWS


@dataclass(frozen=True)
class IdSet:
    """A set of ids for filtering a table with a semi or anti join; see ``build_id_set``."""

    members: DataFrame
    match: Column | str

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.members, self.match, "left_semi")

    def remove(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.members, self.match, "left_anti")


def build_id_set(rows: DataFrame, key: str, at_most: int | None = None) -> IdSet:
    """Build an ``IdSet`` from the integer column ``key`` to filter a large table without a shuffle.

    If there are too many ids to broadcast, they are packed into an exact bitmap. Filtering falls
    back to a shuffle join only if the ids are so sparse that the bitmap is also too large.
    """
    ids = rows.select(key)
    if is_broadcastable(ids, at_most):
        return IdSet(broadcast(ids), key)
    bucket = shiftright(key, _ID_RANGE_BITS)
    num_masks = 1 << (_ID_RANGE_BITS - _MASK_BITS)
    mask_idx = pmod(shiftright(key, _MASK_BITS), num_masks).cast("int")
    bit = expr(f"shiftleft(1L, int({key} & 63))")
    masks = array(
        *(bit_or(when(mask_idx == i, bit).otherwise(0)) for i in range(num_masks))
    )
    bitmap = checkpoint(ids.groupBy(bucket.alias("_run")).agg(masks.alias("_masks")))
    if not is_broadcastable(bitmap):
        return IdSet(ids, key)
    is_set = get("_masks", mask_idx).bitwiseAND(bit) != 0
    return IdSet(broadcast(bitmap), (bucket == col("_run")) & is_set)
