"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are ordered by digest, which also shuffles
the corpus. Binary search finds the smallest capacity at which greedy packing fits the shard count.
Only a histogram of digest ranges is collected to the driver, and a range is subdivided whenever a
shard boundary falls inside it. The histogram therefore grows with the number of shards and the
logarithm of the corpus size, while the resulting capacity is still exactly optimal.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, substring

from slipgauge.functions.conditions import first_match
from slipgauge.llm.batches import add_derived_columns, sanitise_text
from slipgauge.operators.ordered import add_surrogate_keys
from slipgauge.session import checkpoint

# A range splits into 256 subranges, or into individual groups if it has at most _LISTED_GROUPS.
_OPENED_DIGITS, _DIGEST_DIGITS = 2, 64
_LISTED_GROUPS = 2048


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``carry`` columns, ``size``, ``shard`` and gapless per-shard ``slot``.

    The size is the text's UTF-8 byte length plus one, and null text is treated as empty. Identical
    texts get consecutive slots ordered by id, nulls first; duplicate rows each get a slot. A text or
    group larger than the average shard enlarges its shard, and a shard is empty only if there are
    fewer groups than shards. Output columns replace ``carry`` columns of the same name. Empty input
    yields empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive.")
    text = sanitise_text(text_col)
    hashed_df = checkpoint(
        docs.select(
            sha2(text, 256).alias("digest"),
            col(id_col).alias("id"),
            (octet_length(text).cast("long") + 1).alias("size"),
            struct(*dict.fromkeys([id_col, *carry])).alias("carried"),
        )
    )
    agg_exprs = F.sum("size").alias("size"), count("*").alias("rows")
    shard_starts = np.array(
        _find_shard_boundaries(
            checkpoint(hashed_df.groupBy("digest").agg(*agg_exprs)), num_shards
        )
    )

    def get_shard_and_slot(row_numbers: pa.Array) -> list[np.ndarray]:
        row_idx = row_numbers.to_numpy() - 1
        shard = np.searchsorted(shard_starts, row_idx, "right") - 1
        return [shard, row_idx - shard_starts[shard]]

    numbered_df = add_surrogate_keys(hashed_df, ["digest", "id"], "number")
    sharded_df = add_derived_columns(
        numbered_df, col("number"), get_shard_and_slot, "shard int, slot long"
    )
    result = col("carried")
    for name in ("size", "shard", "slot"):
        result = result.withField(name, col(name))
    return sharded_df.select(result.alias("result")).select("result.*")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write all columns as Parquet to ``<path>/shard=N``.

    ``path`` must not already exist. A large shard is written by multiple tasks.
    """
    sharded_df = assign_shards(docs, num_shards, docs.columns, id_col, text_col)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class DigestRange(NamedTuple):
    """Aggregate totals for the groups whose digests start with ``prefix``."""

    prefix: str
    size: int
    rows: int
    groups: int


class RangeHistogram:
    """Histogram of sorted digest ranges. Multi-group ranges are assumed splittable at any byte."""

    def __init__(self, ranges: Iterable[DigestRange]):
        self.ranges = sorted(ranges)
        self._bounds = list(
            accumulate((digest_range.size for digest_range in self.ranges), initial=0)
        )
        self._rows = list(
            accumulate((digest_range.rows for digest_range in self.ranges), initial=0)
        )
        self._total = self._bounds[-1]

    def least_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self._greedy_ends(capacity, num_shards)[-1] == self._total

        return bisect_left(range(self._total + 1), True, key=is_feasible)

    def plan(self, num_shards: int) -> tuple[list[int], set[DigestRange]]:
        """Return each shard's first row index and the ranges to split before the plan is exact.

        Where the minimum capacity allows, each boundary is chosen to divide the remaining data most
        evenly. Purely greedy packing would leave the last shards empty when one group is very large.
        """
        capacity = self.least_capacity(num_shards)
        earliest_splits = [self._total]
        for _ in range(num_shards - 1):
            earliest_splits.append(self._cut_from(earliest_splits[-1] - capacity))
        splits = [0]
        for remaining in range(num_shards - 1, 0, -1):
            start = splits[-1]
            target = start + (self._total - start) // (remaining + 1)
            nearest = min(
                self._cut_until(target),
                self._cut_from(target),
                key=lambda x: abs(x - target),
            )
            candidate = min(nearest, self._bounds[max(len(self.ranges) - remaining, 0)])
            lower_bound = max(earliest_splits[remaining], self._cut_from(start + 1))
            splits.append(
                min(max(candidate, lower_bound), self._cut_until(start + capacity))
            )
        used_offsets = [
            *self._greedy_ends(capacity, num_shards),
            *earliest_splits,
            *splits,
        ]
        ranges_to_split = {self._range_around(offset) for offset in used_offsets} - {
            None
        }
        return [
            self._rows[bisect_left(self._bounds, split)] for split in splits
        ], ranges_to_split

    def _greedy_ends(self, capacity: int, num_shards: int) -> list[int]:
        ends = [0]
        for _ in range(num_shards):
            ends.append(self._cut_until(ends[-1] + capacity))
        return ends

    def _range_around(self, offset: int) -> DigestRange | None:
        index = bisect_right(self._bounds, offset) - 1
        is_interior = 0 < offset < self._total and self._bounds[index] != offset
        return self.ranges[index] if is_interior else None

    def _cut_until(self, offset: int) -> int:
        """Return the last valid split point at or before ``offset``."""
        enclosing_range = self._range_around(offset)
        if enclosing_range and enclosing_range.groups > 1:
            return offset
        return self._bounds[bisect_right(self._bounds, offset) - 1]

    def _cut_from(self, offset: int) -> int:
        """Return the first valid split point at or after ``offset``, capped at the total size."""
        enclosing_range = self._range_around(offset)
        if enclosing_range and enclosing_range.groups > 1:
            return offset
        return self._bounds[bisect_left(self._bounds, min(offset, self._total))]


def _find_shard_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Refine the histogram until every split point the plan uses falls between two groups."""
    root_range = DigestRange(prefix="", size=0, rows=0, groups=sys.maxsize)
    ranges, ranges_to_split = set(), {root_range}
    while ranges_to_split:
        ranges = ranges - ranges_to_split | _split_ranges(groups, ranges_to_split)
        shard_starts, ranges_to_split = RangeHistogram(ranges).plan(num_shards)
    return shard_starts


def _split_ranges(groups: DataFrame, ranges: Iterable[DigestRange]) -> set[DigestRange]:
    prefixes_by_length = defaultdict(list)
    for digest_range in ranges:
        prefix_len = len(digest_range.prefix)
        child_len = (
            _DIGEST_DIGITS
            if digest_range.groups <= _LISTED_GROUPS
            else prefix_len + _OPENED_DIGITS
        )
        prefixes_by_length[prefix_len, child_len].append(digest_range.prefix)
    cases = [
        (
            substring("digest", 1, prefix_len).isin(prefixes),
            substring("digest", 1, child_len),
        )
        for (prefix_len, child_len), prefixes in prefixes_by_length.items()
    ]
    matched_df = groups.withColumn("prefix", first_match(cases, None)).where(
        "prefix IS NOT NULL"
    )
    totals_df = matched_df.groupBy("prefix").agg(
        F.sum("size"), F.sum("rows"), count("*")
    )
    return {DigestRange(*row) for row in totals_df.collect()}
