"""Pairwise comparison within hash buckets of any size, and clustering of the matches.

Each item is first compared with its centre, the item with the most candidates among those it shares
a bucket with. Items that match form that centre's group (``family``), so a large set of
near-duplicates costs one comparison per item. All cross-group pairs in a bucket are then compared,
so no candidate is missed. To distribute that work, buckets are split into blocks and each task
receives tiles (pairs of blocks). Candidate pairs are only materialised as index arrays inside a
task, one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from slipgauge.graph.components import connected_components
from slipgauge.llm.batches import map_partitions
from slipgauge.llm.ragged import mark_run_starts, ranges, run_offsets, chunk_by_size
from slipgauge.operators.skew import salted_join
from slipgauge.session import checkpoint

Pairs = tuple[np.ndarray, np.ndarray]

_TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")
_PAIRS_PER_CHUNK = 1 << 13


@dataclass(frozen=True)
class Buckets:
    """The entries of buckets with more than one member, and the candidate items they refer to.

    A candidate's ``company`` column is the total size of its shared buckets.
    """

    members: DataFrame
    candidates: DataFrame

    @classmethod
    def of(cls, items: DataFrame, entries: DataFrame) -> Buckets:
        """Build from ``items`` (one row per ``id``) and ``entries`` (``bucket`` per ``table``)."""
        sizes = (
            entries.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
        )
        members = checkpoint(
            salted_join(entries, checkpoint(sizes), "bucket", spread_by="id")
        )
        candidate_counts = members.groupBy("id").agg(F.sum("size").alias("company"))
        return cls(members, checkpoint(items.join(candidate_counts, "id")))

    def with_centres(self, least_company: int = 0) -> DataFrame:
        """Join each item to its centre, whose columns are added as ``centre_<column>``.

        The centre is the item with the highest ``company`` in any of its buckets. Items whose
        ``company`` is below ``least_company`` are excluded and remain singleton groups.
        """
        hot_candidates = self.candidates.where(col("company") >= least_company)
        ranked = self.members.join(hot_candidates.select("id", "company"), "id")
        leaders = ranked.groupBy("bucket").agg(
            F.max(struct("company", "id")).alias("leader")
        )
        pairs = checkpoint(
            salted_join(self.members, checkpoint(leaders), "bucket", spread_by="id")
            .groupBy("id")
            .agg(F.max("leader")["id"].alias("centre_id"))
            .where("id != centre_id")
        )
        items = hot_candidates.drop("company")
        centres = items.toDF(*(f"centre_{name}" for name in items.columns))
        return salted_join(
            pairs.join(items, "id"), centres, "centre_id", "id", like=pairs
        )

    def compare_families(
        self,
        assignments: DataFrame,
        block_rows: int,
        compare: Callable[[pa.RecordBatch, Iterator[Pairs]], Sequence],
        schema: str,
    ) -> DataFrame:
        """Call ``compare`` on batches of members and their cross-group candidate pairs.

        Each pair appears once per bucket. ``assignments`` maps the id of each grouped item to the
        id of its centre.
        """
        members = self._in_mixed_buckets(assignments).join(
            self.candidates.drop("company"), "id"
        )

        def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            return (
                compare(tiles, _pairs(tiles))
                for tiles in _align_batches_to_tiles(batches)
            )

        return map_partitions(
            _replicate_to_tiles(members, block_rows), compare_tiles, schema
        )

    def _in_mixed_buckets(self, assignments: DataFrame) -> DataFrame:
        """Return members of multi-group buckets, flagged ``loose`` if outside the largest group."""
        group_ids = assignments.toDF("id", "family").dropDuplicates(["id"])
        members = self.members.join(group_ids, "id", "left")
        members = checkpoint(members.withColumn("family", coalesce("family", "id")))
        mixed_buckets = checkpoint(
            members.groupBy("bucket", "family")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(struct("count", "family")).alias("main"),
                count("*").alias("families"),
            )
            .where("families > 1")
        )
        return salted_join(members, mixed_buckets, "bucket", spread_by="id").selectExpr(
            *members.columns,
            "family != main.family AS loose",
            "size - main.count AS loose_size",
        )


def find_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in ``edges`` (``src``, ``dst``) to the smallest id in its component."""
    components = connected_components(edges.withColumn("region", lit(0)))
    roots = checkpoint(components.toDF("id", "root"))
    min_ids = checkpoint(roots.groupBy("root").agg(F.min("id").alias("component_id")))
    return salted_join(roots, min_ids, "root", spread_by="id").drop("root")


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to its block's tiles. Every tile has at least one ``loose`` block."""
    loose_blocks = ceil(col("loose_size") / block_rows)
    main_blocks = ceil((col("size") - col("loose_size")) / block_rows)
    id_hash = xxhash64("id")
    block = when(col("loose"), pmod(id_hash, loose_blocks))
    partner_count = loose_blocks + when(col("loose"), main_blocks).otherwise(0)
    return (
        members.withColumn(
            "block", block.otherwise(loose_blocks + pmod(id_hash, main_blocks))
        )
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .where("partner != block OR loose_size > 1")
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("size", "loose_size", "loose", "partner")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block", "id")
    )


def _mark_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(*(batch[name].to_numpy() for name in _TILE_KEY_COLUMNS))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch on tile boundaries, buffering the last tile of each batch until it is complete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(_mark_tile_starts(rows))[-1]
        pending = [rows.slice(last_start)]
        if last_start:
            yield rows.slice(0, last_start)
    yield from pending


def _pairs(tiles: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield chunks of row index pairs, skipping pairs within the same group.

    In a single-block tile, each row is paired with every later row. Otherwise, each row of the
    lower block is paired with every row of the higher block.
    """

    def run_ends(starts: np.ndarray) -> np.ndarray:
        offsets = run_offsets(starts)
        return np.repeat(offsets[1:], np.diff(offsets))

    rows = np.arange(tiles.num_rows)
    starts = _mark_tile_starts(tiles)
    same_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    first = np.where(
        same_block,
        rows + 1,
        run_ends(starts | mark_run_starts(tiles["block"].to_numpy())),
    )
    counts = run_ends(starts) - first
    group_ids = tiles["family"].to_numpy()
    for chunk in chunk_by_size(counts, _PAIRS_PER_CHUNK):
        left = np.repeat(rows[chunk], counts[chunk])
        right = ranges(first[chunk], counts[chunk])
        cross_group = group_ids[left] != group_ids[right]
        yield left[cross_group], right[cross_group]
