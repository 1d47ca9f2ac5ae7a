"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Locality-sensitive hashing (LSH) on bands of
SetSketch registers then generates candidate pairs, which are filtered by the likelihood of reaching
the similarity threshold and verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from slipgauge.llm.batches import (
    select_id_and_text,
    map_batches,
    map_groups,
    map_partitions,
)
from slipgauge.llm.buckets import Buckets, Pairs, find_component_ids
from slipgauge.llm.ragged import (
    Ragged,
    mark_run_starts,
    lengths_to_offsets,
    run_offsets,
    chunk_by_size,
)
from slipgauge.llm.setsketch import NUM_REGISTERS, JointLikelihood, build_sketches
from slipgauge.llm.shingles import jaccard, build_shingle_sets
from slipgauge.operators.skew import broadcast_if_small, salted_join
from slipgauge.session import checkpoint

# Use the widest bands for which a pair at the threshold is missed with at most this probability.
FALSE_NEGATIVE_RATE = 1e-5

# Sketching is fastest on chunks small enough for the intermediate arrays to fit in the CPU cache.
_SKETCH_BYTES = 1 << 19

# Approximate total number of shingles on each side of a verification job.
_SHINGLES_PER_JOB = 250_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, registers binary"
_JOB_SCHEMA = "src array<long>, dst array<long>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. Each connected component is labelled with its smallest id, and that document is
    kept. Buckets are compared in blocks of about ``block_rows`` documents, which does not affect
    the result.

    A text that is null or has no words never matches. Rows with a null id never match either, and
    are kept with a null component. Rows with the same id are treated as copies of one document and
    each receives that document's result. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    search = _LshSearch(shingle_words, threshold, choose_band_width(threshold))
    texts_df = select_id_and_text(docs, id_col, text_col)
    sketches_df = checkpoint(
        map_partitions(texts_df, search.sketch_texts, _SKETCH_SCHEMA)
    )
    unique_sets_df = checkpoint(
        sketches_df.where("set_digest IS NOT NULL")
        .groupBy("set_digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("id"))
    )
    edges_df = _find_verified_edges(
        search,
        unique_sets_df.drop("set_digest"),
        texts_df.toDF("id", "text"),
        block_rows,
    )
    components_df = unique_sets_df.join(
        find_component_ids(edges_df), "id", "left"
    ).select("set_digest", coalesce("component_id", "id").alias("component_id"))
    joined_df = salted_join(
        sketches_df, components_df, "set_digest", spread_by="doc_id", how="left"
    )
    component_id = coalesce("component_id", "doc_id")
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def choose_band_width(threshold: float) -> int:
    def meets_recall_target(width: int) -> bool:
        return (1 - threshold**width) ** (NUM_REGISTERS // width) <= FALSE_NEGATIVE_RATE

    return max(filter(meets_recall_target, range(1, NUM_REGISTERS + 1)), default=1)


def _find_verified_edges(
    search: _LshSearch, sketches_df: DataFrame, texts_df: DataFrame, block_rows: int
) -> DataFrame:
    """Return enough verified edges (``src``, ``dst``) to span every connected component."""
    buckets = Buckets.of(sketches_df, _build_band_entries(sketches_df, search.width))
    candidate_ids_df = broadcast_if_small(buckets.candidates.select("id"))
    texts_df = checkpoint(texts_df.join(candidate_ids_df, "id", "left_semi"))

    def verify_pairs(jobs_df: DataFrame) -> DataFrame:
        """Verify candidate pairs, shuffling each text once per job rather than once per pair."""
        jobs_df = checkpoint(jobs_df.withColumn("job", monotonically_increasing_id()))
        job_docs_df = jobs_df.select(
            "job", explode(array_union("src", "dst")).alias("id")
        )
        inputs = [jobs_df, job_docs_df.join(texts_df, "id")]
        return checkpoint(
            map_groups(inputs, "job", search.confirm, "src long, dst long")
        )

    centre_edges_df = verify_pairs(
        map_batches(buckets.with_centres(), search.screen_centres, _JOB_SCHEMA)
    )
    remaining_edges_df = verify_pairs(
        buckets.compare_families(
            centre_edges_df, block_rows, search.screen_tiles, _JOB_SCHEMA
        )
    )
    return centre_edges_df.unionByName(remaining_edges_df)


def _build_band_entries(sketches_df: DataFrame, width: int) -> DataFrame:
    band_index = explode(sequence(lit(0), lit(NUM_REGISTERS // width - 1)))
    band_bytes = substring("registers", col("table") * 2 * width + 1, 2 * width)
    banded_df = sketches_df.withColumn("table", band_index)
    return banded_df.select(
        "id", "table", xxhash64("table", band_bytes).alias("bucket")
    )


@dataclass(frozen=True)
class _LshSearch:
    """Executor-side steps of the LSH search. ``width`` is the number of registers per band."""

    shingle_words: int
    threshold: float
    width: int

    def sketch_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Compute a sketch for each text. Rows with a null id or no shingles get a null digest."""
        for batch in batches:
            row_sizes = pc.binary_length(batch["text"]).to_numpy() + NUM_REGISTERS
            for chunk in chunk_by_size(row_sizes, _SKETCH_BYTES):
                ids = batch["doc_id"][chunk]
                shingles = build_shingle_sets(batch["text"][chunk], self.shingle_words)
                digests = [
                    (
                        xxhash.xxh3_128_digest(shingles[row])
                        if has_id and len(shingles[row])
                        else None
                    )
                    for row, has_id in enumerate(ids.is_valid().to_pylist())
                ]
                yield [
                    ids,
                    shingles.lengths,
                    digests,
                    [row.tobytes() for row in build_sketches(shingles)],
                ]

    def screen_centres(self, batch: pa.RecordBatch) -> list:
        id_pairs = np.column_stack([batch["id"], batch["centre_id"]])
        sizes = np.column_stack([batch["n_shingles"], batch["centre_n_shingles"]])
        left = _decode_registers(batch["registers"])
        right = _decode_registers(batch["centre_registers"])
        is_candidate = JointLikelihood(left, right, *sizes.T).may_reach(self.threshold)
        return _build_verification_jobs(id_pairs[is_candidate], sizes[is_candidate])

    def screen_tiles(self, tiles: pa.RecordBatch, pairs: Iterator[Pairs]) -> list:
        ids, sizes, band_indices = (
            tiles[name].to_numpy() for name in ("id", "n_shingles", "table")
        )
        registers = _decode_registers(tiles["registers"])
        num_bands = NUM_REGISTERS // self.width
        bands = registers[:, : num_bands * self.width].reshape(-1, self.width)
        band_bytes = Ragged(
            bands.ravel(), np.arange(len(bands) + 1) * self.width
        ).to_binary()
        codes = band_bytes.dictionary_encode().indices.to_numpy().reshape(-1, num_bands)
        candidates = []
        for left, right in pairs:
            # A pair that matches in several bands is processed only in the first one.
            is_first_match = (codes[left] == codes[right]).argmax(
                axis=1
            ) == band_indices[left]
            left = left[is_first_match]
            right = right[is_first_match]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            candidates.append(
                np.column_stack([left, right])[likelihood.may_reach(self.threshold)]
            )
        row_pairs = np.concatenate(candidates)
        return _build_verification_jobs(ids[row_pairs], sizes[row_pairs])

    def confirm(self, job_id: int, pairs: pa.RecordBatch, docs: pa.RecordBatch) -> list:
        """Return the pairs that meet the Jaccard threshold, skipping those already connected."""
        shingles = build_shingle_sets(docs["text"], self.shingle_words)
        parents = list(range(docs.num_rows))

        def find_root(row: int) -> int:
            while parents[row] != row:
                parents[row] = row = parents[parents[row]]
            return row

        edges = []
        endpoints = (
            pc.index_in(pairs[side].flatten(), docs["id"]).to_pylist()
            for side in ("src", "dst")
        )
        for left, right in zip(*endpoints):
            if (
                find_root(left) != find_root(right)
                and jaccard(shingles[left], shingles[right]) >= self.threshold
            ):
                parents[find_root(left)] = find_root(right)
                edges.append((left, right))
        return list(docs["id"].to_numpy()[np.array(edges, int).reshape(-1, 2)].T)


def _decode_registers(column: pa.Array) -> np.ndarray:
    return Ragged.from_binary(column, np.uint16).values.reshape(-1, NUM_REGISTERS)


def _build_verification_jobs(id_pairs: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """Group id pairs into jobs that each require a bounded amount of text."""
    doc_indices, unique_ids = pd.factorize(id_pairs.ravel())
    shingle_counts = np.zeros(len(unique_ids), np.int64)
    shingle_counts[doc_indices] = sizes.ravel()
    job_keys = (
        lengths_to_offsets(shingle_counts)[doc_indices] // _SHINGLES_PER_JOB
    ).reshape(-1, 2)
    order = np.lexsort(job_keys.T)
    offsets = run_offsets(mark_run_starts(*job_keys[order].T))
    return [Ragged(side, offsets).to_lists() for side in id_pairs[order].T]
