"""Near-duplicate detection by cosine similarity of embeddings.

Identical vectors are deduplicated first. The rest are encoded as learned binary codes and bucketed
by multi-index hashing. Candidate pairs are filtered by Hamming distance, then verified against the
original vectors.

Vectors within half the threshold angle of the same centre all match each other, so their links are
counted without pairwise comparison. For the rest, tasks emit only counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from slipgauge.graph.walks import union_roots
from slipgauge.llm.batches import add_derived_columns, map_batches
from slipgauge.llm.buckets import Buckets, Pairs, find_component_ids
from slipgauge.llm.quantiser import (
    Quantiser,
    fit_quantiser,
    resize_vectors,
    l2_normalise,
)
from slipgauge.llm.ragged import Ragged
from slipgauge.operators.skew import salted_join
from slipgauge.session import checkpoint

# Key bits beyond those needed to enumerate the vectors of the largest label. They keep random
# bucket collisions rare, so few vectors are shuffled unnecessarily.
_EXTRA_KEY_BITS = 6
_MAX_KEY_BITS = 32

# A vector whose total bucket size is below this is compared directly, without a centre.
_HOT_CANDIDATE_THRESHOLD = 16

_ROUNDING_MARGIN = 1e-9


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.998,
    sample_rows: int = 4096,
    block_rows: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and dimension are linked if their cosine similarity, in double
    precision, is at least ``threshold``. ``recall`` is the approximate fraction of pairs found at
    the threshold; it is higher for more similar pairs. The component id is the smallest id in the
    connected component, and that vector is kept. The quantiser is trained on a hash-based sample of
    ``sample_rows`` vectors, and every vector is indexed.

    A row has no links if its id or label is null, or its vector is null, empty, zero, or has a null
    or non-finite element. Duplicate rows link to each other and get the same result. Empty input
    returns no rows. Without ``label_col``, all vectors are compared.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1."
        )
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_valid = (
        col(id_col).isNotNull()
        & label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    hashes = (F.hex(xxhash64(lit(seed), label, vector)) for seed in (0, 1))
    rows = embeddings.select(
        col(id_col).cast("long"), label, vector, when(is_valid, concat_ws(" ", *hashes))
    ).toDF("vec_id", "label", "vector", "digest")
    points = checkpoint(
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )

    neighbours = _find_neighbours(
        points,
        _fit_quantiser_on_sample(points, threshold, recall, sample_rows),
        threshold,
        block_rows,
    )
    degrees = neighbours.groupBy("id").agg(F.sum("links").alias("links"))
    forest = (
        neighbours.where("id != root").selectExpr("id AS src", "root AS dst").distinct()
    )
    results = (
        points.select("digest", "id", "copies")
        .join(degrees, "id", "left")
        .join(find_component_ids(forest), "id", "left")
    )
    component = coalesce("component_id", "id", "vec_id")
    return salted_join(rows, results, "digest", spread_by="vec_id", how="left").select(
        "vec_id",
        expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fit_quantiser_on_sample(
    points: DataFrame, threshold: float, recall: float, sample_rows: int
) -> Quantiser:
    label_counts = points.groupBy("label").count()
    max_count, total = label_counts.agg(F.max("count"), F.sum("count")).first()
    if not max_count:
        return fit_quantiser(np.ones((1, 1)), threshold, recall, key_bits=0)
    # Downsample first so that each partition does not contribute a full sample to the top-k.
    downsampled = points.where(pmod(xxhash64("id"), lit(total)) < 2 * sample_rows + 100)
    sample_df = (
        downsampled.orderBy(xxhash64("id"), "id").limit(sample_rows).select("vector")
    )
    vectors = sample_df.toArrow()["vector"].combine_chunks()
    sample = resize_vectors(
        _to_scaled_matrix(vectors), int(np.median(vectors.value_lengths()))
    )
    key_bits = min(max_count.bit_length() + _EXTRA_KEY_BITS, _MAX_KEY_BITS)
    return fit_quantiser(sample, threshold, recall, key_bits)


def _find_neighbours(
    points: DataFrame, quantiser: Quantiser, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows of ``id``, a partial count of its ``links``, and a ``root`` connected to it."""

    def encode(vectors: pa.Array) -> list[pa.Array]:
        keys = quantiser.keys(_to_scaled_matrix(vectors)).astype(np.int64)
        return [
            Ragged(keys.ravel(), np.arange(len(keys) + 1) * quantiser.tables).to_lists()
        ]

    # Key arrays are larger than their source vectors, so they are never persisted or shuffled.
    encoded = add_derived_columns(points, col("vector"), encode, "keys array<long>")
    scope = xxhash64("label", size("vector")).alias("scope")
    # Unlike hashing the three parts, XORing them gives bucket ids that compress well in a shuffle.
    entries = encoded.select(
        "id", scope, posexplode("keys").alias("table", "key")
    ).selectExpr("id", "table", "scope ^ shiftleft(bigint(table), 32) ^ key AS bucket")
    buckets = Buckets.of(points.select("id", "vector", "copies"), entries)
    filter_near_centre = partial(_filter_near_centre, threshold=threshold)
    centre_pairs = buckets.with_centres(least_company=_HOT_CANDIDATE_THRESHOLD)
    assignments = checkpoint(
        map_batches(centre_pairs, filter_near_centre, "id long, root long")
    )
    rerank = partial(_rerank, quantiser=quantiser, threshold=threshold)
    cross_group = buckets.compare_families(
        assignments, block_rows, rerank, "id long, links long, root long"
    )
    return checkpoint(
        cross_group.unionByName(
            _count_intra_group_links(buckets.candidates, assignments)
        )
    )


def _filter_near_centre(batch: pa.RecordBatch, threshold: float) -> list:
    cosines = (
        l2_normalise(_to_scaled_matrix(batch["vector"]))
        * l2_normalise(_to_scaled_matrix(batch["centre_vector"]))
    ).sum(axis=1)
    is_near = cosines > np.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    return batch.select(["id", "centre_id"]).filter(is_near).columns


def _count_intra_group_links(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    members = candidates.join(assignments, "id", "left")
    members = members.select("id", "copies", coalesce("root", "id").alias("root"))
    sizes = members.groupBy("root").agg(F.sum("copies").alias("vectors"))
    with_sizes = salted_join(
        members, checkpoint(sizes.where("vectors > 1")), "root", "id", like=assignments
    )
    return with_sizes.selectExpr("id", "vectors - copies AS links", "root")


def _rerank(
    tiles: pa.RecordBatch,
    pairs: Iterator[Pairs],
    quantiser: Quantiser,
    threshold: float,
) -> list:
    table = tiles["table"].to_numpy()
    copies = tiles["copies"].to_numpy()
    vectors = _to_scaled_matrix(tiles["vector"])
    keys = quantiser.keys(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    ids, nodes = np.unique(tiles["id"].to_numpy(), return_inverse=True)
    degrees, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for left, right in pairs:
        diff_bits = keys[left] ^ keys[right]
        # Count a pair that collides in several hash tables only in the first of them.
        deduped = np.flatnonzero((diff_bits == 0).argmax(axis=1) == table[left])
        in_radius = deduped[
            np.bitwise_count(diff_bits[deduped]).sum(axis=1) <= quantiser.radius
        ]
        left, right = left[in_radius], right[in_radius]
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_match = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(degrees, nodes[left], copies[right])
        np.add.at(degrees, nodes[right], copies[left])
        roots = union_roots(roots, nodes[left], nodes[right])
    return [column[degrees > 0] for column in (ids, degrees, ids[roots])]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return zero-padded float64 rows, each scaled by a power of two so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
