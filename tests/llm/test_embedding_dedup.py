"""Tests for embedding deduplication with learned hash codes, checked against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from slipgauge.llm import jobs
from slipgauge.llm.embedding_dedup import find_similar_vectors
from slipgauge.llm.quantiser import fit_quantiser, learn_rotation, l2_normalise
from tests.llm.corpus import sorted_rows, connected_components, with_conflicting_columns


def make_embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def rotate_vectors(
    vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    vectors, orthogonal = l2_normalise(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, dict]:
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(adjacency).tolist()
    return adjacency.sum(axis=1) - 1, connected_components(range(len(vectors)), edges)


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-4)
    random_rotation, _ = np.linalg.qr(rng.standard_normal((16, 16)))
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(
        np.full(16, 0.5), abs=0.05
    )


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0), (64, 1), (3, 0), (300, 0)])
def test_recall_on_held_out_pairs_at_similarity_threshold(dimensions, shift):
    rng = np.random.default_rng(1)
    train, held_out = rng.standard_normal((2, 1000, dimensions)) + shift
    quantiser = fit_quantiser(train, 0.93, recall=0.99, key_bits=12)
    differing_bits = quantiser.keys(held_out) ^ quantiser.keys(
        rotate_vectors(held_out, 0.93, rng)
    )
    within_radius = np.bitwise_count(differing_bits).sum(axis=1) <= quantiser.radius
    assert ((differing_bits == 0).any(axis=1) & within_radius).mean() > 0.97


def test_keys_of_vectors_on_hyperplane_are_independent_of_batching():
    rng = np.random.default_rng(3)
    half_sample = rng.standard_normal((300, 32))
    quantiser = fit_quantiser(
        np.vstack([half_sample, -half_sample]), 0.93, recall=0.99, key_bits=12
    )
    normals, _ = np.linalg.qr(quantiser.planes[:, :8])
    vectors = rng.standard_normal((1100, 32))
    vectors -= vectors @ normals @ normals.T
    padded = np.pad(vectors, ((0, 0), (0, 5)))
    unbatched_keys = np.vstack([quantiser.keys(vector[None]) for vector in padded])
    assert (quantiser.keys(vectors) == unbatched_keys).all()


def test_links_match_brute_force_with_dense_cluster(spark, split_everything):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((400, 32))
    perturbed = rotate_vectors(base, rng.uniform(0.9, 1, (400, 1)), rng)
    cluster = rotate_vectors(
        np.tile(base[0], (150, 1)), rng.uniform(0.94, 1, (150, 1)), rng
    )
    vectors = np.vstack([base, perturbed, cluster, base[:20], base[:20]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_pdf = (
        find_similar_vectors(make_embeddings(spark, rows), block_rows=16)
        .sort("vec_id")
        .toPandas()
    )
    degrees, components = brute_force_dedup(vectors, labels)
    assert (
        result_pdf.n_links <= degrees
    ).all() and result_pdf.n_links.sum() >= 0.99 * degrees.sum()
    assert (result_pdf.component_id == result_pdf.vec_id.map(components)).mean() >= 0.99
    assert (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()


def test_link_counts_are_exact_for_large_near_duplicate_cluster(spark):
    element_expr = "if(id % 3 = 0, n, 0) + pmod(hash(id, n), 1000) / 500D - 1"
    embedding_expr = f"transform(sequence(1, 32), n -> {element_expr}) AS embedding"
    result_df = find_similar_vectors(
        spark.range(6000).selectExpr("id vec_id", embedding_expr), label_col=None
    )
    link_counts_df = (
        result_df.where("n_links > 0").groupBy("n_links", "component_id").count()
    )
    assert sorted_rows(link_counts_df) == [(1999, 0, 2000)]


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(20 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked = [
        (doc_id, 0, doc_id, True) for doc_id in (*range(20, 32), 5, 6, 7, 8, None)
    ]
    rows += [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1.1e300], 0),
        (3, [1e-300] * 2, 0),
    ]
    rows += [(5, [1.0, 1.0], None), (6, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows += [(7, [1.0, 1.0], 1), (8, [1.0, 1.0, 0.0], 0)]
    linked = [(doc_id, 3, 1, doc_id == 1) for doc_id in (1, 1, 2, 3)]
    assert sorted_rows(
        find_similar_vectors(make_embeddings(spark, rows))
    ) == sorted_rows(unlinked + linked)


def test_distinct_vectors_with_same_id_share_component(spark):
    slopes = [(1, 0.0), (1, 0.01), (2, 0.02), (2, 0.03), (3, 0.04), (4, 0.3)]
    result_df = find_similar_vectors(
        make_embeddings(spark, [(n, [1.0, slope], 0) for n, slope in slopes])
    )
    assert sorted_rows(result_df.select("vec_id", "component_id")) == [
        (n, 1) for n, _ in slopes
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    degrees, _ = brute_force_dedup(
        np.array(table["embedding"]), np.array(table["label"])
    )
    result_df = jobs.embedding_duplicates(spark, sample_dir).select("vec_id", "n_links")
    assert sorted_rows(result_df) == sorted_rows(zip(table["vec_id"], degrees.tolist()))


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_embeddings(spark, [])).collect() == []
