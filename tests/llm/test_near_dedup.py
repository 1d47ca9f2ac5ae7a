"""Tests for SetSketch properties and for near-duplicate clustering against brute force."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from slipgauge.llm import jobs
from slipgauge.llm.near_dedup import find_near_duplicates
from slipgauge.llm.ragged import Ragged, splitmix64, lengths_to_offsets
from slipgauge.llm.setsketch import JointLikelihood, merge_sketches, build_sketches
from slipgauge.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    random_text,
    connected_components,
)


def make_sketches(*sets: range) -> np.ndarray:
    elements = np.concatenate([np.array(members, int) for members in sets])
    return build_sketches(
        Ragged(splitmix64(elements), lengths_to_offsets([*map(len, sets)]))
    )


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = connected_components(sets, edges)
    return sorted_rows(
        (
            doc_id,
            len(shingles(text, width)),
            component_id := components.get(doc_id),
            component_id == doc_id,
        )
        for doc_id, text in rows
    )


def test_merged_sketches_equal_sketch_of_union():
    sketches = make_sketches(range(0), range(1), range(1, 40), range(30, 9000))
    merged = merge_sketches(
        merge_sketches(sketches[0], sketches[1]),
        merge_sketches(sketches[2], sketches[3]),
    )
    assert (merged == make_sketches(range(9000))[0]).all()
    assert (
        merge_sketches(sketches[1], sketches[2]) == make_sketches(range(40))[0]
    ).all()
    assert not sketches[0].any()


@pytest.mark.parametrize(
    ("left", "right", "common"), [(9, 9, 8), (400, 500, 400), (300, 300, 100)]
)
def test_joint_estimates_approximate_jaccard_similarity(left, right, common):
    starts = range(0, 500_000, 1000)
    left_sketches = make_sketches(*(range(n, n + left) for n in starts))
    right_sketches = make_sketches(
        *(range(n + left - common, n + left - common + right) for n in starts)
    )
    likelihood = JointLikelihood(
        left_sketches, right_sketches, np.full(500, left), np.full(500, right)
    )
    jaccard = common / (left + right - common)
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.005)
    assert likelihood.estimate().std() < 0.03
    assert (likelihood.may_reach(0.8) == (jaccard >= 0.8)).all()


@pytest.mark.parametrize("width", [1, 4])
def test_shingles_are_distinct_and_do_not_span_documents(width):
    texts = [
        "",
        " a",
        "A b\x0bc\x1cd ",
        "a " * 7,
        "b a",
        "é É\xa0x y z w",
        "\n",
        "a b c d e",
    ]
    sets = build_shingle_sets(pa.array(texts), width)
    for a, b in [*combinations(range(len(texts)), 2), *enumerate(range(len(texts)))]:
        expected = shingles(texts[a], width) & shingles(texts[b], width)
        assert len(np.intersect1d(sets[a], sets[b], assume_unique=True)) == len(
            expected
        )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.NEAR_DUPLICATES_SQL).fetchall()
    assert sorted_rows(jobs.near_duplicates(spark, sample_dir)) == sorted_rows(expected)


def test_handles_edge_cases_noisy_cluster_chain_and_threshold_boundary(
    spark, split_everything
):
    rng = random.Random(0)
    base_words = random_text(1, 90).split()
    chain_words = random_text(2, 400).split()
    cluster_texts = [
        " ".join(word if rng.random() > 0.02 else f"{word}{n}" for word in base_words)
        for n in range(150)
    ]
    chain_texts = [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 8)]
    boundary_texts = [
        random_text(3, 84),
        random_text(3, 104),
        random_text(4, 83),
        random_text(4, 104),
    ]
    texts = cluster_texts + chain_texts + boundary_texts
    rows = [*EDGE_CASE_ROWS, *zip(rng.sample(range(10, 999), len(texts)), texts)]
    assert sorted_rows(
        find_near_duplicates(make_documents(spark, rows), block_rows=8)
    ) == brute_force_dedup(rows, 5)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
