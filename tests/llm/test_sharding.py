"""Tests that shards are contiguous, keep duplicates together and minimise the largest shard."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from slipgauge.llm import jobs, sharding
from slipgauge.llm.sharding import (
    RangeHistogram,
    DigestRange,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Compute the smallest achievable maximum shard size using dynamic programming."""
    best = prefix_sums = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_optimal(rows, texts: list[str | None], num_shards: int) -> None:
    group_sizes = Counter()
    shards_by_digest = defaultdict(set)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row, text in zip(rows, texts, strict=True):
        data = (text or "").encode()
        assert row.size == len(data) + 1
        group_sizes[digest := hashlib.sha256(data).hexdigest()] += row.size
        shards_by_digest[digest].add(row.shard)
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    shard_order = [
        shard for digest in sorted(group_sizes) for shard in shards_by_digest[digest]
    ]
    assert shard_order == sorted(shard_order) and len(shard_order) == len(group_sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(shard_sizes) == set(range(min(num_shards, len(group_sizes))))
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[d] for d in sorted(group_sizes)], num_shards
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=30), st.integers(1, 9)
)
def test_boundaries_are_optimal_and_use_every_shard(sizes, num_shards):
    shard_starts, _ = RangeHistogram(
        DigestRange(f"{n:03}", size, 1, 1) for n, size in enumerate(sizes)
    ).plan(num_shards)
    shard_sizes = [
        sum(sizes[start:end]) for start, end in pairwise([*shard_starts, len(sizes)])
    ]
    assert len(shard_sizes) == num_shards and max(
        shard_sizes
    ) == optimal_max_shard_size(sizes, num_shards)
    assert np.count_nonzero(shard_sizes) == min(num_shards, len(sizes))


def test_sample_data_is_sharded_optimally(spark, sample_dir, sample_texts):
    rows = jobs.balanced_shards(spark, sample_dir).collect()
    assert_optimal(rows, [sample_texts[row.doc_id] for row in rows], 8)
    assert sorted_rows(
        (r.doc_id, r.text_crc32, r.law, r.grown_shard) for r in rows
    ) == sorted_rows(
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_texts.items()
    )


def test_multi_level_histogram_produces_optimal_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_LISTED_GROUPS", 2)
    docs_df = make_documents(spark, [(n, f"{n}" * (n % 37)) for n in range(3000)])
    rows = assign_shards(docs_df, 5, carry=["text"]).collect()
    assert_optimal(rows, [row.text for row in rows], 5)


def test_write_preserves_edge_case_rows_and_keeps_large_group_in_one_shard(
    spark, tmp_path
):
    input_rows = [
        *EDGE_CASE_ROWS,
        *((n, "copy" * 500 if n % 3 else str(n)) for n in range(10, 400)),
    ]
    write_shards(make_documents(spark, input_rows), f"{tmp_path}/shards", 8)
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
        input_rows
    )
    assert_optimal(rows, [row.text for row in rows], 8)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []
