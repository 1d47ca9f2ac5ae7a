"""Tests for the cuckoo filter, the digest index and exact duplicate detection."""

import hashlib

import duckdb
import numpy as np

from slipgauge.llm import exact_dedup, jobs
from slipgauge.llm.cuckoo import CuckooFilter, RefCountedKeySet
from slipgauge.llm.exact_dedup import (
    DigestIndex,
    digest_texts,
    find_exact_duplicates,
    find_indexed_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows


def random_keys(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def test_filter_overflows_only_when_nearly_full():
    keys = random_keys(4096, 0)
    cuckoo_filter = CuckooFilter.empty(1024)
    assert cuckoo_filter.add(keys[:3700]) and cuckoo_filter.contains(keys[:3700]).all()
    assert not cuckoo_filter.add(keys[3700:])


def test_keys_are_retained_after_resizing_and_deleting_other_keys():
    keys = random_keys(60_000, 1)
    counts = np.ones(60_000, int)
    key_set = RefCountedKeySet(CuckooFilter.empty(), {})
    false_positives = sum(
        len(key_set.insert(batch, counts[:1000])) for batch in np.split(keys, 60)
    )
    assert false_positives < 30 and key_set.filter.contains(keys).all()
    assert key_set.filter.contains(random_keys(100_000, 2)).mean() < 3e-4
    key_set.delete(keys[::2], counts[::2])
    key_set.delete(random_keys(60_000, 3), counts)
    assert key_set.filter.contains(keys[1::2]).all()
    assert np.count_nonzero(key_set.filter.slots) == 30_000


def test_digest_stays_indexed_until_last_reference_is_deleted(spark, tmp_path):
    corpus_df = make_documents(spark, [(1, "One"), (2, "one"), (3, "two")])
    incoming_df = make_documents(spark, [(10, "ONE"), (11, "Two"), (12, "three")])
    digests_df = digest_texts(corpus_df)
    DigestIndex.empty(spark, 2).insert(digests_df).shards.write.parquet(
        f"{tmp_path}/index"
    )
    index = DigestIndex(spark.read.parquet(f"{tmp_path}/index"), 2)
    assert sorted_rows(
        find_indexed_duplicates(incoming_df, index, corpus_df, digests_df)
    ) == [(10, 2), (11, 3)]
    index = index.delete(digests_df.where("doc_id > 1"))
    digests_df = digests_df.where("doc_id = 1")
    assert sorted_rows(
        find_indexed_duplicates(incoming_df, index, corpus_df, digests_df)
    ) == [(10, 1)]
    index = index.delete(digests_df)
    assert index.probe(digest_texts(incoming_df)).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted_rows(jobs.exact_duplicates(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_handles_edge_cases_and_skewed_duplicate_group(spark, split_everything):
    rows = [
        *EDGE_CASE_ROWS,
        (6, "É"),
        (7, "é"),
        *((n, "Flood") for n in range(100, 400)),
    ]
    contents = [(text or "").encode().lower() for _, text in rows]
    expected = []
    for (doc_id, _), content in zip(rows, contents):
        matching_ids = [
            other_id
            for (other_id, _), other_content in zip(rows, contents)
            if other_content == content
        ]
        keep_id = max(set(matching_ids) - {None}, default=None)
        digest = hashlib.sha256(content).hexdigest()
        expected.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    assert sorted_rows(
        find_exact_duplicates(make_documents(spark, rows))
    ) == sorted_rows(expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_sha256", lambda texts: ["same"] * len(texts))
    result_df = find_exact_duplicates(
        make_documents(spark, [(1, "a"), (2, "ab"), (3, "A")])
    )
    assert sorted_rows(result_df.select("doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
