"""Tests that packing preserves all tokens, fills context windows and groups related documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from slipgauge.llm import bm25, inputs, jobs
from slipgauge.llm.packing import pack_documents, build_training_sequences
from slipgauge.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows, random_text
from tests.llm.test_tokenizing import reference_encode


@pytest.fixture
def word_tokenizer() -> str:
    return inputs.resolve_tokenizer_path(inputs.WORD_TOKENIZER)


def sequence_lengths(segments) -> list[int]:
    """Return sorted sequence lengths, asserting that segments are contiguous and non-empty."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return sorted(lengths.values())


def test_sample_segments_cover_each_token_exactly_once(
    spark, sample_dir, sample_texts, word_tokenizer
):
    tokens_by_doc = dict(
        zip(sample_texts, reference_encode(word_tokenizer, sample_texts.values()))
    )
    segments = jobs.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = np.array([*tokens_by_doc[segment.doc_id], 2], "<u4")
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in tokens_by_doc.items()
    }
    assert set(sequence_lengths(segments)[1:]) == {4096}


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    segments_df = pack_documents(
        make_documents(spark, EDGE_CASE_ROWS), tokenizer, end_id=70_000, window=64
    )
    rows = build_training_sequences(segments_df).orderBy("sequence_id").collect()
    assert all(sum(row.lengths) == len(row.ids) // 4 == 64 for row in rows[:-1])
    stream = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    actual = [
        ids[:-1].tolist()
        for ids in np.split(stream, np.flatnonzero(stream == 70_000) + 1)
    ]
    assert sorted(actual[:-1]) == sorted(
        reference_encode(tokenizer, (text for _, text in EDGE_CASE_ROWS))
    )


def test_adjacent_documents_share_topic(spark, word_tokenizer):
    rows = [
        (n, f"{random_text(n % 30, 12)} {random_text(1000 + n, 20)}")
        for n in range(300)
    ]
    segments_df = pack_documents(
        make_documents(spark, rows), word_tokenizer, end_id=2, window=400
    )
    first_segments_df = segments_df.where("start = 0").sort("sequence_id", "offset")
    doc_order = [row.doc_id for row in first_segments_df.collect()]
    assert sum(a % 30 == b % 30 for a, b in zip(doc_order, doc_order[1:])) > 0.7 * len(
        doc_order
    )


def test_skewed_input_packing_is_balanced_and_independent_of_partitioning(
    spark, word_tokenizer
):
    rows = [(n, random_text(n if n % 3 == 0 else 1, 100)) for n in range(300)]
    single_partition_rows, multi_partition_rows = (
        pack_documents(
            docs_df, word_tokenizer, end_id=2, window=512, shard_tokens=8000
        ).collect()
        for docs_df in (make_documents(spark, rows, 1), make_documents(spark, rows, 7))
    )
    assert sorted_rows(single_partition_rows) == sorted_rows(multi_partition_rows)
    shard_sizes = Counter()
    for segment in single_partition_rows:
        shard_sizes[segment.sequence_id >> 32] += segment.length
    assert max(shard_sizes.values()) < 2 * 8000
    assert sum(
        length < 512 for length in sequence_lengths(single_partition_rows)
    ) <= len(shard_sizes)


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [
        rng.integers(40, size=n, dtype=np.uint32) for n in rng.integers(30, size=25)
    ]
    idf = rng.random(bm25.TERM_SLOTS, np.float32)
    index = bm25.InvertedIndex(
        Ragged(np.concatenate(docs), lengths_to_offsets([*map(len, docs)])), idf, 15
    )
    expected = [
        sum(
            idf[term] * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(doc) / 15))
            for term, count in Counter(doc).items()
            if term in docs[0]
        )
        for doc in docs
    ]
    assert index.scores(0, query_terms=40)[1:] == pytest.approx(expected[1:], rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_produces_only_end_tokens(spark, word_tokenizer, rows):
    segments_df = pack_documents(make_documents(spark, rows), word_tokenizer, end_id=2)
    assert sorted_rows(segments_df.select("doc_id", "offset", "ids")) == [
        (doc_id, offset, b"\2\0\0\0") for offset, (doc_id, _) in enumerate(rows)
    ]
