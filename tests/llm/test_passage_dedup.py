"""Tests for suffix arrays and for passage deduplication against a sliding-window reference."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipgauge.llm import jobs
from slipgauge.llm.passage_dedup import remove_repeated_passages
from slipgauge.llm.suffixes import build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows, random_text


def brute_force_dedup(rows, min_bytes: int = 50) -> list[tuple]:
    """Return the expected (doc_id, byte count, removed spans, remainder) for each row."""
    seen_windows, results = set(), []
    ordered_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, doc_rows in groupby(ordered_rows, lambda row: row[0]):
        doc_windows = set()
        for data in ((text or "").encode() for _, text in doc_rows):
            removal_mask = bytearray(len(data))
            for start in range(len(data) - min_bytes + 1):
                doc_windows.add(window := data[start : start + min_bytes])
                if window in seen_windows:
                    removal_mask[start : start + min_bytes] = b"x" * min_bytes
            spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
            remainder = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            results.append((doc_id, len(data), spans, remainder))
        seen_windows |= doc_windows
    return sorted_rows(results)


def run_passage_dedup(spark, rows, **options) -> list[tuple]:
    result = remove_repeated_passages(make_documents(spark, rows), **options).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], r.remainder) for r in result
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 23]), min_size=1).map(
        b"".join
    )
)
def test_suffix_array_is_sorted(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_multi_chunk_suffix_array_is_sorted_to_requested_depth():
    data = "".join(
        random.Random(0).choices([random_text(n, 4) for n in range(5)], k=6000)
    ).encode()
    prefixes = [
        data[n : n + 50] for n in build_suffix_array(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(data[n : n + 50] for n in range(len(data)))


def test_removes_passages_seen_in_earlier_sample_documents(
    spark, sample_dir, sample_texts
):
    expected = [
        (
            doc_id,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, size, spans, remainder in brute_force_dedup(sample_texts.items())
    ]
    assert sorted_rows(jobs.repeated_passages(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("min_bytes", "chunk_bytes"), [(50, 1 << 22), (50, 8192), (9, 16384)]
)
def test_handles_edge_cases_periodic_texts_and_frequent_passages(
    spark, min_bytes, chunk_bytes
):
    rng, shared = random.Random(1), random_text(1, 25)
    fragments = [
        shared,
        shared[:49],
        shared[:50],
        shared[20:],
        "a" * 90,
        "ab" * 40,
        "\0" * 60,
    ]
    texts = [
        "".join(rng.choices([*fragments, random_text(n, 3)], k=3))
        for n in range(2, 200)
    ]
    texts += [
        random_text(500, 30) * 3,
        "z" * 5000,
        "z" * 50,
        "z" * 49,
        shared[:60],
        shared[60:],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(10, 999), len(texts)), texts),
        (None, shared),
    ]
    actual = run_passage_dedup(
        spark, rows, min_bytes=min_bytes, chunk_bytes=chunk_bytes
    )
    assert actual == brute_force_dedup(rows, min_bytes)


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared = "x" + random_text(1, 20) + "x"
    rows = [(1, f"é{shared}é"), (2, f"©{shared}è")]
    assert run_passage_dedup(spark, rows)[1][3] == b"\xc2\xa8"
    assert run_passage_dedup(spark, rows, whole_characters=True)[1][3].decode() == "©è"


def test_final_plan_scans_input_once(spark, sample_dir):
    result_df = jobs.repeated_passages(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []
