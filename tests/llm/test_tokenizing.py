"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slipgauge.errors import InputError
from slipgauge.llm import bpe, inputs, jobs
from slipgauge.llm.ragged import Ragged
from slipgauge.llm.token_counts import count_tokens, merge_by_rank, build_merge_encoder
from slipgauge.llm.vocabulary import TextEncoder, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s re l a aa é É İ Σ ß 1 ٣ ½ . !! 日 🙂 </w> <|".split(),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "\N{COMBINING ACUTE ACCENT}",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\0"),
]


@cache
def encoders(tokenizer: str):
    vocabulary = load_vocabulary(tokenizer)
    text_encoders = build_merge_encoder(vocabulary), TextEncoder(
        vocabulary, bpe.SpeculativeEncoder(vocabulary)
    )
    return Tokenizer.from_file(tokenizer), vocabulary, text_encoders


def reference_encode(tokenizer: str, texts) -> list[list[int]]:
    reference = encoders(tokenizer)[0]
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_decode(tokenizer: str, ids: list[int]) -> str:
    return encoders(tokenizer)[0].decode(ids, skip_special_tokens=False)


def assert_matches_reference(tokenizer: str, texts: list[str]) -> None:
    _, vocabulary, text_encoders = encoders(tokenizer)
    expected = reference_encode(tokenizer, texts)
    for encode in text_encoders:
        ids = encode(pa.array(texts, pa.string()))
        assert ids.to_lists().to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference_decode(tokenizer, i) for i in expected
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_edge_case_texts_match_reference(tokenizer, texts):
    assert_matches_reference(tokenizer, texts)


def test_unicode_code_points_match_reference(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20100),
        *range(0x20100, 0x110000, 251),
    ]
    assert_matches_reference(
        tokenizer, [f"a{chr(point)}1{chr(point)}" for point in code_points]
    )


def test_long_repeated_sequences_match_reference(tokenizer):
    texts = [
        unit * n
        for unit in ("a", "ab", "!", "0", " ", "é")
        for n in (*range(1, 40), 5001)
    ]
    assert_matches_reference(tokenizer, texts)


def test_verification_rejects_exactly_the_incorrect_proposals(tokenizer, sample_texts):
    vocabulary = encoders(tokenizer)[1]
    encoder = bpe.SpeculativeEncoder(vocabulary)
    words = vocabulary.symbols(
        vocabulary.words(pa.array(sample_texts.values())).distinct
    )
    proposed = encoder.propose(words)
    expected = merge_by_rank(vocabulary, words)
    boundaries = np.flatnonzero(~proposed.firsts)
    is_compatible = encoder.compatible(
        proposed.values[boundaries - 1], proposed.values[boundaries]
    )
    mismatches = {
        i for i in range(len(words)) if proposed[i].tolist() != expected[i].tolist()
    }
    assert set(proposed.owners[boundaries[~is_compatible]]) == mismatches
    assert 0 < len(mismatches) < len(words)


def test_decoding_partial_characters_matches_reference(tokenizer):
    ids = np.random.default_rng(0).integers(400, size=3000)
    decoded = encoders(tokenizer)[1].decode(Ragged(ids, np.array([0, len(ids)])))
    assert decoded.to_pylist() == [reference_decode(tokenizer, ids.tolist())]


def test_edge_case_rows_are_counted_encoded_and_decoded(spark, tokenizer):
    counts_df = count_tokens(make_documents(spark, EDGE_CASE_ROWS), tokenizer)
    decoded_df = bpe.decode(bpe.encode(counts_df, tokenizer), tokenizer)
    expected = [
        (doc_id, len(ids), ids, reference_decode(tokenizer, ids), "other")
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS, reference_encode(tokenizer, (t for _, t in EDGE_CASE_ROWS))
        )
    ]
    actual_df = decoded_df.select("doc_id", "n_tokens", "ids", "decoded", "size")
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -5, 10**6],)], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, tokenizer).select("decoded")
    assert sorted_rows(decoded_df) == [("",), ("",), ("a",)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    counts_df = count_tokens(make_documents(spark, []), tokenizer)
    assert bpe.decode(bpe.encode(counts_df, tokenizer), tokenizer).collect() == []


def test_unsupported_tokenizer_raises_input_error(tokenizer, tmp_path):
    spec = json.loads(Path(tokenizer).read_text("utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (unsupported_path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(InputError, match="not a supported kind"):
        load_vocabulary(str(unsupported_path))


def test_sample_token_counts_match_reference(spark, sample_dir, sample_texts):
    encodings = reference_encode(
        inputs.resolve_tokenizer_path(inputs.BYTE_TOKENIZER), sample_texts.values()
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(sample_texts.items(), encodings)
    ]
    assert sorted_rows(jobs.token_counts(spark, sample_dir)) == sorted_rows(expected)


def test_sample_round_trip_matches_reference(spark, sample_dir, sample_texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = inputs.resolve_tokenizer_path(inputs.WORD_TOKENIZER)
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(reference_decode(tokenizer, ids)),
        )
        for doc_id, ids in zip(
            sample_texts, reference_encode(tokenizer, sample_texts.values())
        )
    ]
    assert sorted_rows(jobs.bpe_round_trip(spark, sample_dir)) == sorted_rows(expected)
