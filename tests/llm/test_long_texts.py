"""Tests that encoding long texts in chunks does not change the result. All texts are synthetic."""

import random
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slipgauge.llm.token_counts import merge_by_rank
from slipgauge.llm.vocabulary import TextEncoder, load_vocabulary
from slipgauge.llm.words import split_texts
from tests.llm.corpus import random_text

EDGE_CASE_FRAGMENTS = [
    *"aB7'.éяΣİ日。🙂\u0301\xa0\x85\u3000\t\r\n   ",
    *("'s", "'ll", "word", "<|endoftext|>"),
]


def make_encoder(tokenizer_path: str, slab_bytes: int) -> TextEncoder:
    vocabulary = load_vocabulary(tokenizer_path)
    return TextEncoder(vocabulary, partial(merge_by_rank, vocabulary), slab_bytes)


def test_texts_are_split_only_at_start_of_whitespace():
    texts = pa.array(["skipped", "one  two\nthree", "", "unbroken", "ab\xa0 да нет"])[
        1:
    ]
    chunks, offsets = split_texts(texts, 1)
    assert pa.LargeListArray.from_arrays(offsets, chunks).to_pylist() == [
        ["one", "  two", "\nthree"],
        [""],
        ["unbroken"],
        ["ab\xa0 да", " нет"],
    ]


@pytest.mark.parametrize("slab_bytes", [4, 200])
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, slab_bytes):
    rng = random.Random(slab_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in (900, 0, 1, 3000, 0)
    ]
    expected = Tokenizer.from_file(tokenizer).encode_batch(
        texts, add_special_tokens=False
    )
    actual = make_encoder(tokenizer, slab_bytes)(pa.array(texts))
    assert actual.to_lists().to_pylist() == [encoding.ids for encoding in expected]


def test_long_text_peak_memory_is_under_twice_output_size(tokenizer):
    encode = make_encoder(tokenizer, 1 << 16)
    text = pa.array([random_text(0, 500) * 2000])
    tracemalloc.start()
    try:
        token_ids = encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * token_ids.values.nbytes
