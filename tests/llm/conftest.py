"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from slipgauge.llm.inputs import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer(request) -> str:
    return resolve_tokenizer_path(request.param)
