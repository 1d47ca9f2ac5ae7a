"""Token counting with rank-ordered BPE merges, vectorised across all words in a batch."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from slipgauge.llm.batches import add_derived_columns, sanitise_text
from slipgauge.llm.ragged import Ragged, mark_run_starts, run_offsets
from slipgauge.llm.vocabulary import NO_MERGE, TextEncoder, Vocabulary, load_vocabulary

_STALE = -1


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, without truncating or adding special tokens.

    Null or empty text has 0 tokens, and a special token in the text counts as one. Rows are
    processed independently, so duplicate rows and nulls in other columns pass through. An existing
    ``n_tokens`` column is replaced.
    """
    encode = build_merge_encoder(load_vocabulary(tokenizer_file))
    return add_derived_columns(
        docs,
        sanitise_text(text_col),
        lambda texts: [encode(texts).lengths],
        "n_tokens long",
    )


def build_merge_encoder(vocabulary: Vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary, partial(merge_by_rank, vocabulary))


def merge_by_rank(vocabulary: Vocabulary, words: Ragged) -> Ragged:
    """Apply BPE merges to each word and return the resulting symbols. Words must be non-empty.

    Each round merges all occurrences of each word's lowest-ranked pair. Only pairs adjacent to a
    merge are looked up again, and words with no merges left are dropped from the working arrays.
    """
    symbols = words.values.copy()
    is_word_start = words.firsts
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks = np.full(len(symbols), _STALE, np.int32)
    final_symbols = np.full(len(symbols), -1, np.int32)
    while len(symbols):
        stale = np.flatnonzero(ranks == _STALE)
        pair_ranks = vocabulary.ranks(
            symbols[stale], symbols.take(stale + 1, mode="wrap")
        )
        ranks[stale] = np.where(
            is_word_start.take(stale + 1, mode="wrap"), NO_MERGE, pair_ranks
        )

        offsets = run_offsets(is_word_start)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        is_active = min_ranks != NO_MERGE
        finished = np.flatnonzero(~is_active)
        final_symbols[positions[finished]] = symbols[finished]

        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[merge_idx] = vocabulary.merged[ranks[merge_idx]]
        ranks[merge_idx] = ranks[merge_idx - 1] = _STALE
        is_active[merge_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        is_word_start = is_word_start[active]
        positions = positions[active]
        ranks = ranks[active]
    return Ragged(final_symbols, words.offsets).where(final_symbols >= 0)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    index = np.arange(len(pair_starts))
    run_start = np.maximum.accumulate(index * mark_run_starts(pair_starts - index))
    return pair_starts[(index - run_start) & 1 == 0]
