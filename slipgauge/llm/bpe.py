"""Speculative byte-pair encoding (BPE) with verification, and decoding.

A token sequence is a word's encoding if and only if each token encodes as itself and each adjacent
pair is unchanged when encoded together. The encoder therefore proposes the longest matching tokens,
validates all pairs at once, and falls back to stepwise merging only for words with an invalid pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slipgauge.llm.batches import add_derived_columns, sanitise_text
from slipgauge.llm.ragged import Ragged, lengths_to_offsets
from slipgauge.llm.token_counts import merge_by_rank
from slipgauge.llm.vocabulary import (
    NO_MERGE,
    TextEncoder,
    Vocabulary,
    load_vocabulary,
    pack_pair_keys,
)


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each full text, matching the tokenizers library's output.

    No tokens are inserted, and a special token's string maps to its id. Null or empty text has no
    ids. Duplicate rows and nulls in other columns are preserved; an existing ``ids`` is replaced.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    encoder = TextEncoder(vocabulary, SpeculativeEncoder(vocabulary))
    texts = sanitise_text(text_col)
    return add_derived_columns(
        docs, texts, lambda batch: [encoder(batch).to_lists()], "ids array<int>"
    )


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each array of token ids, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    Duplicate rows and nulls in other columns are preserved; an existing ``decoded`` is replaced.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return [
            vocabulary.decode(Ragged(ids.flatten().fill_null(-1).to_numpy(), offsets))
        ]

    return add_derived_columns(df, col(ids_col), decode_batch, "decoded string")


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` do, but in one Python worker."""
    vocabulary = load_vocabulary(tokenizer_file)
    encoder = TextEncoder(vocabulary, SpeculativeEncoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids.to_lists(), vocabulary.decode(ids)]

    return add_derived_columns(
        docs,
        sanitise_text(text_col),
        encode_and_decode,
        "ids array<int>, decoded string",
    )


class SpeculativeEncoder:
    """Encodes words, given as single bytes, with a trie of the tokens that encode as themselves."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        byte_tokens = np.union1d(vocabulary.inner_bytes, vocabulary.final_bytes)
        token_bytes = {token: [token] for token in byte_tokens.tolist()}
        merges = np.column_stack([vocabulary.left, vocabulary.right, vocabulary.merged])
        for left, right, merged in merges.tolist():
            token_bytes[merged] = token_bytes[left] + token_bytes[right]
        lists = pa.array(token_bytes.values(), pa.list_(pa.int32()))
        encoded = merge_by_rank(
            vocabulary, Ragged(lists.values.to_numpy(), lists.offsets.to_numpy())
        )

        # Node 0 is the root, and the n-th edge leads to node n.
        edges: dict[int, int] = {}
        token_by_node: dict[int, int] = {}
        for token in np.array(list(token_bytes))[encoded.lengths == 1].tolist():
            node = 0
            for symbol in token_bytes[token]:
                node = edges.setdefault(node << 32 | symbol, len(edges) + 1)
            token_by_node[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def __call__(self, words: Ragged) -> Ragged:
        proposed = self.propose(words)
        boundaries = np.flatnonzero(~proposed.firsts)
        is_valid = self.compatible(
            proposed.values[boundaries - 1], proposed.values[boundaries]
        )
        failed_rows = np.flatnonzero(
            np.bincount(proposed.owners[boundaries[~is_valid]])
        )
        fallback = merge_by_rank(self._vocabulary, words.take(failed_rows))
        rows = np.arange(len(words))
        rows[failed_rows] = len(words) + np.arange(len(failed_rows))
        return Ragged.concat([proposed, fallback]).take(rows)

    def propose(self, words: Ragged) -> Ragged:
        """Tokenise each word from left to right by greedy longest match."""
        tokens, next_position = self._longest_matches(words)
        selected = np.zeros(len(tokens), bool)
        positions = words.offsets[:-1]
        ends = words.offsets[1:]
        while len(positions):
            selected[positions] = True
            positions = next_position[positions]
            active = positions < ends
            positions, ends = positions[active], ends[active]
        return Ragged(tokens, words.offsets).where(selected)

    def _longest_matches(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest token at each position and its end offset, one trie level per step."""
        symbols = words.values
        is_boundary = np.append(words.firsts, True)
        starts = np.arange(len(symbols))
        tokens, ends = symbols.copy(), starts + 1
        nodes, depth = np.zeros(len(symbols), np.int64), 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(pack_pair_keys(nodes, symbols[starts + depth]))
                + 1
            )
            depth += 1
            node_tokens = self._token_at[nodes]
            matched = np.flatnonzero(node_tokens >= 0)
            positions = starts[matched]
            tokens[positions], ends[positions] = node_tokens[matched], positions + depth
            active = np.flatnonzero((nodes > 0) & ~is_boundary[starts + depth])
            starts, nodes = starts[active], nodes[active]
        return tokens, ends

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether encoding the bytes of each token pair yields the same two tokens.

        The merges that formed them are undone in reverse order. A pair is invalid if the symbols at
        its boundary would have merged before the merge just undone; the leftmost merge wins ties.
        """
        vocabulary = self._vocabulary
        is_valid = np.ones(len(left), bool)
        pairs, rank_limit = np.arange(len(left)), NO_MERGE
        while len(pairs):
            merges_across = vocabulary.ranks(left, right) < rank_limit
            is_valid[pairs[merges_across]] = False
            rank = np.maximum(vocabulary.formed_at[left], vocabulary.formed_at[right])
            active = np.flatnonzero(~merges_across & (rank >= 0))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            undo_right = vocabulary.formed_at[right] == rank
            left = np.where(undo_right, left, vocabulary.right[rank])
            right = np.where(undo_right, vocabulary.left[rank], right)
            rank_limit = rank + undo_right
        return is_valid
