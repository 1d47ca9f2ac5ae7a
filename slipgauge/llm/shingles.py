"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from slipgauge.llm.ragged import (
    Ragged,
    mark_run_starts,
    splitmix64,
    lengths_to_offsets,
    ranges,
)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    words = Ragged(hashes[encoded.indices.to_numpy()], tokens.offsets.to_numpy())
    words = words.where(words.values != xxhash.xxh3_64_intdigest(b""))

    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    shingle_hashes = splitmix64(padded)
    for offset in range(1, shingle_size):
        shingle_hashes = splitmix64(shingle_hashes[:-1] ^ padded[offset:])
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    starts = words.offsets[:-1] + np.arange(len(words)) * (shingle_size - 1)
    shingles = Ragged(
        shingle_hashes[ranges(starts, counts)], lengths_to_offsets(counts)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(mark_run_starts(shingles.values) | shingles.firsts)


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two arrays of unique values, or 0 if both are empty."""
    combined = np.sort(np.concatenate([left, right]))
    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
    return intersection_size / max(len(combined) - intersection_size, 1)
