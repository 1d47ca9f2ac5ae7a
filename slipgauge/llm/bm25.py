"""BM25 retrieval over the tokenised documents of one index shard."""

from __future__ import annotations

import numpy as np

from slipgauge.llm.ragged import (
    Ragged,
    mark_run_starts,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    stable_argsort,
)
from slipgauge.llm.vocabulary import Vocabulary

# Number of hash buckets for document frequencies, regardless of corpus size.
TERM_SLOTS = 1 << 20

# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75


class TermExtractor:
    """Extracts a document's words from its token ids, as 32-bit hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self._hashes = splitmix64(np.arange(vocabulary.size)).astype(np.uint32)
        self._marks_ends = bool(vocabulary.closes_word.any())
        self._is_mark = (
            vocabulary.closes_word if self._marks_ends else vocabulary.opens_word
        )

    def __call__(self, ids: Ragged) -> Ragged:
        tokens = ids.values.astype(np.intp)
        bounds = run_offsets(
            np.roll(self._is_mark[tokens], int(self._marks_ends)) | ids.firsts
        )
        prefix_sums = np.cumsum(self._hashes[tokens], dtype=np.uint32)[bounds[1:] - 1]
        return Ragged(
            np.diff(prefix_sums, prepend=np.uint32(0)),
            np.searchsorted(bounds, ids.offsets),
        )


def build_postings(terms: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (term, document) pairs with their term frequencies."""
    pairs = terms.values.astype(np.uint64) << 32 | terms.owners.view(np.uint64)
    pairs.sort()
    offsets = run_offsets(mark_run_starts(pairs))
    pairs = pairs[offsets[:-1]]
    return (pairs >> 32).astype(np.uint32), pairs.astype(np.int32), np.diff(offsets)


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    doc_freqs = np.minimum(doc_freqs, num_docs)
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


class InvertedIndex:
    """The posting lists of a shard, weighted with corpus-wide statistics."""

    def __init__(self, terms: Ragged, idf: np.ndarray, mean_length: float):
        term, docs, tf = build_postings(terms)
        doc_freqs = np.diff(run_offsets(mark_run_starts(term)))
        # Drop terms that occur in only one document, since they cannot match any other.
        shared = np.flatnonzero(np.repeat(doc_freqs > 1, doc_freqs))
        term = term[shared]
        docs = docs[shared]
        tf = tf[shared].astype(np.float32)
        length_norm = (_K1 * (1 - _B + _B * terms.lengths / mean_length)).astype(
            np.float32
        )
        self._weights = (
            idf[term & TERM_SLOTS - 1] * tf * (_K1 + 1) / (tf + length_norm[docs])
        )
        self._lists = Ragged(docs, lengths_to_offsets(doc_freqs[doc_freqs > 1]))
        self._list_of = self._lists.owners
        postings_per_doc = np.bincount(docs, minlength=len(terms))
        self._postings_of = Ragged(
            stable_argsort(docs), lengths_to_offsets(postings_per_doc)
        )

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Score every document against a query of the seed document's highest-weighted terms."""
        postings = self._postings_of[seed_doc]
        if len(postings) > query_terms:
            weights = self._weights[postings]
            postings = postings[
                weights >= np.partition(weights, -query_terms)[-query_terms]
            ]
        list_ids = self._list_of[postings]
        offsets = self._lists.offsets
        hits = ranges(offsets[list_ids], offsets[list_ids + 1] - offsets[list_ids])
        return np.bincount(
            self._lists.values[hits], self._weights[hits], len(self._postings_of)
        )
