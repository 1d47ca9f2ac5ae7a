"""Identify the languages in a document and estimate their proportions.

Each word is modelled as coming from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates the document's proportions. Languages are then added in
descending order of proportion, and the set with the highest penalised likelihood is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slipgauge.errors import InputError
from slipgauge.llm.batches import (
    BATCH_BYTES,
    add_derived_columns,
    map_partitions,
    sanitise_text,
)
from slipgauge.llm.ragged import Ragged, lengths_to_offsets, ranges, chunk_by_size
from slipgauge.llm.words import Words, character_classes, split_letter_runs
from slipgauge.session import checkpoint

UNDETERMINED = "und"

# A model stores one value per language and hash slot, so these bound its size. Slot 0 is unused.
MAX_LANGUAGES = 256
_SLOT_BITS = 18

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_EM_STEPS = 12

# Floor on a word's likelihood relative to its best language, since it may be a name or a loanword.
_MIN_ODDS = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """A hashed byte n-gram model for language identification.

    ``evidence`` has one row per n-gram slot: its log-likelihood in each language, followed by a 1
    that flags it as seen in training. Rows for unseen slots are all zeros.
    """

    languages: list[str]
    evidence: np.ndarray
    log_priors: np.ndarray


def train_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Train a language identification model from the n-gram counts of labelled texts.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. If
    there are no usable rows, the model has no languages. Raises ``InputError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    char_classes = character_classes()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for language in batch["lang"].unique():
                words = _extract_words(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    char_classes,
                )
                ngrams, offsets = _hash_ngrams(words.distinct)
                weights = np.repeat(
                    np.bincount(words.uses.values), np.diff(offsets)
                ).astype(float)
                counts = sum(
                    np.bincount(slots, weights, 1 << _SLOT_BITS) for slots in ngrams
                )
                seen_slots = np.flatnonzero(counts[1:]) + 1
                yield [
                    pa.repeat(language, len(seen_slots)),
                    seen_slots,
                    counts[seen_slots],
                ]

    labelled_df = docs.select(
        col(lang_col).cast("string"), sanitise_text(text_col)
    ).toDF("lang", "text")
    counts_df = map_partitions(
        labelled_df.dropna(), count_ngrams, "lang string, slot int, n long"
    )
    totals_df = checkpoint(counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    language_rows = (
        totals_df.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise InputError(f"{lang_col} has more than {MAX_LANGUAGES} different values.")
    return _build_smoothed_model(
        [row.lang for row in language_rows], totals_df.toArrow()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the language proportions ``lang_shares``.

    Each additional language must raise the log-likelihood by ``penalty`` plus half the log of the
    word count. The score is the product of the primary language's share, the confidence in that
    language over the unselected ones, and the fraction of the text's n-grams seen in training.

    Texts are not truncated. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Ties are broken by language name. Duplicate rows
    and nulls in other columns are preserved; existing columns with an output name are overwritten.
    """
    char_classes = character_classes()
    labels = pa.array([*model.languages, UNDETERMINED])
    # Intermediate arrays have one row per language, so more languages require smaller chunks.
    chunk_bytes = 4 * BATCH_BYTES // max(len(model.languages), 4)

    def predict_batch(texts: pa.Array) -> list:
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
            words = _extract_words(texts[chunk], char_classes)
            nonempty_rows = chunk.start + np.flatnonzero(words.uses.lengths)
            if model.languages and len(nonempty_rows):
                shares[nonempty_rows, :-1], scores[nonempty_rows] = _infer(
                    model, words, penalty
                )
        primary = np.where(shares.any(axis=1), shares.argmax(axis=1), len(labels) - 1)
        offsets = pa.array(
            lengths_to_offsets(np.count_nonzero(shares, axis=1)), pa.int32()
        )
        selected = np.nonzero(shares)
        mixtures = pa.MapArray.from_arrays(
            offsets, labels.take(selected[1]), shares[selected]
        )
        return [labels.take(primary), scores, mixtures]

    return add_derived_columns(
        docs, sanitise_text(text_col), predict_batch, _RESULT_SCHEMA
    )


def _extract_words(texts: pa.Array, char_classes: np.ndarray) -> Words:
    return split_letter_runs(Ragged.from_binary(pc.utf8_lower(texts)), char_classes)


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams starting at each byte of the space-padded words.

    Returns one array of slots per n-gram length, and the word offsets. An n-gram that would cross
    into the next word gets slot 0.
    """
    space, separator = (pa.scalar(text, words.type) for text in (b" ", b""))
    padded = Ragged.from_binary(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    packed_bytes = np.ones(len(padded.values), np.uint64)
    ngrams = []
    within_word = np.ones(len(packed_bytes), bool)
    is_word_start = padded.firsts
    for shift in range(_MAX_NGRAM_LENGTH):
        packed_bytes = packed_bytes << 8 | np.roll(padded.values, -shift)
        slots = (
            packed_bytes * np.uint64(0x9E3779B97F4A7C15) >> 64 - _SLOT_BITS
        ).astype(np.int32)
        ngrams.append(np.maximum(slots, 1) * within_word)
        within_word &= ~np.roll(is_word_start, -shift - 1)
    return ngrams, padded.offsets


def _build_smoothed_model(languages: list[str], totals: pa.Table) -> LanguageModel:
    """Smooth each language towards the overall mean to avoid favouring those with little data."""
    counts = np.zeros((1 << _SLOT_BITS, len(languages)), np.float32)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["slot"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    lang_totals = counts.sum(axis=0, dtype=float)
    is_seen = counts.any(axis=1)
    frequencies = counts[is_seen] / lang_totals
    background = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    evidence = np.zeros((len(counts), len(languages) + 1), np.float32)
    # Average over lengths: each byte starts one n-gram per length, and they are highly correlated.
    evidence[is_seen, :-1] = (
        np.log(frequencies + _SMOOTHING * background) / _MAX_NGRAM_LENGTH
    )
    evidence[is_seen, -1] = 1
    return LanguageModel(languages, evidence, np.log(lang_totals / lang_totals.sum()))


def _infer(
    model: LanguageModel, words: Words, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language proportions and score for each text with at least one word."""
    ngrams, offsets = _hash_ngrams(words.distinct)
    evidence = np.add.reduceat(
        sum(model.evidence.take(slots, axis=0) for slots in ngrams), offsets[:-1]
    )
    ngram_counts = np.add.reduceat(
        sum(np.sign(slots) for slots in ngrams), offsets[:-1]
    )
    log_odds = evidence[:, :-1].T - evidence[:, :-1].max(axis=1)
    word_ids = words.uses.values
    lengths = words.uses.lengths[words.uses.lengths > 0]
    starts = lengths_to_offsets(lengths)[:-1]

    odds = np.maximum(np.exp(log_odds), _MIN_ODDS).take(word_ids, axis=1)
    logits = np.add.reduceat(np.log(odds), starts, axis=1) + model.log_priors[:, None]
    shares = _select_languages(
        odds, lengths, logits.argmax(axis=0), penalty + np.log(lengths) / 2
    )

    primary = shares.argmax(axis=0)
    unselected_log_odds = np.where(
        shares > 0, -np.inf, logits - logits[primary, np.arange(len(primary))]
    )
    confidence = np.exp(-np.logaddexp.reduce(unselected_log_odds, axis=0, initial=0))
    coverage = (
        np.add.reduceat((evidence[:, -1] / ngram_counts)[word_ids], starts) / lengths
    )
    return shares.T, np.clip(shares.max(axis=0) * confidence * coverage, 0, 1)


def _select_languages(
    odds: np.ndarray,
    lengths: np.ndarray,
    best_single_lang: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return proportions for each text's best language set, starting from ``best_single_lang``."""
    num_languages = len(odds)
    starts = lengths_to_offsets(lengths)[:-1]
    best_shares = np.eye(num_languages, dtype=np.float32)[:, best_single_lang]
    best_scores = _log_likelihoods(odds, lengths, best_shares)
    unconstrained_shares, upper_bound = _run_em(
        odds, lengths, np.ones_like(best_shares)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, num_languages):
        # The likelihood with all languages is an upper bound for any subset.
        active = np.flatnonzero(upper_bound - num_extra * penalties > best_scores)
        if not len(active):
            break
        active_odds = odds.take(ranges(starts[active], lengths[active]), axis=1)
        initial_shares = (unconstrained_shares * (ranks <= num_extra))[:, active]
        shares, log_likelihood = _run_em(active_odds, lengths[active], initial_shares)
        scores = log_likelihood - num_extra * penalties[active]
        improved = scores > best_scores[active]
        best_scores[active[improved]], best_shares[:, active[improved]] = (
            scores[improved],
            shares[:, improved],
        )
    return best_shares


def _run_em(
    odds: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on all texts at once. Shares initialised to 0 remain 0."""
    starts = lengths_to_offsets(lengths)[:-1]
    for _ in range(_EM_STEPS):
        responsibilities = np.repeat(shares, lengths, axis=1)
        responsibilities *= odds
        responsibilities /= responsibilities.sum(axis=0)
        shares = np.add.reduceat(responsibilities, starts, axis=1) / lengths.astype(
            np.float32
        )
    return shares, _log_likelihoods(odds, lengths, shares)


def _log_likelihoods(
    odds: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    word_likelihoods = (np.repeat(shares, lengths, axis=1) * odds).sum(axis=0)
    return np.add.reduceat(
        np.log(word_likelihoods), lengths_to_offsets(lengths)[:-1], dtype=float
    )
