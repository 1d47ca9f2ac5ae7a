"""Vectorised pre-tokenization: split batches of texts into words by character class."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from slipgauge.llm.ragged import (
    Ragged,
    mark_run_starts,
    lengths_to_offsets,
    run_offsets,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}

# Letters, numbers and whitespace only occur in the first four Unicode planes.
_CLASSIFIED_CODE_POINTS = 0x40000

# Contraction suffixes that both tokenizer families keep attached to the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# It is safe to split at a space or line break that follows a visible ASCII character, a two-byte
# character from U+00C0 up, or an ideographic full stop: neither words nor normalisation cross it.
_SAFE_SPLIT_PATTERN = re.compile(
    rb"(?:[!-~]|[\xC3-\xDF][\x80-\xBF]|\xE3\x80\x82)(?=[ \r\n])"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. ``uses`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    uses: Ragged


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point, using the tokenizers library's Unicode version."""
    code_points = np.arange(_CLASSIFIED_CODE_POINTS, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "ignore")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "-").normalize_str(
            characters
        )
        classes[np.frombuffer(members.replace("-", "").encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return classes


def split_texts(texts: pa.Array, target_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries into parts of about ``target_bytes``.

    Returns the parts and each text's offset into them.
    """
    text_bytes = Ragged.from_binary(texts)
    split_points, row_indices = [], []
    for row in np.flatnonzero(text_bytes.lengths > target_bytes):
        pos, end = text_bytes.offsets[row : row + 2]
        while match := _SAFE_SPLIT_PATTERN.search(
            text_bytes.values.data, pos + target_bytes, end
        ):
            split_points.append(pos := match.end())
            row_indices.append(row)
    row_indices = np.array(row_indices, int)
    parts = Ragged(
        text_bytes.values, np.insert(text_bytes.offsets, row_indices + 1, split_points)
    )
    part_counts = np.bincount(row_indices, minlength=len(text_bytes)) + 1
    return parts.to_binary().view(pa.large_string()), lengths_to_offsets(part_counts)


def split_letter_runs(texts: Ragged, class_table: np.ndarray) -> Words:
    """Split texts into runs of letters, dropping all other characters."""
    classes = _classify_bytes(texts.values, class_table)
    return _split_into_words(
        texts, mark_run_starts(classes) | texts.firsts, classes == LETTER
    )


def split_words_without_spaces(texts: Ragged, class_table: np.ndarray) -> Words:
    """Split into contractions, letter runs, single digits and symbol runs, dropping whitespace."""
    classes = _classify_bytes(texts.values, class_table)
    starts = mark_run_starts(classes) | texts.firsts
    starts |= (classes == NUMBER) & ~is_continuation(texts.values)
    _join_contractions(texts, starts)
    return _split_into_words(texts, starts, classes != SPACE)


def split_words_with_spaces(texts: Ragged, class_table: np.ndarray) -> Words:
    """Split into contractions and same-class runs. A run keeps one leading ASCII space, if any."""
    data, text_starts = texts.values, texts.firsts
    classes = _classify_bytes(data, class_table)
    starts = mark_run_starts(classes) | text_starts
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & starts[1:] & ~text_starts[1:]
    )
    while (is_mid_char := is_continuation(data[last_spaces])).any():
        last_spaces -= is_mid_char
    starts[last_spaces] = True
    starts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    _join_contractions(texts, starts)
    return _split_into_words(texts, starts, None)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    indices = np.flatnonzero(data >= 0x80)
    non_ascii = data[indices]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    classes[indices] = class_table.take(code_points, mode="clip")[
        np.cumsum(non_ascii >= 0xC0) - 1
    ]
    return classes


def _join_contractions(texts: Ragged, starts: np.ndarray) -> None:
    """Update ``starts`` in place so a leading apostrophe and contraction suffix form one word."""
    data = texts.values
    apostrophes = np.flatnonzero((data == ord("'")) & starts)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == letter]
        next_starts = matches + 1 + len(suffix)
        starts[matches + 1] = False
        starts[next_starts[next_starts < len(data)]] = True


def _split_into_words(
    texts: Ragged, starts: np.ndarray, keep_mask: np.ndarray | None
) -> Words:
    offsets = run_offsets(starts)
    words = Ragged(texts.values, offsets).to_binary()
    start_offsets = offsets[:-1]
    if keep_mask is not None:
        keep_indices = np.flatnonzero(keep_mask[start_offsets])
        words = words.take(keep_indices)
        start_offsets = start_offsets[keep_indices]
    encoded = words.dictionary_encode()
    word_indices = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(start_offsets, texts.offsets)
    )
    return Words(encoded.dictionary, word_indices)
