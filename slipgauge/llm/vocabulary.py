"""A byte-pair tokenizer file as arrays, and the steps that surround the merging of words."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from slipgauge.errors import InputError
from slipgauge.llm.batches import BATCH_BYTES
from slipgauge.llm.ragged import Ragged, chunk_by_size
from slipgauge.llm.words import (
    Words,
    split_words_without_spaces,
    character_classes,
    split_texts,
    split_words_with_spaces,
)

NO_MERGE = np.iinfo(np.int32).max

# How the files of the two supported families describe their handling of text.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LEADING_SPACE_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
_LOWER_CASE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Any character but those that never compose and that Arrow lower-cases as the tokenizers library
# does: Latin without the dotted capital I, Cyrillic, common punctuation, ideographs and emoji.
_NEEDS_NORMALISATION_PATTERN = (
    r"[^\x00-\x{12F}\x{131}-\x{2FF}\x{400}-\x{45F}\x{2010}-\x{2027}"
    r"\x{4E00}-\x{9FFF}\x{1F300}-\x{1FAFF}]"
)

# A task remembers the ids of so many words. Further words are encoded whenever they occur.
_WORD_CACHE_SIZE = 500_000

_EMPTY_IDS = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """The character for each byte in a token: itself if printable, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, which only the submitting machine has to see.

    Byte-level BPE is supported with leading spaces, or in lower case with word ends; any other
    file raises ``InputError``.
    """
    spec = json.loads(Path(tokenizer_file).read_text("utf-8"))
    options = [spec["model"].get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    options += [
        t[name] for t in spec["added_tokens"] for name in _UNSUPPORTED_TOKEN_OPTIONS
    ]
    if (
        spec["model"]["type"] != "BPE"
        or {step: spec[step] for step in _LEADING_SPACE_CONFIG}
        not in (_LEADING_SPACE_CONFIG, _LOWER_CASE_CONFIG)
        or (spec["decoder"] or _BYTE_LEVEL)["type"] != "ByteLevel"
        or any(options)
    ):
        raise InputError(f"{tokenizer_file} is not a supported kind of byte-level BPE.")
    vocabulary = Vocabulary(spec, character_classes())
    if not vocabulary.merges_in_order():
        raise InputError(f"{tokenizer_file} forms a token twice, or before its parts.")
    return vocabulary


class Vocabulary:
    """Merge ``rank`` joins the tokens ``left[rank]`` and ``right[rank]`` into ``merged[rank]``."""

    def __init__(self, spec: dict, classes: np.ndarray):
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._lower_case = spec["normalizer"] is not None
        self._decodes_bytes = spec["decoder"] is not None
        self._classes = classes
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        by_id = {number: name for name, number in (ids | self.specials).items()}
        names = [by_id.get(number, "") for number in range(max(by_id) + 1)]
        self.size = len(names)

        characters = _bytes_to_unicode()
        self.inner_bytes = np.array([ids[name] for name in characters], np.int32)
        self.final_bytes = np.array(
            [ids[name + suffix] for name in characters], np.int32
        )
        self.opens_word = np.array(
            [name.startswith(characters[ord(" ")]) for name in names]
        )
        self.closes_word = np.array(
            [bool(suffix) and name.endswith(suffix) for name in names]
        )
        self._spellings = self._spell(names, characters)

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        self.left, self.right, self.merged = merges.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(pack_pair_keys(self.left, self.right))
        # The rank at which each token comes about; -1 for a single byte.
        self.formed_at = np.full(self.size, -1, np.int32)
        self.formed_at[self.merged] = np.arange(len(merges))

    def merges_in_order(self) -> bool:
        """Whether every token is formed once, and after its parts."""
        ranks = np.arange(len(self.merged))
        parts_ready = (
            np.maximum(self.formed_at[self.left], self.formed_at[self.right]) < ranks
        )
        return bool((parts_ready & (self.formed_at[self.merged] == ranks)).all())

    def _spell(self, names: list[str], characters: list[str]) -> pa.Array:
        """What each token adds to a decoded text."""
        to_bytes = {ord(character): byte for byte, character in enumerate(characters)}
        spellings = [
            (
                name.translate(to_bytes).encode("latin-1")
                if self._decodes_bytes and name not in self.specials
                else name.encode()
            )
            for name in names
        ]
        return pa.array(spellings, pa.binary())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or ``NO_MERGE``."""
        found = self._pairs.get_indexer(pack_pair_keys(left, right))
        return np.where(found < 0, NO_MERGE, found)

    def words(self, texts: pa.Array) -> Words:
        """Normalise texts that hold no special token, and cut them into pre-tokens."""
        if not self._lower_case:
            return split_words_with_spaces(Ragged.from_binary(texts), self._classes)
        lowered = pc.utf8_lower(texts)
        delicate = pc.match_substring_regex(texts, _NEEDS_NORMALISATION_PATTERN)
        if delicate.true_count:
            normalizer = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            )
            exact = map(normalizer.normalize_str, texts.filter(delicate).to_pylist())
            lowered = pc.replace_with_mask(
                lowered, delicate, pa.array(exact, lowered.type)
            )
        return split_words_without_spaces(Ragged.from_binary(lowered), self._classes)

    def symbols(self, words: pa.Array) -> Ragged:
        """Each word as the tokens of its single bytes."""
        spelled = Ragged.from_binary(words)
        symbols = self.inner_bytes[spelled.values]
        lasts = spelled.offsets[1:] - 1
        symbols[lasts] = self.final_bytes[spelled.values[lasts]]
        return Ragged(symbols, spelled.offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        """The text of each row. Without a decoder in the file, tokens are joined by spaces."""
        ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class TextEncoder:
    """Turns batches of texts into ids, giving only the words new to this task to ``merge``.

    Working arrays are made for about ``slab_bytes`` of text at a time, however long a text is.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        merge: Callable[[Ragged], Ragged],
        slab_bytes: int = BATCH_BYTES,
    ):
        self._vocabulary = vocabulary
        self._merge = merge
        self._slab_bytes = slab_bytes
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        self._known = pa.array([], pa.large_binary())
        self._known_ids = _EMPTY_IDS

    def __call__(self, texts: pa.Array) -> Ragged:
        stretches = pc.split_pattern_regex(texts, self._special)
        ids = self._ordinary_ids(stretches.flatten())
        bounds = ids.offsets

        # A special token stood before each stretch that is not the first of its text.
        begins = Ragged(bounds[:-1], stretches.offsets.to_numpy())
        specials = [
            self._vocabulary.specials[name]
            for text in texts.filter(begins.lengths > 1).to_pylist()
            for name in re.findall(self._special, text)
        ]
        gaps = begins.where(~begins.firsts)
        values = (
            np.insert(ids.values, gaps.values, specials) if specials else ids.values
        )
        return Ragged(values, bounds[begins.offsets] + gaps.offsets)

    def _ordinary_ids(self, texts: pa.Array) -> Ragged:
        parts, by_text = split_texts(texts, self._slab_bytes // 4)
        found = [_EMPTY_IDS]
        for slab in chunk_by_size(pc.binary_length(parts).to_numpy(), self._slab_bytes):
            words = self._vocabulary.words(parts[slab])
            ids = self._word_ids(words.distinct).take(words.uses.values)
            found.append(Ragged(ids.values, ids.offsets[words.uses.offsets]))
        by_part = Ragged.concat(found)
        return Ragged(by_part.values, by_part.offsets[by_text])

    def _word_ids(self, words: pa.Array) -> Ragged:
        places = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        unknown = places < 0
        new_words = words.filter(unknown)
        places[unknown] = len(self._known) + np.arange(len(new_words))
        ids = Ragged.concat(
            [self._known_ids, self._merge(self._vocabulary.symbols(new_words))]
        )
        if len(ids) <= _WORD_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_words]),
                ids,
            )
        return ids.take(places)
