"""Ragged arrays backed by a flat NumPy array, and related indexing utilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype=np.uint8) -> Ragged:
        """Create a view over an Arrow string or binary array, which must not contain nulls."""
        _, offsets_buffer, data = (array := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concat(cls, parts: Sequence[Ragged]) -> Ragged:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """Boolean mask marking the first value of each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def take(self, rows: np.ndarray) -> Ragged:
        return Ragged.from_binary(self.to_binary().take(rows), self.values.dtype)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_binary(self) -> pa.Array:
        byte_offsets = np.asarray(self.offsets, np.int64) * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first position and every position where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, including the final end offset."""
    return np.flatnonzero(np.append(is_run_start, True))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices, each exceeding ``target_size`` by at most its last row."""
    bounds = run_offsets(mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size))
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers; much faster when key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed
