"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slipgauge.llm.ragged import (
    mark_run_starts,
    run_offsets,
    chunk_by_size,
    stable_argsort,
)

_PREFIX_BYTES = 5
_SUFFIXES_PER_CHUNK = 1 << 15


def view_64bit_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read each 8-byte sliding window of ``data`` as a 64-bit integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by a short prefix, and each has a pointer to its bucket. A bucket
    whose suffixes match up to an offset is sorted by the pointers at that offset. Pointers are
    updated in place, so buckets processed later already use the refined values.
    """
    size = len(data)
    pointers = np.zeros(size + 1, np.int32)

    def split_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at ``positions`` by key; return the positions still sharing a bucket."""
        key_order = stable_argsort(keys)
        suffix_array[positions] = suffixes = suffix_array[positions][key_order]
        is_bucket_start = mark_run_starts(keys[key_order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start) + 1
        return positions[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    def refine_buckets(positions: np.ndarray, offset: int) -> np.ndarray:
        suffixes = suffix_array[positions]
        buckets = np.cumsum(mark_run_starts(pointers[suffixes]))
        return split_buckets(
            positions,
            buckets * (size + 1) + pointers.take(suffixes + offset, mode="clip"),
        )

    # Start in reverse order so that a short suffix sorts before one that only adds zero bytes to it.
    suffix_array = np.arange(size - 1, -1, -1, dtype=np.int32)
    prefixes = view_64bit_windows(np.pad(data, (0, 7)), ">u8") >> 8 * (
        8 - _PREFIX_BYTES
    )
    unsorted = split_buckets(np.arange(size, dtype=np.int32), prefixes[::-1])
    offset = _PREFIX_BYTES
    while offset < depth and len(unsorted):
        bounds = run_offsets(mark_run_starts(pointers[suffix_array[unsorted]]))
        bucket_chunks = chunk_by_size(np.diff(bounds), _SUFFIXES_PER_CHUNK)
        unsorted = np.concatenate(
            [
                refine_buckets(unsorted[bounds[s.start] : bounds[s.stop]], offset)
                for s in bucket_chunks
            ]
        )
        offset *= 2
    return suffix_array


def find_min_owners(
    data: np.ndarray, starts: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """For the ``length``-byte substring at each start, return the minimum owner id of any copy."""
    if not len(starts):
        return owner_ids
    index_by_offset = np.full(len(data), -1, np.int32)
    index_by_offset[starts] = np.arange(len(starts))
    order = index_by_offset[build_suffix_array(data, length)]
    order = order[order >= 0]
    substrings = sliding_window_view(data, length).view(f"S{length}")[starts[order], 0]
    offsets = run_offsets(mark_run_starts(substrings))
    min_ids = np.empty_like(owner_ids)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(owner_ids[order], offsets[:-1]), np.diff(offsets)
    )
    return min_ids
