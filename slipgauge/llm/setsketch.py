"""SetSketch (Ertl, 2021): mergeable sketches for LSH banding and likelihood-based comparison.

Each set element generates an exponentially distributed value per register. A register stores the
minimum, quantised on a logarithmic scale with base ``BASE``; smaller minima map to larger register
values. The sketch of a union is therefore the element-wise maximum of the sketches.
"""

from __future__ import annotations

import numpy as np

from slipgauge.llm.ragged import Ragged, splitmix64

NUM_REGISTERS = 240
BASE = 1.001

# Exponential rate parameter. Together with the base, it lets 16-bit registers cover any set size.
_RATE = 20

# Points use integer ticks, so their positions do not depend on how many are drawn per round.
_TICKS_PER_SPACING = 1 << 40
_POINTS_PER_ROUND = 1 << 15

_SEARCH_STEPS = 12
_SLOPE_STEP = 1e-6

# Reject a pair only if the threshold is at least five standard deviations above its estimate.
_LOG_RATIO_THRESHOLD = 5**2 / 2


def build_sketches(sets: Ragged) -> np.ndarray:
    """Build one row of registers per set of 64-bit elements. An empty set yields all zeros.

    Each element generates exponentially spaced points, each assigned to a random register. It stops
    once it passes its set's largest register minimum, so large sets cost about one point per element.
    """
    minima = np.full((len(sets), NUM_REGISTERS), np.iinfo(np.int64).max)
    elements, set_idx = sets.values, sets.owners
    last_points = np.zeros(len(elements), np.int64)
    num_drawn = 0
    while len(elements):
        count = min(max(_POINTS_PER_ROUND // len(elements), 1), NUM_REGISTERS)
        bits = splitmix64(
            elements + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None]
        )
        uniform = ((bits >> 24).view(np.int64) + 0.5) / (1 << 40)
        points = (np.log(uniform) * -_TICKS_PER_SPACING).astype(np.int64)
        for row in points:
            row += last_points
            last_points = row
        registers = (bits.view(np.int64) & 0xFFFFFF) * NUM_REGISTERS >> 24
        np.minimum.at(
            minima.ravel(),
            (set_idx * NUM_REGISTERS + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = last_points[active]
        num_drawn += count
    values = (minima + 0.5) / (_TICKS_PER_SPACING * NUM_REGISTERS * _RATE)
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 0xFFFF).astype(
        np.uint16
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of set pairs, given their sketches and sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(left > right, axis=1)
        self._smaller = np.count_nonzero(left < right, axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisecting the concave log-likelihood's slope."""
        estimate, step = self._most / 2, self._most / 4
        for _ in range(_SEARCH_STEPS):
            is_increasing = self._log_likelihood(
                estimate + _SLOPE_STEP
            ) > self._log_likelihood(estimate)
            estimate = estimate + np.where(is_increasing, step, -step)
            step = step / 2
        return estimate

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the size ratio or a likelihood-ratio test rules out the threshold."""
        estimate = self.estimate()
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        return (self._most >= threshold) & (
            (estimate >= threshold) | (log_ratio < _LOG_RATIO_THRESHOLD)
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_register_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive * (BASE - 1) / BASE) / np.log(BASE)

        p_greater, p_smaller = map(
            prob_register_greater, (self._left_share, 1 - self._left_share)
        )
        p_equal = np.maximum(1 - p_greater - p_smaller, 1e-12)
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + (NUM_REGISTERS - self._greater - self._smaller) * np.log(p_equal)
        )
