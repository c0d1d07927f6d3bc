"""Constant-time range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """Row ``k`` holds the minimum of the ``2 ** k`` values starting at each index. All queries are vectorised."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._minima = np.tile(values, (max(1, self._size.bit_length()), 1))
        for level in range(1, len(self._minima)):
            prev_row = self._minima[level - 1]
            half_width = 1 << level - 1
            self._minima[level, :-half_width] = np.minimum(
                prev_row[:-half_width], prev_row[half_width:]
            )

    def minimum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the minimum of ``values[start:stop]``. The range must not be empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._minima[level, start], self._minima[level, stop - (1 << level)]
        )

    def reach_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Binary search for the largest ``stop`` such that all of ``values[start:stop]`` are >= ``threshold``."""
        stop = np.array(start, np.int64)
        for level in reversed(range(len(self._minima))):
            in_bounds = stop + (1 << level) <= self._size
            stop += (
                in_bounds & (self._minima[level].take(stop, mode="clip") >= threshold)
            ) * (1 << level)
        return stop

    def reach_left(self, stop: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Binary search for the smallest ``start`` such that all of ``values[start:stop]`` are >= ``threshold``."""
        start = np.array(stop, np.int64)
        for level in reversed(range(len(self._minima))):
            candidate = start - (1 << level)
            start -= (
                (candidate >= 0)
                & (self._minima[level].take(candidate, mode="clip") >= threshold)
            ) * (1 << level)
        return start
