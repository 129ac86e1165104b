"""The chunk of a time series processed by a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelkit.models.lags import PERIOD


class SeriesChunk(NamedTuple):
    """Consecutive ``values``, starting at index ``start``, from a series of ``length`` observations.

    The first ``borrowed`` values overlap the previous chunk and are used only for lookback.
    A short series is a single chunk. ``mean`` and ``yearly_change`` are averages over the
    whole series; centering on them avoids loss of precision in the sums.
    """

    values: np.ndarray
    start: int
    borrowed: int
    length: int
    mean: float
    yearly_change: float

    @classmethod
    def whole(cls, values: np.ndarray) -> SeriesChunk:
        """Create a single chunk covering an entire series."""
        yearly_change = (values[-PERIOD:].sum() - values[:PERIOD].sum()) / max(
            len(values) - PERIOD, 1
        )
        return cls(values, 0, 0, len(values), values.mean(), yearly_change)

    def excerpt(self, start: int, stop: int) -> np.ndarray:
        """Return the series slice from ``start`` to ``stop``, with zeros for values owned by other chunks.

        Summing the results over all chunks reconstructs the full slice.
        """
        result = np.zeros(stop - start)
        low = max(start, self.start + self.borrowed)
        high = min(stop, self.start + len(self.values))
        if low < high:
            result[low - start : high - start] = self.values[
                low - self.start : high - self.start
            ]
        return result
