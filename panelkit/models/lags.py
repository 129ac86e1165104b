"""Polynomials in the lag operator B, vectorized over many series.

Arrays have one row per time step, and each column has its own coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PERIOD = 12
# Minimum number of rows per recursion step, to amortize Python call overhead.
BLOCK_SIZE = 4


def stack_series(series: Sequence[np.ndarray]) -> np.ndarray:
    """Stack the series as end-aligned columns, zero-padded to whole years plus one leading year of zeros."""
    n_years = -(-max(map(len, series)) // PERIOD) + 1
    stacked = np.zeros((n_years * PERIOD, len(series)))
    for column, values in zip(stacked.T, series):
        column[len(column) - len(values) :] = values
    return stacked


def impulses(length: int, count: int) -> np.ndarray:
    """Return ``count`` unit impulse columns, each ending in a one followed by ``length`` - 1 zeros."""
    return stack_series(np.eye(1, length)).repeat(count, axis=1)


def inverse_filter_in_place(
    x: np.ndarray, coef1: np.ndarray, coef2: np.ndarray
) -> None:
    """Apply the inverse of 1 + coef1*B + coef2*B^2 in place, using the first two rows as initial conditions."""
    rows = list(x)
    for lag2, lag1, row in zip(rows, rows[1:], rows[2:]):
        row -= coef1 * lag1
        row -= coef2 * lag2


class LagPolynomial(NamedTuple):
    """The polynomial 1 + first*B^step + second*B^(2*step)."""

    step: int
    first: np.ndarray
    second: np.ndarray | None = None

    def _weights(self) -> list[np.ndarray]:
        """Return the coefficients up to the highest power that is nonzero in any column."""
        if self.second is not None and self.second.any():
            return [self.first, self.second]
        return [self.first] if self.first.any() else []

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Filter each column of ``x`` by its polynomial with zero initial conditions. May return ``x`` itself."""
        if not (coefs := self._weights()):
            return x
        result = np.empty(x.shape)
        result[: self.step] = 0
        np.multiply(coefs[0], x[: -self.step], out=result[self.step :])
        result += x
        if len(coefs) > 1:
            result[2 * self.step :] += coefs[1] * x[: -2 * self.step]
        return result

    def undo(self, x: np.ndarray) -> np.ndarray:
        """Invert ``apply``. ``x`` must span whole years."""
        if not (coefs := self._weights()):
            return x
        if self.step < BLOCK_SIZE:
            # With z = B^step, the product P(z) * P(-z) has only even powers, which doubles the step.
            coef2 = 0 * self.first if self.second is None else self.second
            double_step_poly = LagPolynomial(
                2 * self.step, 2 * coef2 - self.first**2, coef2**2
            )
            return double_step_poly.undo(self._replace(first=-self.first).apply(x))
        result = x.copy()
        blocks = list(result.reshape(-1, self.step * x.shape[1]))
        coef1, *coef2 = (np.tile(coef, self.step) for coef in coefs)
        for lag2, lag1, block in zip([None, *blocks], blocks, blocks[1:]):
            block -= coef1 * lag1
            if coef2 and lag2 is not None:
                block -= coef2[0] * lag2
        return result
