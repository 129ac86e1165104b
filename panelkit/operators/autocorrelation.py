"""Per-series autocorrelations and unit-root tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.models import correlogram, unit_root
from panelkit.operators.series import LENGTH, Series

MIN_TEST_OBSERVATIONS = 48


def seasonal_autocorrelations(series: Series, value_col: str) -> DataFrame:
    """Compute the ACF and PACF of the 12-row seasonal difference of ``value_col``, per series and ``lag`` up to 40.

    Series with fewer differences than twice the maximum lag are skipped; constant differences yield nulls.
    """
    return series.modelled(
        value_col,
        correlogram.summarize,
        partial(map, correlogram.conclude),
        "lag int, n_values bigint, acf double, pacf double",
        look_back=correlogram.LOOKBACK,
        min_length=correlogram.LOOKBACK + correlogram.MAX_LAG,
    )


def run_adf_tests(series: Series, value_col: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the levels and first differences of each series."""
    return series.modelled(
        value_col,
        unit_root.summarize,
        partial(map, unit_root.conclude),
        "series string, used_lag int, n_obs bigint, adf_statistic double, p_value double",
        look_back=F.ceil(12 * F.pow(F.col(LENGTH) / 100, 0.25)) + 3,
        min_length=MIN_TEST_OBSERVATIONS,
    )
