"""Safe arithmetic that returns null instead of producing NaN, infinity or an error.

Feature tables apply these to dozens of columns at once, so they are written as SQL expressions,
which need one JVM call per column rather than one per operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(expression: str) -> Column:
    """Return the value as a double, or null if NaN or infinite. Multiplying either by zero gives NaN."""
    return F.expr(f"nanvl({expression} + 0d * {expression}, NULL)")


def log_count(expression: str) -> Column:
    """Compute ln(1 + x), which is defined for zero counts. Return null unless x is finite and above -1."""
    return F.log1p(finite_or_null(expression))


def relative_change(value: str, baseline: str) -> Column:
    """Compute value / baseline - 1. Return null if the baseline is null or zero."""
    return finite_or_null(f"(try_divide({value}, {baseline}) - 1)")


def root_mean_square(error_column: str) -> Column:
    """Aggregate per-row errors into the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(F.col(error_column) * F.col(error_column)))


def percent_of(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimal places."""
    percentage = F.try_divide(
        count.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return F.bround(percentage, 2).cast("double")
