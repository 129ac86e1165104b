"""Feature engineering: log transforms, calendar features, lags, rolling windows, changes and interactions.

Offsets are in rows, not months, so a missing month shifts them; use ``build_calendar_lags`` for
calendar-based offsets. Rolling windows exclude the current row to prevent target leakage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.calendar import calendar_columns, month_index, month_start
from panelkit.functions.numeric import finite_or_null, log_count, relative_change
from panelkit.operators.correlation import compute_univariate_r2
from panelkit.operators.panel import (
    ARRIVALS,
    SORT_COLUMNS,
    TOTAL,
    TOTAL_KEY,
    clean_measures,
)
from panelkit.operators.schema import get_numeric_columns
from panelkit.operators.series import Series, last_rows

TARGET = "log_visitor_arrivals"
TARGET_PREFIX = "log_arrivals"

# Lag offsets and window sizes in rows, for the target and then the exogenous variables.
LAGS = (1, 2, 3, 6, 12)
ROLLING_MEAN_WINDOWS = (3, 6, 12)
ROLLING_STD_WINDOWS = (3, 6)
CHANGE_OFFSETS = (1, 12)
EXOGENOUS_LAGS = (1, 3)
EXOGENOUS_MEAN_WINDOWS = (3, 6)
LOOKBACK_ROWS = max(
    *LAGS,
    *ROLLING_MEAN_WINDOWS,
    *ROLLING_STD_WINDOWS,
    *CHANGE_OFFSETS,
    *EXOGENOUS_LAGS,
    *EXOGENOUS_MEAN_WINDOWS,
)

EXOGENOUS_COLUMNS = (
    "gdp",
    "exchange_rate",
    "aircraft_passengers",
    "traffic_volume",
    "hotel_rate",
)
INTERACTIONS = {
    "exchange_x_gdp": ("exchange_rate", "gdp"),
    "traffic_x_aircraft": ("traffic_volume", "aircraft_passengers"),
}
# Holiday features are opt-in and not part of the default feature set.
HOLIDAY_COLUMN = "public_holiday_count"
HOLIDAY_INTERACTIONS = {"holiday_x_hotel": (HOLIDAY_COLUMN, "hotel_rate")}


def build_lag_columns(
    column: str, prefix: str, offsets: Iterable[int], window: WindowSpec
) -> dict[str, Column]:
    """Build a lag column named ``{prefix}_lag_{k}`` for each row offset ``k``."""
    return {f"{prefix}_lag_{k}": F.lag(column, k).over(window) for k in offsets}


def _mean_sql(values: Sequence[str]) -> str:
    return f"((0d + {' + '.join(values)}) / {len(values)})"


def _stddev_sql(values: Sequence[str]) -> str:
    """Build SQL for the sample standard deviation, shifting by the first value so constant input gives exactly 0."""
    deltas = [f"({value} - {values[0]})" for value in values[1:]]
    sum_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
    sum_deltas = f"({' + '.join(deltas)})"
    return f"sqrt(({sum_squares} - {sum_deltas} * {sum_deltas} / {len(values)}) / {len(deltas)})"


def _build_target_history_exprs(lag_exprs: Sequence[str]) -> list[str]:
    """Build SQL for the target's lags and rolling statistics from ``lag_exprs``, ordered most recent first.

    Plain arithmetic returns null if any value in the window is missing, and is several times
    faster than Spark's sliding window frames, which re-aggregate the frame for every row.
    """
    return [
        *(f"{lag_exprs[k - 1]} AS {TARGET_PREFIX}_lag_{k}" for k in LAGS),
        *(
            f"{_mean_sql(lag_exprs[:k])} AS {TARGET_PREFIX}_rollmean_{k}"
            for k in ROLLING_MEAN_WINDOWS
        ),
        *(
            f"{_stddev_sql(lag_exprs[:k])} AS {TARGET_PREFIX}_rollstd_{k}"
            for k in ROLLING_STD_WINDOWS
        ),
    ]


def build_interaction_columns(
    df: DataFrame, pairs: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Build the product of each column pair, skipping pairs with a column missing from ``df``."""
    available_columns = set(df.columns)
    return {
        name: finite_or_null(f"({a} * {b})")
        for name, (a, b) in pairs.items()
        if {a, b} <= available_columns
    }


def _with_history_features(
    series: Series, count_column: str, externals: Sequence[str]
) -> DataFrame:
    """Add calendar, lag, rolling and change features to series that contain ``count_column`` and the target."""
    lookbacks = {
        TARGET: LOOKBACK_ROWS,
        **dict.fromkeys(externals, max(*EXOGENOUS_LAGS, *EXOGENOUS_MEAN_WINDOWS)),
    }
    offsets = {name: range(1, n_rows + 1) for name, n_rows in lookbacks.items()} | {
        count_column: CHANGE_OFFSETS
    }
    lag_columns = {
        name: [f"{name}_lag_{k}" for k in offsets[name]] for name in lookbacks
    }

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            reduce(
                or_,
                (
                    build_lag_columns(name, name, offsets[name], window)
                    for name in offsets
                ),
            )
        )

    exog_features = []
    for name in externals:
        exog_features += [f"{name}_lag_{k}" for k in EXOGENOUS_LAGS]
        exog_features += [
            finite_or_null(_mean_sql(lag_columns[name][:k])).alias(
                f"{name}_rollmean_{k}"
            )
            for k in EXOGENOUS_MEAN_WINDOWS
        ]
    return series.windowed(add_lags, LOOKBACK_ROWS).select(
        *series.short.columns,
        *(column.alias(name) for name, column in calendar_columns("month").items()),
        *map(F.expr, _build_target_history_exprs(lag_columns[TARGET])),
        *(
            F.expr(f"{TARGET} - {TARGET}_lag_{k} AS {TARGET_PREFIX}_diff_{k}")
            for k in CHANGE_OFFSETS
        ),
        *(
            relative_change(count_column, f"{count_column}_lag_{k}").alias(
                f"arrivals_pct_change_{k}"
            )
            for k in CHANGE_OFFSETS
        ),
        *exog_features,
    )


def build_panel_features(
    panel: DataFrame,
    sort_columns: Sequence[str] = SORT_COLUMNS,
    externals: Sequence[str] = EXOGENOUS_COLUMNS,
    products: Mapping[str, Sequence[str]] = INTERACTIONS,
) -> DataFrame:
    """Add features to every panel row. Exogenous columns missing from the panel are skipped."""
    target_df = clean_measures(panel).withColumn(TARGET, F.log1p(ARRIVALS))
    exog_columns = [name for name in externals if name in panel.columns]
    features_df = _with_history_features(
        Series.of(target_df, "country", sort_columns), ARRIVALS, exog_columns
    )
    return features_df.withColumns(build_interaction_columns(panel, products))


def build_total_features(totals_df: DataFrame) -> DataFrame:
    """Build features for a series of monthly totals."""
    target_df = totals_df.select(
        F.lit("all").alias(TOTAL_KEY), "month", TOTAL, log_count(TOTAL).alias(TARGET)
    )
    return _with_history_features(Series.single(target_df, TOTAL_KEY), TOTAL, []).drop(
        TOTAL_KEY
    )


def _is_dimensionless(feature: str) -> bool:
    """Return whether a feature is a logarithm, ratio or angle, whose rounding error is absolute rather than relative."""
    return feature.startswith(("log_", "arrivals_pct_change_", "month_"))


def score_features(features_df: DataFrame, *keys: str) -> DataFrame:
    """Compute each numeric feature's univariate R-squared per group, including features derived from the target."""
    candidates = get_numeric_columns(features_df, exclude=["row_id", TARGET])
    return compute_univariate_r2(
        features_df, candidates, TARGET, keys, dimensionless=_is_dimensionless
    )


def get_lookback_rows(panel: DataFrame) -> DataFrame:
    """Return each country's last ``LOOKBACK_ROWS`` rows, the only history needed to compute features for new rows."""
    return last_rows(panel, "country", SORT_COLUMNS, LOOKBACK_ROWS).drop("from_end")


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return batch rows whose row_id is not already stored. Stored months before the batch's earliest are not read."""
    recent_df = stored_df.filter(
        F.col("month") >= batch_df.select(F.min("month")).scalar()
    )
    return batch_df.join(recent_df.select("row_id"), "row_id", "left_anti")


def union_with_history(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union new rows with the ``get_lookback_rows`` output for their countries, adding an ``is_new`` flag.

    A new row that sorts before stored rows fails the job, because it would change their features.
    """
    first_new_df = new_df.groupBy("country").agg(
        F.min(F.struct(*SORT_COLUMNS)).alias("first_new")
    )
    error_message = F.concat(
        F.lit("The batch has rows from before the stored ones of "), F.col("country")
    )
    in_order = F.when(F.struct(*SORT_COLUMNS) < F.col("first_new"), True).otherwise(
        F.raise_error(error_message)
    )
    lookback_df = (
        history_df.join(first_new_df, "country").filter(in_order).select(new_df.columns)
    )
    return lookback_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


def build_calendar_lags(panel: DataFrame) -> DataFrame:
    """Build calendar-month lags after deduplicating to the last extracted row per country and month."""
    latest_df = panel.groupBy("country", month_start("month").alias("month")).agg(
        F.max_by(log_count(ARRIVALS), "row_id").alias(TARGET)
    )
    window = Window.partitionBy("country").orderBy("month_index")
    lag_columns = {
        f"{TARGET_PREFIX}_lag_{k}": F.max(TARGET).over(window.rangeBetween(-k, -k))
        for k in LAGS
    }
    return (
        latest_df.withColumn("month_index", month_index("month"))
        .withColumns(lag_columns)
        .withColumn(
            f"{TARGET_PREFIX}_diff_12", F.col(TARGET) - F.col(f"{TARGET_PREFIX}_lag_12")
        )
        .drop("month_index")
    )


def series_ends(panel: DataFrame) -> DataFrame:
    """Build partial states for ``merge_series_states``: each country's row count and lookback rows."""
    target_df = panel.select("country", *SORT_COLUMNS, log_count(ARRIVALS).alias("y"))
    lookback_df = get_lookback_rows(target_df).select(
        "country",
        F.lit(0).alias("n_rows"),
        F.array(F.struct(*SORT_COLUMNS, "y")).alias("recent"),
    )
    counts_df = panel.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    return lookback_df.unionByName(counts_df, allowMissingColumns=True)


def merge_series_states(states_df: DataFrame) -> DataFrame:
    """Merge partial states into one per country, with ``n_rows`` and the ``recent`` rows, most recent first."""
    recent_rows = F.slice(
        F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, LOOKBACK_ROWS
    )
    return states_df.groupBy("country").agg(
        F.sum("n_rows").alias("n_rows"), recent_rows.alias("recent")
    )


def with_next_row_features(states_df: DataFrame) -> DataFrame:
    """Add the lag and rolling features for each country's next row to the merged states."""
    history_exprs = _build_target_history_exprs(
        [f"get(recent, {i}).y" for i in range(LOOKBACK_ROWS)]
    )
    return states_df.selectExpr(
        "*", "get(recent, 0).month AS last_month", *history_exprs
    )
