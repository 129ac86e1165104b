"""Percentiles, box-plot statistics, quantile bins and histograms of a ``value`` column.

Each group is a chart facet, so there are few groups but each can be very large. Spark's exact
``percentile`` is avoided because it holds all distinct values of a group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import finite_or_null
from panelkit.operators.reshape import item_at, wide_to_long
from panelkit.operators.schema import build_keyed_schema
from panelkit.session import get_max_group_rows, create_local_df

QUARTILES = (25, 50, 75)
QUINTILES = (0, 20, 40, 60, 80, 100)
# Values within this relative tolerance of a box-plot fence are not counted as outliers.
FENCE_TOLERANCE = 1e-9

BUCKETS_PER_OCTAVE = 32
BUCKETS_PER_RANGE = 4096
MAX_SUMMARY_ROWS = 20_000


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` and drop nulls. ``feature`` is the column index, which is faster to group by than a name."""
    long_df = wide_to_long(df, id_columns, columns, "double").filter(
        F.col("value").isNotNull()
    )
    return long_df.select(F.col("index").alias("feature"), "value", *id_columns)


def _collect_summary(summary_df: DataFrame, sort_column: str) -> list[Row]:
    """Collect a small per-group summary to the driver, raising if it is too large to broadcast."""
    rows = summary_df.orderBy(sort_column).limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"There are too many groups to chart among {summary_df.columns}"
        )
    return rows


def _materialize_summary(summary_df: DataFrame, sort_column: str) -> DataFrame:
    return create_local_df(
        summary_df.sparkSession,
        _collect_summary(summary_df, sort_column),
        summary_df.schema,
    )


def _collect_rank_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> list[Row]:
    """Count values per bucket (``cell``) in each range and collect the buckets that contain a target rank."""
    range_window = Window.partitionBy(*keys, "span_rank")
    counts_df = (
        bucketed_df.groupBy(*keys, "span_rank", "total", "cell")
        .agg(
            *map(
                F.expr, ["count(*) AS size", "min(value) AS low", "max(value) AS high"]
            )
        )
        .withColumns(
            {
                "rank": F.col("span_rank")
                + F.sum("size").over(range_window.orderBy("cell"))
                - F.col("size"),
                "total": F.coalesce("total", F.sum("size").over(range_window)),
            }
        )
    )
    predicates = (
        f"({p} * (total - 1) BETWEEN 100 * rank - 99 AND 100 * (rank + size) - 1)"
        for p in percents
    )
    return _collect_summary(
        counts_df.filter(" OR ".join(predicates)).select(
            *keys, "low", "high", "rank", "size", "total"
        ),
        "rank",
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return ``n_values`` and exact ``percentiles`` per group, interpolated at zero-based rank (n - 1) * p.

    Avoids sorting the input. A log-scale histogram locates the buckets containing the target
    ranks, and each further scan subdivides only those buckets until each has one distinct value.
    Two scans are usually enough, and each shuffles only its histogram. The scans run eagerly.
    """
    spark = df.sparkSession
    df = df.select(*keys, F.col("value").cast("double")).filter(
        finite_or_null("value").isNotNull()
    )
    bucketed_df = df.selectExpr(
        "*",
        "0L AS span_rank",
        "CAST(NULL AS BIGINT) AS total",
        f"signum(value) * coalesce(floor((log2(abs(value)) + 1100) * {BUCKETS_PER_OCTAVE}), 0) AS cell",
    )
    range_schema = build_keyed_schema(
        df, keys, "low double, high double, span_rank bigint, size bigint, total bigint"
    )
    resolved: dict[tuple, list[Row]] = {}
    while True:
        buckets = _collect_rank_buckets(bucketed_df, keys, percents)
        for bucket in buckets:
            if bucket.low == bucket.high:
                resolved.setdefault(bucket[: len(keys)], []).append(bucket)
        unresolved = [bucket for bucket in buckets if bucket.low < bucket.high]
        if not unresolved:
            break
        joined_df = df.join(
            F.broadcast(create_local_df(spark, unresolved, range_schema)), list(keys)
        )
        bucketed_df = joined_df.filter("value BETWEEN low AND high").selectExpr(
            *keys,
            "value",
            "span_rank",
            "total",
            f"IF(size <= {get_max_group_rows(spark)}, value, floor((value - low) / (high - low) * {BUCKETS_PER_RANGE})) AS cell",
        )

    def interpolate_percentile(buckets: list[Row], percent: int) -> float:
        def get_value_at(rank: int) -> float:
            return next(
                bucket.low
                for bucket in buckets
                if bucket.rank <= rank < bucket.rank + bucket.size
            )

        rank, remainder = divmod(percent * (buckets[0].total - 1), 100)
        lower_value = get_value_at(rank)
        return (
            lower_value + (get_value_at(rank + 1) - lower_value) * remainder / 100
            if remainder
            else lower_value
        )

    rows = (
        (
            *group,
            buckets[0].total,
            [interpolate_percentile(buckets, p) for p in percents],
        )
        for group, buckets in resolved.items()
    )
    return create_local_df(
        spark,
        rows,
        build_keyed_schema(df, keys, "n_values bigint, percentiles array<double>"),
    )


def compute_box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count per group, using the 1.5 * IQR rule."""
    quartiles_df = compute_exact_percentiles(df, keys, QUARTILES).selectExpr(
        *keys,
        "percentiles[0] AS q1",
        "percentiles[1] AS median",
        "percentiles[2] AS q3",
    )
    fences_df = quartiles_df.selectExpr(
        "*", "q1 - 1.5d * (q3 - q1) AS low", "q3 + 1.5d * (q3 - q1) AS high"
    )
    within_fences = f"value BETWEEN low - {FENCE_TOLERANCE} * abs(low) AND high + {FENCE_TOLERANCE} * abs(high)"
    return (
        df.filter(finite_or_null("value").isNotNull())
        .join(F.broadcast(fences_df), list(keys))
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"least(q1, min(value) FILTER (WHERE {within_fences})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(value) FILTER (WHERE {within_fences})) AS whisker_high"
            ),
            F.expr(f"count_if(NOT ({within_fences})) AS n_outliers"),
        )
        .select(
            *keys,
            "n_values",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )


def compute_quantile_edges(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int] = QUINTILES
) -> DataFrame:
    """Compute quantile bin ``edges`` per group. Edges are deduplicated, so constant groups are dropped."""
    edges_df = compute_exact_percentiles(df, keys, percents).selectExpr(
        *keys, "array_distinct(percentiles) AS edges"
    )
    return F.broadcast(edges_df.filter("size(edges) > 1"))


def assign_quantile_bin(column: str, percents: Sequence[int] = QUINTILES) -> Column:
    """Return the 1-based bin index given ``edges``. Bins are right-closed; the first also includes its lower edge."""
    return F.expr(
        " + ".join(
            [
                "1",
                *(
                    f"IF({column} > get(edges, {i}), 1, 0)"
                    for i in range(1, len(percents))
                ),
            ]
        )
    )


def _equal_width_bin_sql(column: str, low: str, high: str, n_bins: int) -> str:
    """Build SQL for the 1-based index of an equal-width bin between ``low`` and ``high`` inclusive."""
    bin_offset = f"floor(try_divide({n_bins} * ({column} - {low}), {high} - {low}))"
    return f"CAST(least({n_bins}, 1 + coalesce({bin_offset}, 0)) AS INT)"


def compute_histogram(
    df: DataFrame, key: str, n_bins: int, extremes_df: DataFrame | None = None
) -> DataFrame:
    """Count values in ``n_bins`` equal-width bins between each group's min and max, including empty bins.

    To save a scan, pass ``extremes_df``: a subset of the values that includes each group's min and max.
    """
    min_max_df = (
        (df if extremes_df is None else extremes_df)
        .groupBy(key)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    padding = "IF(low = high, 0.5d, 0d)"
    ranges_df = _materialize_summary(
        min_max_df.selectExpr(
            key, f"low - {padding} AS low", f"high + {padding} AS high"
        ),
        key,
    )
    bin_expr = _equal_width_bin_sql("value", "low", "high", n_bins)
    binned_df = df.join(F.broadcast(ranges_df), key).selectExpr(
        key, "low", "high", f"{bin_expr} AS bin", "value"
    )
    all_bins_df = ranges_df.selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin")
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(key, "bin", "low", "high")
        .agg(F.count("value").alias("n_values"))
        .selectExpr(
            key,
            "bin",
            f"low + (bin - 1) * (high - low) / {n_bins} AS lower_edge",
            f"low + bin * (high - low) / {n_bins} AS upper_edge",
            "n_values",
        )
    )


def compute_density_grid(
    points_df: DataFrame, key: str, x: str, y: str, n_bins: int
) -> DataFrame:
    """Compute an equal-width 2D histogram over each group's x and y ranges, omitting empty cells."""
    axes = {"x": x, "y": y}
    min_max_exprs = (
        f"{agg}({name}) AS {axis}_{agg}"
        for axis, name in axes.items()
        for agg in ("min", "max")
    )
    ranges_df = _materialize_summary(
        points_df.groupBy(key).agg(*map(F.expr, min_max_exprs)), key
    )
    bin_exprs, centre_exprs = [], []
    for axis, name in axes.items():
        low, high = f"{axis}_min", f"{axis}_max"
        bin_exprs.append(
            f"{_equal_width_bin_sql(name, low, high, n_bins)} AS {axis}_bin"
        )
        centre_exprs.append(
            f"{low} + ({axis}_bin - 0.5d) * ({high} - {low}) / {n_bins} AS {axis}_centre"
        )
    return (
        points_df.join(F.broadcast(ranges_df), key)
        .selectExpr(*ranges_df.columns, *bin_exprs)
        .groupBy(*ranges_df.columns, "x_bin", "y_bin")
        .count()
        .selectExpr(key, "x_bin", "y_bin", *centre_exprs, "count AS n_points")
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], accuracy: int
) -> DataFrame:
    """Estimate each ``percent`` of each ``feature`` in one scan, with a rank error of at most n_values / accuracy."""
    fractions = ", ".join(f"{p / 100}d" for p in percents)
    sketches = ", ".join(
        f"named_struct('n_values', count({name}), "
        f"'estimates', percentile_approx(CAST({name} AS DOUBLE), array({fractions}), {accuracy}))"
        for name in columns
    )
    return (
        df.selectExpr(f"array({sketches}) AS sketches")
        .selectExpr("posexplode(sketches) AS (index, sketch)")
        .selectExpr(
            "index",
            "sketch.n_values",
            "posexplode(sketch.estimates) AS (place, estimate)",
        )
        .select(
            item_at("index", columns).alias("feature"),
            F.expr(f"array({', '.join(map(str, percents))})[place] AS percent"),
            "n_values",
            "estimate",
        )
    )
