"""Single-pass Pearson correlations for many column pairs, using pairwise-complete rows.

Pairs are unpivoted and aggregated by pair index. This keeps the aggregate narrow enough
for code generation regardless of the number of pairs, and partial aggregation leaves one row per
group and pair to shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.reshape import columns_to_array, item_at
from panelkit.session import materialize

# A range below this fraction of the values' magnitude is treated as rounding noise.
ROUNDING_TOLERANCE = 1e-12

_MOMENT_EXPRS = (
    "count(x) AS n_pairs",
    "covar_pop(x, y) AS covariance",
    "avg(x) AS x_mean",
    "avg(y) AS y_mean",
    "stddev_pop(x) AS x_deviation",
    "stddev_pop(y) AS y_deviation",
    "min(x) AS x_min",
    "max(x) AS x_max",
    "min(y) AS y_min",
    "max(y) AS y_max",
)


def _compute_moments(
    source: DataFrame | Moments,
    pairs: Sequence[tuple[str, str]],
    keys: Sequence[str],
    keep_empty: bool,
) -> DataFrame:
    """Compute moments per group and ``pair`` index over the rows where both columns are non-null."""
    if isinstance(source, Moments):
        return source.per_group(pairs) if keys else source.pooled(pairs)
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    packed_df = source.select(
        *keys, columns_to_array(source, columns, "double").alias("cells")
    )
    if keep_empty:
        packed_df = packed_df.union(
            source.sparkSession.sql("SELECT CAST(NULL AS array<double>)")
        )
    x, y = (
        F.get("cells", item_at("pair", map(columns.index, names), "int"))
        for names in zip(*pairs)
    )
    exploded_df = packed_df.selectExpr(
        "*", f"explode(sequence(0, {len(pairs) - 1})) AS pair"
    ).withColumns({"x": x, "y": y})
    complete_df = exploded_df.filter(
        "(x IS NOT NULL AND y IS NOT NULL) OR cells IS NULL"
    )
    return complete_df.groupBy(*keys, "pair").agg(*map(F.expr, _MOMENT_EXPRS))


@dataclass(frozen=True)
class Moments:
    """Materialized per-group moments of column ``pairs``, accepted by the functions below in place of raw rows."""

    rows: DataFrame
    pairs: Sequence[tuple[str, str]]

    @classmethod
    def of(
        cls, df: DataFrame, pairs: Sequence[tuple[str, str]], keys: Sequence[str]
    ) -> Moments:
        return cls(
            materialize(_compute_moments(df, pairs, keys, keep_empty=False)), pairs
        )

    def per_group(self, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        """Return the per-group moments of the requested pairs, reindexed by position in ``pairs``."""
        pair_idx = (
            F.array_position(F.lit(list(map(self.pairs.index, pairs))), F.col("pair"))
            - 1
        )
        return self.rows.withColumn("pair", pair_idx.cast("int")).filter("pair >= 0")

    def pooled(self, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        """Pool the moments into one row per pair, combining within-group and between-group variation."""

        def weighted_mean_sql(expr: str) -> str:
            return f"try_divide(sum(n_pairs * ({expr})), sum(n_pairs))"

        all_pairs_df = self.rows.sparkSession.sql(
            f"SELECT explode(sequence(0, {len(pairs) - 1})) AS pair, 0L AS n_pairs"
        )
        moments_df = self.per_group(pairs).unionByName(
            all_pairs_df, allowMissingColumns=True
        )
        pooled_means_df = moments_df.groupBy("pair").agg(
            *(F.expr(weighted_mean_sql(f"{side}_mean")).alias(side) for side in "xy")
        )
        agg_exprs = [
            "sum(n_pairs) AS n_pairs",
            f"{weighted_mean_sql('covariance + (x_mean - x) * (y_mean - y)')} AS covariance",
        ]
        for side in "xy":
            variance_sql = weighted_mean_sql(
                f"pow({side}_deviation, 2) + pow({side}_mean - {side}, 2)"
            )
            agg_exprs += [
                f"max({side}) AS {side}_mean",
                f"sqrt({variance_sql}) AS {side}_deviation",
            ]
            agg_exprs += [
                f"{agg_func}({side}_{agg_func}) AS {side}_{agg_func}"
                for agg_func in ("min", "max")
            ]
        return (
            moments_df.join(F.broadcast(pooled_means_df), "pair")
            .groupBy("pair")
            .agg(*map(F.expr, agg_exprs))
        )


def _pearson_correlation() -> Column:
    # Spark's corr fails on a constant column in ANSI mode, even in a branch that isn't taken.
    corr_sql = "try_divide(try_divide(covariance, x_deviation), y_deviation)"
    is_defined_sql = f"x_min < x_max AND y_min < y_max AND abs({corr_sql}) < 2"
    return F.expr(
        f"CASE WHEN {is_defined_sql} THEN greatest(-1d, least(1d, {corr_sql})) END"
    )


def compute_target_correlations(
    source: DataFrame | Moments,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    min_pairs: int = 0,
) -> DataFrame:
    """Compute n_pairs and the correlation with ``target`` for each group and ``feature``.

    The correlation is null if either column is constant. Without grouping keys, every feature has a row.
    """
    moments_df = _compute_moments(
        source, [(name, target) for name in features], keys, keep_empty=not keys
    )
    return moments_df.filter(F.col("n_pairs") >= min_pairs).select(
        *keys,
        item_at("pair", features).alias("feature"),
        "n_pairs",
        _pearson_correlation().alias("correlation"),
    )


def compute_correlation_matrix(
    source: DataFrame | Moments, columns: Sequence[str]
) -> DataFrame:
    """Return the correlation matrix as one row per ordered column pair, computing each unordered pair once."""
    pairs = list(combinations_with_replacement(columns, 2))
    a, b = (item_at("pair", names) for names in zip(*pairs))
    correlation = _pearson_correlation()
    ordered_pairs = (
        F.struct(first.alias("column_a"), second.alias("column_b"))
        for first, second in [(a, b), (b, a)]
    )
    return _compute_moments(source, pairs, (), keep_empty=True).select(
        F.inline(F.array_distinct(F.array(*ordered_pairs))),
        "n_pairs",
        F.when((a == b) & correlation.isNotNull(), 1.0)
        .otherwise(correlation)
        .alias("correlation"),
    )


def compute_univariate_r2(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    min_rows: int = 10,
    dimensionless: Callable[[str], bool] = lambda name: False,
) -> DataFrame:
    """Compute r2 and n_rows of a univariate linear regression for each group and ``feature``.

    A constant target gives an r2 of 1; otherwise a constant feature gives 0. A column counts as
    constant if its range is within rounding tolerance relative to its magnitude, which is
    floored at 1 for ``dimensionless`` columns.
    """

    def is_constant_sql(side: str, min_scale: str) -> str:
        return f"{side}_max - {side}_min <= {ROUNDING_TOLERANCE} * greatest(abs({side}_min), abs({side}_max), {min_scale})"

    min_scales = ", ".join(str(int(dimensionless(name))) for name in features)
    r2 = (
        F.when(F.expr(is_constant_sql("y", str(int(dimensionless(target))))), 1.0)
        .when(F.expr(is_constant_sql("x", f"array({min_scales})[pair]")), 0.0)
        .otherwise(F.pow(_pearson_correlation(), 2))
    )
    moments_df = _compute_moments(
        df, [(name, target) for name in features], keys, keep_empty=False
    )
    return moments_df.filter(F.col("n_pairs") >= min_rows).select(
        *keys,
        item_at("pair", features).alias("feature"),
        r2.alias("r2"),
        F.col("n_pairs").alias("n_rows"),
    )


def compute_mean_correlations(
    correlations_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean of the non-null correlations per value (``name``) of each ``level`` column."""
    level_structs = F.array(
        *(
            F.struct(F.lit(level).alias("level"), F.col(level).alias("name"))
            for level in levels
        )
    )
    return (
        correlations_df.select(F.inline(level_structs), "correlation")
        .groupBy("level", "name")
        .agg(
            F.count("correlation").alias("n_correlations"),
            F.avg("correlation").alias("mean_correlation"),
        )
    )
