"""Linear regression. Spark aggregates rows into a covariance matrix; only that small matrix is solved."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.functions.text import quoted
from panelkit.models.linear import LinearFit, fit_linear
from panelkit.operators.correlation import Moments
from panelkit.operators.reshape import item_at, wide_to_long
from panelkit.operators.schema import build_keyed_schema
from panelkit.operators.series import POSITION, number_rows_by_range_partition
from panelkit.operators.tasks import map_rows
from panelkit.session import create_local_df, estimate_num_partitions

ROWS_PER_RANGE_PARTITION = 1_000_000


def _compute_moments(df: DataFrame, variables: Sequence[str], key: str) -> DataFrame:
    """Compute the ``fit_linear`` arguments per group, skipping rows with a missing variable."""
    names = [quoted(name) for name in variables]
    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(names, 2)
    )
    return (
        df.dropna(subset=names)
        .groupBy(key)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"array({', '.join(f'avg({name})' for name in names)}) AS means"),
            F.expr(f"array({', '.join(covariances)}) AS covariances"),
            F.expr(
                f"array({', '.join(f'min({name}) < max({name})' for name in names)}) AS varies"
            ),
        )
    )


def fit_pooled(df: DataFrame, features: Sequence[str], target: str) -> LinearFit | None:
    """Fit a pooled regression on all complete rows, or return None if there are none.

    Each row of the covariance matrix is aggregated as a separate group. This keeps the aggregate within
    the code generation field limit, which the full matrix exceeds with six or more variables.
    """
    variables = [*features, target]
    names = [quoted(name) for name in variables]
    rows = sorted(
        wide_to_long(df.dropna(subset=names), names, variables, "double")
        .groupBy("index")
        .agg(
            *map(F.expr, ["count(*)", "avg(value)", "min(value) < max(value)"]),
            F.expr(
                f"array({', '.join(f'covar_pop(value, {name})' for name in names)})"
            ),
        )
        .collect()
    )
    if not rows:
        return None
    _, counts, means, varies, covariances = map(np.array, zip(*rows))
    return fit_linear(
        int(counts[0]), means, covariances[np.triu_indices(len(rows))], varies
    )


def fit_from_moments(moments: Moments, variables: Sequence[str]) -> LinearFit | None:
    """Fit a pooled regression like ``fit_pooled``, using precomputed moments.

    All variables must be present in the same rows. The last variable is the target.
    """
    pairs = list(combinations_with_replacement(variables, 2))
    rows = sorted(moments.pooled(pairs).collect())
    diagonal = [row for row, (a, b) in zip(rows, pairs) if a == b]
    stats = [row.x_mean for row in diagonal], [row.covariance for row in rows]
    if not rows[0].n_pairs:
        return None
    return fit_linear(
        rows[0].n_pairs,
        *map(np.array, stats),
        np.array([row.x_min < row.x_max for row in diagonal]),
    )


def fit_per_group(
    df: DataFrame, key: str, features: Sequence[str], target: str, min_rows: int
) -> DataFrame:
    """Fit each group and return n_rows, r2 and a ``coef_`` column per feature, standardized within the group."""
    coef_columns = [f"coef_{name}" for name in features]
    stats_ddl = ", ".join(f"{quoted(name)} double" for name in ["r2", *coef_columns])
    schema = build_keyed_schema(df, [key], f"n_rows bigint, {stats_ddl}")

    def solve(rows: list[dict]) -> Iterable[dict]:
        for row in rows:
            group = row.pop(key)
            fit = fit_linear(**row)
            yield {
                key: group,
                "n_rows": fit.n_rows,
                "r2": fit.r2,
                **dict(zip(coef_columns, fit.weights)),
            }

    return map_rows(
        _compute_moments(df, [*features, target], key).filter(
            F.col("n_rows") >= min_rows
        ),
        solve,
        schema,
    )


def build_coefficient_table(
    spark: SparkSession, fit: LinearFit | None, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with its standardized coefficient, sorted by descending absolute value."""
    schema = StructType.fromDDL(
        "feature string, coefficient double, intercept double, r2 double, n_rows bigint"
    )
    ranked_features = (
        sorted(zip(features, fit.weights), key=lambda pair: -abs(pair[1]))
        if fit
        else []
    )
    rows = [
        (name, weight, fit.target_mean, fit.r2, fit.n_rows)
        for name, weight in ranked_features
    ]
    return create_local_df(spark, rows, schema)


def build_prediction_column(fit: LinearFit | None, features: Sequence[str]) -> Column:
    """Build an expression for each row's predicted value; null if the fit is None or not unique."""
    if fit is None or not fit.unique:
        return F.lit(None).cast("double")
    terms = (
        f"{float(b)!r}d * ({quoted(name)} - {float(m)!r}d)"
        for name, b, m in zip(features, fit.slopes, fit.means)
    )
    return F.expr(" + ".join([f"{fit.target_mean!r}d", *terms]))


def compute_permutation_importance(
    df: DataFrame,
    fit: LinearFit | None,
    features: Sequence[str],
    target: str,
    row_id: str,
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Compute the drop in R-squared from permuting each feature, averaged over ``repeats`` and in expectation.

    Rows are numbered in several random orderings by range-sorting on hashes of ``row_id``. In each repeat,
    a row in the baseline ordering takes the feature value at the same position in another ordering. Every
    permutation of the full table is therefore equally likely, regardless of partitioning.

    A permutation preserves the sum of a feature's squared effects, so the squared error increases by the sum
    of 2 * (effect - given) * (residual + effect), where ``given`` is the permuted effect. This is linear in
    ``given``, so each position only needs its mean over the repeats, which tasks pre-aggregate before the shuffle.
    """
    if fit is None or fit.target_variance == 0:
        schema_ddl = "feature string, importance double, expected_importance double, n_rows bigint"
        return create_local_df(df.sparkSession, [], StructType.fromDDL(schema_ddl))
    value_columns = [f"value_{index}" for index in range(len(features))]
    is_baseline = F.col("order") == 0
    replicated_df = (
        df.select(row_id, *features, target)
        .dropna()
        .toDF("id", *value_columns, "target")
        .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(repeats))))
        .withColumn("target", F.when(is_baseline, F.col("target")))
    )
    # Hashes don't compress, so compute the sort key during the sort instead of storing it as a column.
    sort_key = F.xxhash64("id", F.lit(seed), "order")
    n_ranges = max(
        estimate_num_partitions(df),
        (repeats + 1) * fit.n_rows // ROWS_PER_RANGE_PARTITION,
    )
    numbered_df = number_rows_by_range_partition(
        replicated_df,
        "order",
        [sort_key, "id"],
        n_ranges,
        few_keys=True,
        n_aligned=repeats + 1,
    )
    effects = [
        (F.col(name) - float(mean)) * float(b)
        for name, mean, b in zip(value_columns, fit.means, fit.slopes)
    ]
    by_position_df = numbered_df.groupBy(POSITION).agg(
        F.max(F.col("target") - sum(effects, F.lit(fit.target_mean))).alias("residual"),
        F.array(*(F.max(F.when(is_baseline, effect)) for effect in effects)).alias(
            "effects"
        ),
        F.array(
            *(F.sum(F.when(~is_baseline, effect)) / repeats for effect in effects)
        ).alias("given"),
    )
    effect_diff = F.col("effect") - F.get("given", "index")
    expected = F.lit(
        [float(2 * weight**2 / fit.target_variance) for weight in fit.weights]
    )
    return (
        by_position_df.select(
            "residual", "given", F.posexplode("effects").alias("index", "effect")
        )
        .groupBy("index")
        .agg(
            (
                F.avg(2 * effect_diff * (F.col("residual") + F.col("effect")))
                / fit.target_variance
            ).alias("importance")
        )
        .select(
            item_at("index", features).alias("feature"),
            "importance",
            F.get(expected, "index").alias("expected_importance"),
            F.lit(fit.n_rows).cast("bigint").alias("n_rows"),
        )
    )
