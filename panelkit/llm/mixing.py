"""Mix sources to target weights by sampling whole documents to fill each source's word budget.

Each source is included in full as many times as its target allows. The remainder is sampled,
stratified by exact document length. Most of that budget is allocated proportionally to preserve
the source's length distribution, and a bounded knapsack fills the rest as exactly as possible.
A seeded ordering then determines which documents of each length are selected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import Columns, map_chunks
from panelkit.llm.rows import KeyedRows, ScratchSpace
from panelkit.llm.words import Words
from panelkit.operators.series import POSITION, number_rows_by_range_partition
from panelkit.session import materialize, estimate_num_partitions

# Number of words in each budget reserved for the knapsack solver, whose cost grows with this value.
KNAPSACK_WORDS = 20_000


@dataclass(frozen=True)
class MixConfig:
    """Target composition of the data mix.

    ``weights`` maps each source to its weight (0 if missing), or is a sequence assigned cyclically to
    the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word
    count. No document is included more than ``max_copies`` times; a source's shortfall is
    redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 1
    seed: int = 0


def solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the item count per length that brings the total closest to ``budget``, preferring earlier lengths.

    Each count is split into bundles of 1, 2, 4, ... items, reducing the problem to subset sum. The DP
    table records the bundle that first reached each sum.
    """
    backpointers = np.full(2 * budget + 1, -1, np.int32)
    bundles = []
    reachable = np.arange(2 * budget + 1) == 0
    for length_index, (length, remaining) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        n_items = 1
        while remaining and not reachable[budget]:
            n_items = min(n_items, remaining)
            sums = (
                np.flatnonzero(
                    reachable[: -n_items * length] & ~reachable[n_items * length :]
                )
                + n_items * length
            )
            reachable[sums], backpointers[sums] = True, len(bundles)
            bundles.append((length_index, n_items))
            remaining = remaining - n_items
            n_items = 2 * n_items
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        length_index, n_items = bundles[backpointers[total]]
        selected_counts[length_index] += n_items
        total -= n_items * lengths[length_index]
    return selected_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to sample so that the word count is closest to ``budget``."""
    rng = np.random.default_rng(seed)
    proportional_budget = max(0, budget - KNAPSACK_WORDS)
    expected_counts = counts * (proportional_budget / (lengths @ counts))
    quota = np.floor(expected_counts).astype(np.int64)
    # Round up with probability roughly equal to the fractional part, so rare long documents can still be sampled.
    round_up_order = np.argsort(
        rng.random(len(expected_counts)) - (expected_counts - quota)
    )
    round_up_order = round_up_order[quota[round_up_order] < counts[round_up_order]]
    quota[
        round_up_order[
            np.cumsum(lengths[round_up_order]) <= proportional_budget - lengths @ quota
        ]
    ] += 1
    order = rng.permutation(len(lengths))
    quota[order] += solve_knapsack(
        lengths[order], (counts - quota)[order], int(budget - lengths @ quota)
    )
    return quota


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``. Sources can have high cardinality (e.g. web hosts), so a range sort numbers them."""
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_sort_keys = sources.withColumns(
        {"list": F.lit(0), "unnamed": F.isnull("source")}
    )
    numbered = number_rows_by_range_partition(
        with_sort_keys,
        "list",
        ["unnamed", "source"],
        estimate_num_partitions(sources),
        few_keys=True,
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col(POSITION) - 1) % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Return the words allocated per unit of weight, after accounting for sources that have reached their ``cap``.

    Redistributing the excess is Newton's method on a concave piecewise linear function, so it converges exactly in a few steps.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or (
            updated := (volume * total_words - capped_words) / uncapped_weight
        ) <= words_per_weight * (1 + 1e-14):
            return words_per_weight
        words_per_weight = updated


def _targets(
    length_counts: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each source's size and target, with the target split into full ``passes`` and a remaining ``budget``."""
    sizes = scratch.store(
        length_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
    )
    cap = F.col("source_size") * config.max_copies
    sources = scratch.store(
        _with_source_weights(sizes, config.weights).withColumn("cap", cap)
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    return (
        sources.select("source", "source_size", target.alias("target"))
        .withColumn(
            "passes",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "budget", F.round(F.expr("target - passes * source_size")).cast("long")
        )
    )


def _join_sources(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys`` using null-safe equality."""
    right = right.withColumnsRenamed(
        {name: f"its_{name}" for name in ("source", *keys)}
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"its_{name}")) for name in ("source", *keys)
    ]
    return left.join(right, join_conditions, how).drop(
        *(f"its_{name}" for name in ("source", *keys))
    )


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Return the ``quota`` of documents that get an extra copy, per source and size. Each group has one row per distinct length."""

    def fit_source_budget(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        quota = fit_budget(
            table["size"].to_numpy(),
            table["count"].to_numpy(),
            table["budget"][0].as_py(),
            seed,
        )
        return table.select(["source", "size"]).append_column("quota", pa.array(quota))

    with_budgets = _join_sources(
        length_counts.filter("size > 0"),
        targets.filter("budget > 0").select("source", "budget"),
    )
    return with_budgets.groupBy("source").applyInArrow(
        fit_source_budget, "source string, size long, quota long"
    )


def _count_words(part: pa.RecordBatch) -> Columns:
    return part["key"], part["source"], Words.of(part["text"]).counts


def _build_plan(texts: DataFrame, config: MixConfig) -> DataFrame:
    with ScratchSpace(texts.sparkSession) as scratch:
        texts = texts.withColumn("source", F.col("source").cast("string"))
        doc_sizes = scratch.store(
            map_chunks(texts, _count_words, "key long, source string, size long")
        )
        # Range partitioning and sorting keep each (source, size) group in a few contiguous runs, however large it is.
        sort_keys = "source", "size", F.xxhash64("key", F.lit(config.seed)), "key"
        sorted_docs = doc_sizes.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        rows = scratch.store(
            sorted_docs.withColumns(
                {"run": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
            )
        )
        runs = rows.groupBy("source", "size", "run").agg(
            F.count(F.lit(1)).alias("count"), F.min("slot").alias("first")
        )
        runs = scratch.store(runs)
        length_counts = runs.groupBy("source", "size").agg(
            F.sum("count").alias("count")
        )
        targets = _targets(runs, config, scratch)
        n_preceding = F.sum("count").over(
            Window.partitionBy("source", "size").orderBy("run")
        ) - F.col("count")
        runs = _join_sources(
            runs,
            _compute_quotas(length_counts, targets, config.seed),
            "size",
            how="left",
        )
        runs = runs.withColumn(
            "end", F.col("first") + F.coalesce("quota", F.lit(0)) - n_preceding
        )
        joined = _join_sources(rows, _join_sources(runs, targets), "size", "run")
        copies = (F.col("passes") + (F.col("slot") < F.col("end")).cast("long")).alias(
            "copies"
        )
        return materialize(
            joined.select(
                "key",
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                copies,
            )
        )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size`` in words, ``source_size``, ``target``, words ``taken`` and ``copies``.

    Null is treated as a separate source. A null or blank text has size 0 and is included only in full
    passes over its source. Duplicate rows and rows with a null id are treated like any other row. The
    seed breaks ties, so results are deterministic regardless of partitioning. Empty input returns no
    rows, and other columns are ignored.
    """
    keyed = KeyedRows.of(docs, id_column)
    return keyed.with_ids(
        _build_plan(keyed.select(text=text_column, source=source_column), config)
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows with all their columns, each repeated according to its ``copies`` in ``plan_mix``."""
    keyed = KeyedRows.of(docs, id_column)
    return keyed.repeated(
        _build_plan(keyed.select(text=text_column, source=source_column), config)
    )
