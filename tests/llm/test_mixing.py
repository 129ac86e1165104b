"""Test source mix targets against iterative rebalancing, and the knapsack solver against brute force."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import mixing, queries
from tests.compare import assert_rows_equal, to_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def compute_rebalanced_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if words_per_weight * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_optimal_plan(plan, texts, sources):
    """Assert that every plan row is valid and each source's word count is as close to its target as possible."""
    sizes, selected_words = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(corpus.split_words(text))
    targets = compute_rebalanced_targets(sizes)
    assert_rows_equal(
        [row[:4] for row in plan],
        [
            (n, len(corpus.split_words(text)), sizes[sources[n]], targets[sources[n]])
            for n, text in texts.items()
        ],
    )
    for doc_id, size, _, _, words, copies in plan:
        assert copies in (0, 1, 2) and words == copies * size
        selected_words[sources[doc_id]] += words
    for name, target in targets.items():
        reachable_bitset = 1 << int(target // (sizes[name] or 1)) * sizes[name]
        for size in (size for doc_id, size, *_ in plan if sources[doc_id] == name):
            reachable_bitset |= reachable_bitset << size
        reachable_sums = [
            total
            for total, bit in enumerate(f"{reachable_bitset:b}"[::-1])
            if bit == "1"
        ]
        assert abs(selected_words[name] - target) == pytest.approx(
            min(abs(total - target) for total in reachable_sums)
        )


def test_sample_mix_plan_is_optimal(spark, sample):
    columns = (
        corpus.read_sample_column(sample, "documents", name)
        for name in ("text", "source")
    )
    assert_optimal_plan(to_tuples(queries.source_mix(spark, sample)), *columns)


def test_splits_skewed_length_group_and_is_deterministic_per_seed(spark, many_tasks):
    rng = random.Random(0)
    rows = [(n, "w " * 7, "a") for n in range(600)]
    rows += [
        (n, "w " * rng.randrange(60), rng.choice(["a", "B", "é", "😀", "￿", "", None]))
        for n in range(600, 1500)
    ]
    rows += [(1500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS[:-2])] + [
        (2000, None, "wordless")
    ]
    plan = to_tuples(
        mixing.plan_mix(make_documents_df(spark, rows), queries.MIX_CONFIG)
    )
    assert_optimal_plan(plan, *({row[0]: row[i] for row in rows} for i in (1, 2)))
    assert_rows_equal(
        mixing.plan_mix(
            make_documents_df(spark, rows[::-1], partitions=7), queries.MIX_CONFIG
        ),
        plan,
    )
    reseeded_plan = mixing.plan_mix(
        make_documents_df(spark, rows), mixing.MixConfig((3, 1, 2), 1.5, 2, seed=1)
    )
    assert sorted(to_tuples(reseeded_plan)) != sorted(plan)


def test_assigns_weights_to_many_sources_across_tasks(spark, many_tasks):
    rng = random.Random(1)
    source_names = [None, *(f"host{n}.example" for n in range(400))]
    rows = [
        (n, "w " * int(rng.paretovariate(1) % 500), rng.choice(source_names))
        for n in range(1200)
    ]
    plan = to_tuples(
        mixing.plan_mix(make_documents_df(spark, rows), queries.MIX_CONFIG)
    )
    assert_optimal_plan(plan, *({row[0]: row[i] for row in rows} for i in (1, 2)))


def test_unreachable_volume_uses_max_copies_of_weighted_sources(spark):
    docs = make_documents_df(
        spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, "f", "unnamed")]
    )
    plan = mixing.plan_mix(
        docs, mixing.MixConfig({"x": 5, "y": 0.1}, volume=9, max_copies=2)
    )
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 6.0, 2), (3, 0.0, 0)],
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
@settings(database=None, deadline=None, derandomize=True)
def test_knapsack_matches_brute_force_optimum(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected_counts = mixing.solve_knapsack(lengths, counts, budget)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(lengths @ selected_counts - budget) == min_error
        and (selected_counts <= counts).all()
    )


def test_large_budget_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = np.maximum(10**9 // lengths**3, 1)
    budget = int(0.37 * (lengths @ counts))
    quota = mixing.fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ quota == budget and (quota <= counts).all()
    for bucket in np.split(np.arange(20_000), [100, 2000, 10_000]):
        assert quota[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.37, abs=0.02
        )


def test_handles_named_weights_and_duplicate_rows(spark):
    docs = make_documents_df(
        spark,
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c d", None), (2, "e f", "unnamed")],
    )
    mixed_df = mixing.mix(docs, mixing.MixConfig({"x": 1, None: 1}, max_copies=3))
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text"), [(1, "a b"), (None, "c d")] * 2
    )


def test_empty_table(spark):
    assert mixing.mix(make_documents_df(spark, []), queries.MIX_CONFIG).isEmpty()
