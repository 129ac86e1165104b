"""Test the shared corpus helpers: tokenization, batching, sampling, row keys and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.batches import split_batches, sum_over_partitions
from panelkit.llm.components import connected_components
from panelkit.llm.rows import KeyedRows, ScratchSpace, bounded_sample, most_frequent
from panelkit.llm.words import Words
from tests.compare import assert_rows_equal, to_tuples
from tests.llm import corpus

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAZ É\0\n\x1c", "abcdefg", "x" * 47])).map("".join)
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None, derandomize=True)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in corpus.split_words(text)]
    assert words.counts.tolist() == [len(corpus.split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_batch_size_is_bounded_except_for_oversized_rows():
    texts = ["short"] * 500 + ["x" * 5000] * 3 + ["short"] * 500
    batches = list(split_batches([pa.record_batch([texts], ["text"])], 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 2000 or len(batch) == 1 for batch in batches)


@pytest.mark.parametrize("tasks_per_sum", [12, 3])
def test_sums_arrays_across_partitions(spark, many_tasks, tasks_per_sum):
    def sum_partition(batches):
        partial_sums = np.zeros(100_000, np.int64)
        for batch in batches:
            np.add.at(
                partial_sums,
                batch["id"].to_numpy() % 3 * 49_999,
                batch["id"].to_numpy() * -(10**9),
            )
        return partial_sums

    total = sum_over_partitions(
        spark.range(9, numPartitions=12), sum_partition, 100_000, tasks_per_sum
    )
    assert (
        total[[0, 49_999, 99_998]].tolist() == [-9e9, -12e9, -15e9]
        and np.count_nonzero(total) == 3
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sorted(to_tuples(bounded_sample(spark.range(5000, numPartitions=n), "id", 400)))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and 280 < len(single_partition) <= 400
    assert bounded_sample(spark.range(400), "id", 400).count() == 400


def test_most_frequent_never_splits_a_tie(spark):
    counts_df = spark.createDataFrame([(9,), (5,), (5,), (1,)], "count long")
    assert [most_frequent(counts_df, n).count() for n in range(6)] == [0, 1, 1, 3, 4, 4]


def test_row_keys_are_unique_and_ordered_by_id_with_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("b",)], "`the.id` string")
    keyed_rows = sorted(to_tuples(KeyedRows.of(df, "the.id").select(id="the.id")))
    assert [row_id for _, row_id in keyed_rows] == ["a", "b", "b", None] and len(
        dict(keyed_rows)
    ) == 4


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 900)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((5000, node) for node in nodes[400:800]),
        (7000, 7000),
    ]
    edges += zip(nodes[800::2], nodes[801::2])
    expected = corpus.smallest_reachable([*nodes, 5000, 7000], edges)
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            scratch.store(spark.createDataFrame(edges, "a long, b long")),
            scratch,
            links_per_task=150,
        )
        assert_rows_equal(
            components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )
