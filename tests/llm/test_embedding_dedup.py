"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import binary_codes, embedding_dedup, queries
from panelkit.llm.embedding_dedup import find_near_duplicate_vectors
from panelkit.llm.embedding_recall import estimate_edge_recall
from tests.compare import assert_rows_equal, to_tuples
from tests.llm import corpus


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return corpus.with_conflicting_columns(df)


def points_to_df(spark, points, labels):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": range(len(points)), "embedding": list(points), "label": labels}
        )
    )


def brute_force_dedup(points, labels):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    components = corpus.smallest_reachable(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_id, n == component_id)
        for n, component_id in components.items()
    ]


def add_near_threshold_neighbours(points, rng):
    """Return the points plus one neighbour each, with cosine similarity close to the threshold."""
    unit_vectors = binary_codes.normalize_rows(points)
    orthogonal = rng.normal(size=points.shape)
    orthogonal = binary_codes.normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.92, 0.95, (len(points), 1))
    return np.vstack(
        [points, cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )


def test_sample_embeddings_match_brute_force(spark, sample):
    points, labels = (
        corpus.read_sample_column(sample, "embeddings", name)
        for name in ("embedding", "label")
    )
    points, labels = (
        np.array([column[n] for n in range(len(column))]) for column in (points, labels)
    )
    assert_rows_equal(
        queries.embedding_near_duplicates(spark, sample),
        brute_force_dedup(points, labels),
    )


@pytest.mark.parametrize(
    ("dimensions", "offset"), [(64, 0), (64, 1.5), (200, 0), (5, 0)]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    points = add_near_threshold_neighbours(
        rng.normal(offset, size=(800, dimensions)), rng
    )
    labels = np.arange(1600) % 2
    actual = np.array(
        sorted(
            to_tuples(
                find_near_duplicate_vectors(
                    points_to_df(spark, points, labels), group_column="label"
                )
            )
        )
    )
    expected = np.array(brute_force_dedup(points, labels))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected[:, 1].sum() > 0


@pytest.mark.parametrize("spread", [0.05, 0.12])
def test_dense_cluster_edge_counts_are_exact_across_balls_and_tiles(
    spark, many_tasks, spread
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + spread * rng.normal(size=(150, 32))
    points = np.vstack([rng.normal(size=(300, 32)), cluster, cluster[:10], cluster[:3]])
    labels = np.zeros(len(points), int)
    assert_rows_equal(
        find_near_duplicate_vectors(points_to_df(spark, points, labels), tile_side=20),
        brute_force_dedup(points, labels),
    )


def test_near_duplicates_avoid_pairwise_comparison(spark, monkeypatch):
    entry_counts = []
    original_gathered = embedding_dedup._gathered

    def gathered_spy(entries):
        entry_counts.append(entries.count())
        return original_gathered(entries)

    monkeypatch.setattr(embedding_dedup, "_gathered", gathered_spy)
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=64) + 0.03 * rng.normal(size=(2000, 64)),
            rng.normal(size=(4000, 64)),
        ]
    )
    result_df = find_near_duplicate_vectors(
        points_to_df(spark, points, np.zeros(6000, int)), tile_side=50
    )
    assert_rows_equal(
        result_df,
        [(n, 1999, 0, n == 0) if n < 2000 else (n, 0, n, True) for n in range(6000)],
    )
    assert sum(entry_counts) < 30 * len(points)


def test_rotation_lowers_the_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = binary_codes.normalize_rows(
        rng.normal(0.5, np.linspace(0.1, 3, 16), (2000, 16))
    )
    centred = points - points.mean(axis=0)
    assert (
        np.abs(centred @ binary_codes.learn_rotation(centred, rng)).sum()
        > 1.15 * np.abs(centred).sum()
    )
    codes = binary_codes.fit_codes(points, 0.93, 10**7, 0.99)
    bits = codes.encode(points)[:, :, None] >> np.arange(codes.width) & 1
    assert (
        codes.width > 8
        and codes.recall >= 0.99
        and np.abs(bits.mean(axis=0) - 0.5).max() < 0.06
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    isolated_rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (4, [1e-300, 2e-300], 1),
    ]
    expected = [
        (3, 3, 3, True),
        (3, 3, 3, False),
        (None, 3, 3, False),
        (4, 3, 3, False),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, isolated_rows + duplicate_rows), group_column="label"
    )
    assert_rows_equal(
        result_df, expected + [(n, 0, n, True) for n, *_ in isolated_rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_blockwise_recall_estimate_matches_brute_force(spark, many_tasks):
    rng = np.random.default_rng(4)
    points = add_near_threshold_neighbours(rng.normal(size=(150, 4)), rng)
    labels = np.arange(300) % 2
    ground_truth = brute_force_dedup(points, labels)
    undercounted_df = spark.createDataFrame(
        [(n, max(degree - 1, 0)) for n, degree, *_ in ground_truth],
        "vec_id long, n_links long",
    )
    query_degrees = [degree for _, degree, *_ in ground_truth[::3]]
    n_found = sum(query_degrees) - np.count_nonzero(query_degrees).item()
    embeddings_df = points_to_df(spark, points, labels)
    recall_df = estimate_edge_recall(
        embeddings_df,
        undercounted_df,
        group_column="label",
        one_query_in=3,
        block_rows=20,
    )
    assert_rows_equal(
        recall_df, [(100, n_found, sum(query_degrees), n_found / sum(query_degrees))]
    )


def test_recall_estimate_handles_edge_case_rows(spark):
    duplicate_rows = [(100, [1.0, 2.0], 1), (100, [1.0, 2.0], 1), (None, [2.0, 4.0], 1)]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *duplicate_rows,
            (200, None, 1),
            (300, [1.0, 2.0], None),
            (400, [math.nan, 2.0], 1),
        ],
    )
    result_df = find_near_duplicate_vectors(embeddings_df, group_column="label")
    assert_rows_equal(
        estimate_edge_recall(embeddings_df, result_df, group_column="label"),
        [(5, 4, 4, 1.0)],
    )
    assert_rows_equal(
        estimate_edge_recall(embeddings_df.limit(0), result_df.limit(0)),
        [(0, 0, 0, None)],
    )
