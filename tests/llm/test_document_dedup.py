"""Tests for exact and near-duplicate detection against SQL and brute-force references."""

import random

import pytest
from pyspark.sql import functions as F

from panelkit.llm import exact_dedup, minhash_dedup, queries, queries_sql, rows
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)


def expected_exact_duplicates(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(b"".join((text or "").encode().split()), []).append(
            (-len(text or ""), doc_id)
        )
    return [
        (n, min(group)[1], len(group), n == min(group)[1])
        for group in groups.values()
        for _, n in group
    ]


def test_exact_duplicates_match_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample), sample, queries_sql.EXACT_DUPLICATES
    )


def test_exact_dedup_handles_edge_case_texts(spark):
    assert_rows_equal(
        exact_dedup.duplicate_groups(make_documents_df(spark, EDGE_CASE_TEXTS * 2)),
        expected_exact_duplicates(EDGE_CASE_TEXTS * 2),
    )


def test_exact_dedup_is_correct_across_partitions_despite_hash_collisions(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long") % 2)
    rng = random.Random(0)
    texts = ["abab ab"] * 100 + [
        "".join(rng.choices("ab ", k=rng.randrange(12))) for _ in range(200)
    ]
    assert_rows_equal(
        exact_dedup.duplicate_groups(make_documents_df(spark, texts), block_bytes=2),
        expected_exact_duplicates(texts),
    )


def test_near_duplicates_match_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.near_duplicates(spark, sample), sample, queries_sql.NEAR_DUPLICATES
    )


def test_near_dedup_handles_threshold_transitive_matches_and_edge_case_texts(spark):
    words = generate_words(404, 1)
    chain_words = generate_words(1200, 2)
    # The first text has 400 shingles. The second shares 300 (exactly the 0.75 threshold) and the third shares 299.
    texts = [
        words,
        words[:304],
        words[-303:],
        words[:8],
        words[:7],
        *(chain_words[start : start + 200] for start in range(0, 900, 25)),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    expected = corpus.expected_near_duplicates(texts)
    assert [row[2] for row in expected[:7]] == [0, 0, 2, 3, 3, 5, 5]
    assert_rows_equal(
        minhash_dedup.near_duplicate_classes(make_documents_df(spark, texts)), expected
    )


def test_near_dedup_finds_all_matches_in_skewed_buckets_without_broadcast(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    original = generate_words(130, 3)
    shared_prefix = generate_words(60, 4)
    texts = [apply_random_edits(original, 1 + seed % 4, seed) for seed in range(400)]
    texts += [
        shared_prefix + generate_words(5 + seed % 40, seed) for seed in range(100, 250)
    ]
    texts = list(map(" ".join, texts))
    assert_rows_equal(
        minhash_dedup.near_duplicate_classes(make_documents_df(spark, texts)),
        corpus.expected_near_duplicates(texts),
    )


def test_candidate_pairs_scale_linearly_with_group_size(spark, monkeypatch):
    candidate_counts = []
    original_confirm = minhash_dedup._SimilaritySearch._confirm

    def count_and_confirm(search, pairs_df):
        candidate_counts.append(pairs_df.select("key", "other").distinct().count())
        return original_confirm(search, pairs_df)

    monkeypatch.setattr(minhash_dedup._SimilaritySearch, "_confirm", count_and_confirm)
    original = generate_words(200, 5)
    shared_prefix = generate_words(70, 6)
    texts = [apply_random_edits(original, 2, seed) for seed in range(1500)] + [
        shared_prefix + generate_words(30, seed) for seed in range(10, 1510)
    ]
    assert (
        minhash_dedup.drop_near_duplicates(
            make_documents_df(spark, map(" ".join, texts))
        ).count()
        == 1501
    )
    assert sum(candidate_counts) < 20 * len(texts)


@pytest.mark.parametrize(
    "drop", [exact_dedup.drop_duplicates, minhash_dedup.drop_near_duplicates]
)
def test_treats_null_and_duplicate_ids_as_separate_documents(spark, drop):
    expected = [
        (1, "same text", "a"),
        (1, "another text", None),
        (None, "without an id", "a"),
        (9, "third text", "a"),
    ]
    docs_df = make_documents_df(
        spark, [*expected, expected[0], expected[2], (None, "third text", "a")]
    )
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "source"), expected)


@pytest.mark.parametrize(
    "operator", [exact_dedup.duplicate_groups, minhash_dedup.near_duplicate_classes]
)
def test_handles_empty_table(spark, operator):
    result_df = operator(make_documents_df(spark, []))
    assert result_df.isEmpty() and (result_df.columns[0], result_df.columns[-1]) == (
        "doc_id",
        "kept",
    )
