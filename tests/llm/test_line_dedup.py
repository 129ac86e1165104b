"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from panelkit.llm import line_dedup, queries, rows
from tests.compare import assert_rows_equal, to_tuples
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)


def assert_matches_brute_force(result_df, texts, threshold=line_dedup.THRESHOLD):
    min_similarity = Fraction(str(threshold))
    word_sets = {}
    inverted_index = {}
    expected = []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line_no, line in enumerate(lines):
            words = word_sets[doc_id, line_no] = frozenset(corpus.split_words(line))
            # Prefix filter: a similar line must share a word with any subset holding over half of these words.
            prefix = sorted(words, key=lambda word: len(inverted_index.get(word, ())))[
                : len(words) // 2 + 1
            ]
            if not any(
                corpus.jaccard(words, candidate) >= min_similarity
                for word in prefix
                for candidate in inverted_index.get(word, ())
            ):
                retained_lines.append(line)
            for word in words:
                inverted_index.setdefault(word, set()).add(words)
        expected.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    actual = to_tuples(result_df)
    assert_rows_equal([row[:4] for row in actual], expected)
    for doc_id, *_, removed in actual:
        for entry in removed:
            line = (doc_id, entry["line_no"])
            match = (entry["match_id"], entry["match_line_no"])
            assert (
                match < line
                and corpus.jaccard(word_sets[line], word_sets[match]) >= min_similarity
            )


def test_sample_documents_match_brute_force(spark, sample):
    assert_matches_brute_force(
        queries.deduplicated_lines(spark, sample),
        corpus.read_sample_column(sample, "documents", "text"),
    )


def test_handles_edge_case_texts_threshold_boundary_and_long_lines(spark):
    long_line = generate_words(3000, 1, 10**6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e\nD C B A\r\na b c\n\n\na b c",
        "\n".join(f"line {n % 5000}" for n in range(9000)),
    ]
    texts += [
        " ".join(apply_random_edits(long_line, n_edits, n_edits))
        for n_edits in (900, 0, 800, 300, 700, 1)
    ]
    assert_matches_brute_force(
        line_dedup.remove_duplicate_lines(make_documents_df(spark, texts)),
        dict(enumerate(texts)),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_sliced_posting_lists_find_all_matches_without_broadcast(
    spark, monkeypatch, many_tasks, threshold
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    base_words = generate_words(30, 0)
    lines = [generate_words(rng.randint(1, 12), seed, 25) for seed in range(900)] + [
        apply_random_edits(base_words, 4, n) for n in range(300)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    result_df = line_dedup.remove_duplicate_lines(
        make_documents_df(spark, texts), threshold=threshold, slice_postings=16
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), threshold)


def test_near_duplicate_cluster_yields_about_one_candidate_pair_per_line(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = line_dedup._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    docs = make_documents_df(
        spark, [" ".join([*generate_words(40, 0), f"own{n}"]) for n in range(20_000)]
    )
    assert (
        line_dedup.remove_duplicate_lines(docs, slice_postings=20)
        .filter("n_removed = 0")
        .first()
        .doc_id
        == 0
    )
    assert 19_999 <= sum(pair_counts) < 20_500


def test_handles_null_and_duplicate_ids(spark):
    docs = make_documents_df(
        spark, [(None, "a b\nc d", None), (5, "a b", None), (5, "a b", None)]
    )
    result_df = line_dedup.remove_duplicate_lines(docs).select(
        "doc_id", "text", "removed.match_id"
    )
    assert_rows_equal(result_df, [(None, "c d", [5]), (5, "a b", []), (5, "", [5])])


@pytest.mark.parametrize("texts", [[], [None, " \n"]])
def test_handles_tables_without_words(spark, texts):
    assert_matches_brute_force(
        line_dedup.remove_duplicate_lines(make_documents_df(spark, texts)),
        dict(enumerate(texts)),
    )
