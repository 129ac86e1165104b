"""Tests for quality and toxicity scoring on held-out rows. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import quality, queries, toxicity
from panelkit.llm.boosted_trees import fit_forest, sigmoid
from panelkit.llm.label_model import fit_label_model
from panelkit.llm.rows import sample_labelled_texts
from panelkit.llm.voters import Voters
from panelkit.llm.words import Words
from tests.awkward_tables import save
from tests.compare import assert_rows_equal, run_duckdb_query, to_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words

QUERIES = {
    "quality": (queries.quality_scores, 5, 0),
    "toxic": (queries.toxicity_scores, 4, 2),
}


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in labels],
        "doc_id long, quality int, toxic int",
    )


@pytest.mark.parametrize("label", QUERIES)
def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path, label):
    query, n_folds, fold = QUERIES[label]
    scored_rows = to_tuples(query(spark, sample))
    true_labels = corpus.read_sample_column(sample, "labels", label)
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    held_out_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    }
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predicted == value
                    for doc_id, predicted in held_out_preds.items()
                    if true_labels[doc_id] == value
                ]
            )
            > 0.9
        )

    flipped_labels = pa.table(
        {
            "doc_id": list(true_labels),
            label: [
                value ^ (doc_id in held_out_preds)
                for doc_id, value in true_labels.items()
            ],
        }
    )
    texts = run_duckdb_query(
        sample, "SELECT doc_id, text FROM documents ORDER BY doc_id DESC"
    )
    assert_rows_equal(
        query(spark, save(tmp_path, labels=flipped_labels, documents=texts)),
        scored_rows,
        tolerance=1e-6,
    )


def test_boosted_trees_learn_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = 1.0 * ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6))
    forest = fit_forest(rows[:2000], labels[:2000])
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, feature, threshold, leaf, node=0):
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        return leaf[node - len(feature)]

    margins = [
        sum(
            traverse_tree(row, *tree)
            for tree in zip(forest.feature, forest.threshold, forest.leaf)
        )
        for row in rows[:20]
    ]
    np.testing.assert_allclose(
        forest.probabilities(rows[:20]), sigmoid(forest.base + np.array(margins))
    )


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = ["Go go GO! 12 #", *EDGE_CASE_TEXTS]
    batch_features = quality.extract_features(pa.array(texts))
    expected = {
        "words": 5,
        "stutters": 0.2,
        "distinct_words": 0.8,
        "commonest_word": 0.4,
        "digits": 2 / 14,
    }
    assert {name: batch_features[name][0] for name in expected} == expected
    for index, text in enumerate(texts):
        row_features = quality.extract_features(pa.array([text], pa.string()))
        assert all(
            row_features[name][0] == batch_features[name][index]
            for name in batch_features
        )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.9, 0.8, 0.7, 0.8, 0.5], [0.02, 0.05, 0.02, 0.03, 0.25]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    np.testing.assert_allclose(
        model.accuracies,
        [true_labels[vote_mask].mean() for vote_mask in votes.T],
        atol=0.02,
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > 0.98
        > np.mean((votes.sum(axis=1) >= 3) == true_labels)
    )


def test_patterns_do_not_match_across_document_boundaries():
    texts = pa.array(
        [
            "thank you",
            "idiot",
            "! fine",
            "You are an IDIOT",
            "what the f**k",
            "a fool, a clown",
        ]
    )
    votes = Voters.built_in().votes(texts, Words.of(texts, punctuation=False))
    matches = {
        name: np.flatnonzero(votes[name]).tolist()
        for name in ("addressed", "shouted", "masked", "cluster_of_2")
    }
    assert matches == {
        "addressed": [3],
        "shouted": [3],
        "masked": [4],
        "cluster_of_2": [5],
    }


def test_learns_toxicity_from_weak_supervision_alone(spark):
    toxic_phrases = [
        "you stupid idiot!",
        "what a pathetic, worthless loser",
        "you disgusting scum, you MORON",
    ]
    texts = [
        " ".join(generate_words(40, n) + [toxic_phrases[n % 3]] * (n % 10 == 0))
        for n in range(400)
    ]
    model = toxicity.fit(make_documents_df(spark, texts[:300]))
    long_text = " ".join(generate_words(20_000, 1))
    filtered_df = toxicity.drop_toxic(
        make_documents_df(
            spark, [*texts[300:], long_text, f"{long_text} {toxic_phrases[2]}"]
        ),
        model,
        0.3,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(100) if n % 10
    ] + [100]


def test_mines_toxic_words_for_language_without_built_in_lists(spark):
    def make_text(n):
        return " ".join(
            generate_words(60, n)
            + [f"grumb{word}" for word in generate_words(3 * (n % 8 == 0), n, 500)]
        )

    # Many duplicates of one toxic text must not cause its benign words to be learned as toxic.
    train_texts = [make_text(n) for n in range(400)] + [make_text(0)] * 200
    model = toxicity.fit(
        make_documents_df(spark, train_texts),
        make_labels_df(spark, enumerate(int("grumb" in t) for t in train_texts)),
    )
    test_texts = [" ".join(generate_words(60, 0)), *map(make_text, range(1000, 1200))]
    scores = dict(
        to_tuples(toxicity.score(make_documents_df(spark, test_texts), model))
    )
    assert [scores[n] >= 0.3 for n in range(len(test_texts))] == [
        "grumb" in text for text in test_texts
    ]


def test_ignores_listed_word_that_is_benign_in_corpus(spark):
    texts = [
        " ".join(generate_words(30, n))
        + (" garbage day, more garbage" if n % 5 else " stupid idiot")
        for n in range(100)
    ]
    model = toxicity.fit(
        make_documents_df(spark, texts),
        make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(30)]),
    )
    test_df = make_documents_df(
        spark, ["your garbage, our garbage, their GARBAGE!", "idiot, so stupid"]
    )
    assert [
        row.doc_id for row in toxicity.drop_toxic(test_df, model, 0.3).collect()
    ] == [0]


@pytest.mark.parametrize("classifier", [quality, toxicity])
@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(None, 1), (0, 0), (4, 1), (4, 0), (5, None), (99, 1)]]
)
def test_handles_edge_case_rows_and_labels(spark, classifier, labels):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, "one", None), (4, "one", "web")]
    )
    scored_rows = to_tuples(
        classifier.score(
            docs_df, classifier.fit(docs_df, make_labels_df(spark, labels))
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[0] == pytest.approx(scores[2]) and scores[None] == pytest.approx(
        scores[4]
    )


@pytest.mark.parametrize(
    ("classifier", "predicted"), [(quality, True), (toxicity, False)]
)
def test_model_fit_on_empty_table_accepts_plain_text(spark, classifier, predicted):
    model = classifier.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert classifier.score(make_documents_df(spark, []), model).collect() == []
    assert (
        classifier.score(make_documents_df(spark, ["any text"]), model).first().score
        >= queries.SCORE_THRESHOLD
    ) == predicted


def test_sampling_deduplicates_skewed_doc_id(spark):
    docs_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "lpad(string(id), 4, '0') AS text"
    )
    examples = sample_labelled_texts(
        docs_df,
        make_labels_df(spark, [(0, 1), (1, 0), (2, 0)]),
        "doc_id",
        "text",
        "toxic",
        3,
    )
    assert_rows_equal(examples, [("8997", 1), ("0001", 0), ("0002", 0)])
