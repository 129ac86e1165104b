"""Test unigram scores against reference SQL and evaluate the language model on held-out texts."""

import math
import random
import zlib
from dataclasses import replace

import pyarrow as pa
import pytest

from panelkit.llm import language_model, queries, queries_sql
from tests.awkward_tables import save
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    to_tuples,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample, tmp_path
):
    edge_case_docs = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
    )
    docs = pa.concat_tables(
        [run_duckdb_query(sample, "SELECT doc_id, text FROM documents"), edge_case_docs]
    )
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    source = save(
        tmp_path,
        documents=docs,
        folds=pa.table({"doc_id": docs["doc_id"], "held_out": is_held_out}),
    )
    scores_df = queries.language_model_scores(spark, source)
    assert_matches_sql(scores_df.drop("score"), source, queries_sql.UNIGRAM_SCORES)
    held_out_scores = scores_df.where("held_out").toPandas()
    assert (held_out_scores.score < 0).all() and (
        held_out_scores.score > held_out_scores.base_score
    ).mean() > 0.9


def test_learns_word_order_and_join_matches_broadcast_lookup(spark):
    def make_word_sequence(start):
        return [f"n{(start + step) % 300}" for step in range(50)]

    train_df = make_documents_df(
        spark, [" ".join(make_word_sequence(7 * n)) for n in range(600)]
    )
    test_df = make_documents_df(
        spark,
        [
            " ".join(make_word_sequence(3)),
            " ".join(random.Random(0).sample(make_word_sequence(3), 50)),
            "unseen n5",
        ],
    )
    model = language_model.fit(train_df)
    ordered, shuffled, unseen = scores = sorted(
        to_tuples(language_model.score(test_df, model))
    )
    assert (
        ordered[3] == pytest.approx(shuffled[3])
        and ordered[4] > ordered[3] / 2 > shuffled[4]
    )
    assert unseen[1:3] == (3, 2)
    join_only_model = replace(model, frequent=model.frequent.slice(0, 0))
    assert_rows_equal(language_model.score(test_df, join_only_model), scores)


def test_text_probabilities_sum_to_at_most_one(spark):
    model = language_model.fit(make_documents_df(spark, ["", "a", "a b", "b"] * 100))
    texts = [
        " ".join(f"{number:b}"[1:].translate({48: "a", 49: "b"}))
        for number in range(1, 2**9)
    ]
    total = sum(
        10**row.score
        for row in language_model.score(
            make_documents_df(spark, texts), model
        ).collect()
    )
    assert 0.97 < total <= 1


@pytest.mark.parametrize("training", [[], [None], EDGE_CASE_TEXTS], ids=len)
def test_handles_edge_case_rows(spark, training):
    model = language_model.fit(make_documents_df(spark, training))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")]
    actual = to_tuples(
        language_model.score(
            make_documents_df(spark, [(*row, None) for row in rows]), model
        )
    )
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, len(corpus.split_words(text)) + 1) for doc_id, text in rows],
    )
    assert all(-math.inf < score <= 1e-9 for row in actual for score in row[3:])
    assert language_model.score(make_documents_df(spark, []), model).isEmpty()
