"""Test the pipeline stages in order on the sample plus injected documents. The abusive text is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from panelkit.session import materialize
from panelkit.sources.inputs import read_table
from tests.awkward_tables import save
from tests.compare import assert_rows_equal, run_duckdb_query, to_tuples
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.llm.test_bpe import library_ids


def staged(spark, docs, source):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, source))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_its_injected_documents(spark, sample):
    words = generate_words(200, 1)
    injected_texts = [
        " ".join(words) + " ",
        "you stupid, worthless idiot",
        "\n".join(words),
        " ".join(apply_random_edits(words, 2, 0)),
    ]
    docs = corpus.with_conflicting_columns(
        read_table(spark, sample, "documents").select("doc_id", "text", "source")
    )
    docs = docs.union(
        make_documents_df(
            spark,
            [(10_000 + n, text, "planted") for n, text in enumerate(injected_texts)],
        )
    )
    *filtered_dfs, mixed_df, encoded_df = staged(spark, docs, sample)
    retained_ids = [
        sorted(row.doc_id - 10_000 for row in df.filter("source = 'planted'").collect())
        for df in filtered_dfs
    ]
    assert (
        retained_ids == [[0, 2, 3], [0, 3], [0]]
        and filtered_dfs[-1].count() > 0.7 * docs.count()
    )

    before, after = (
        to_tuples(df.select("doc_id", "text")) for df in (filtered_dfs[-1], mixed_df)
    )
    n_before, n_after = (
        sum(len(corpus.split_words(text)) for _, text in rows)
        for rows in (before, after)
    )
    assert set(after) <= set(before) and max(Counter(after).values()) == 2
    assert n_after == pytest.approx(1.5 * n_before, rel=1e-3)
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, library_ids(text)) for doc_id, text in after],
    )


def test_run_applies_the_stages_to_the_documents(spark, sample):
    expected_df = staged(spark, read_table(spark, sample, "documents"), sample)[-1]
    assert_rows_equal(corpus_pipeline.run(spark, sample), to_tuples(expected_df))


def test_interrupted_run_resumes_at_incomplete_stage_unless_input_changed(
    spark, tmp_path, out, stop_at, monkeypatch
):
    started_stages = []

    def make_filter_stage(stage_no):
        def stage(spark, docs, source):
            started_stages.append(stage_no)
            return docs.filter(docs.doc_id != stage_no)

        return f"without_{stage_no}", stage

    def run_until_interrupted():
        stop_at("without_1")
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, source, out)
        started_stages.clear()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, range(3)))
    )
    source = save(tmp_path, documents=pa.table({"doc_id": range(5)}))
    run_until_interrupted()
    assert_rows_equal(corpus_pipeline.run(spark, source, out), [(3,), (4,)])
    assert started_stages == [1, 2]

    run_until_interrupted()
    save(tmp_path, documents=pa.table({"doc_id": range(2)}))
    assert corpus_pipeline.run(spark, source, out).isEmpty() and started_stages == [
        0,
        1,
        2,
    ]


def test_run_handles_empty_source(spark, sample, tmp_path):
    empty_tables = {
        name: run_duckdb_query(sample, f"FROM {name} LIMIT 0")
        for name in ("documents", "labels")
    }
    assert (
        corpus_pipeline.run(spark, save(tmp_path, **empty_tables))
        .select("doc_id", "ids")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            (None, None, None),
            (None, "no id", None),
            (4, "one", "web"),
        ],
    ],
    ids=len,
)
def test_every_stage_handles_edge_case_rows(spark, sample, rows):
    docs = make_documents_df(spark, rows)
    counts = [
        len(stage(spark, docs, sample).collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] + counts[4:] == ([19, 13, 17, 19] if rows else [0] * 4) and bool(
        counts[3]
    ) == bool(rows)
