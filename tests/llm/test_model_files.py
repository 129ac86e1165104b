"""Test model save/load round trips. The abusive words and the modified manifest are synthetic test data."""

import json
from pathlib import Path

import numpy as np
import pytest

from panelkit.errors import DataError
from panelkit.llm import language_model, model_files, quality, toxicity
from panelkit.llm.boosted_trees import fit_forest
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words

FIT_FUNCTIONS = {
    quality: quality.fit,
    toxicity: toxicity.fit,
    language_model: lambda docs, _: language_model.fit(docs, frequent_tokens=50),
}


@pytest.mark.parametrize(
    "operator", FIT_FUNCTIONS, ids=lambda operator: operator.__name__
)
def test_loaded_model_scores_match_fitted_model(spark, out, operator):
    texts = [
        " ".join(generate_words(30, n, 400))
        + " grumble, you STUPID idiot!" * (n % 4 == 0)
        for n in range(120)
    ]
    labels_df = spark.range(80).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality", "int(id % 4 = 0) AS toxic"
    )
    model = FIT_FUNCTIONS[operator](make_documents_df(spark, texts[:100]), labels_df)
    model_files.save(spark, model, out)
    test_df = make_documents_df(spark, [*texts[100:], *EDGE_CASE_TEXTS])
    expected = to_tuples(operator.score(test_df, model))
    assert len({row[-1] for row in expected}) > 1
    assert_rows_equal(operator.score(test_df, model_files.load(spark, out)), expected)


def test_rejects_incomplete_or_outdated_models_and_never_overwrites(
    spark, out, stop_at
):
    forest = fit_forest(np.eye(4), np.array([0.0, 1, 1, 1]))
    stop_at(Path(out).name)
    with pytest.raises(InterruptedError):
        model_files.save(spark, forest, out)
    with pytest.raises(DataError, match="no finished model"):
        model_files.load(spark, out)

    model_files.save(spark, forest, out)
    with pytest.raises(FileExistsError):
        model_files.save(spark, fit_forest(np.eye(4), np.zeros(4)), out)
    assert model_files.load(spark, out).base == forest.base

    outdated_dir = Path(out, "outdated")
    outdated_dir.mkdir()
    (outdated_dir / "model.json").write_text(json.dumps({"format": 0}))
    with pytest.raises(DataError, match="fit it again"):
        model_files.load(spark, str(outdated_dir))
