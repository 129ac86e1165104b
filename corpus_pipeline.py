"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output and the source directory. Every stage
except the last returns complete input rows, passing extra columns through unchanged.
Null text is treated as empty, rows with null or duplicate ids are treated as separate documents,
and empty input produces empty output. See the ``panelkit.llm`` operators for details.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm import exact_dedup, minhash_dedup, mixing, queries, toxicity
from panelkit.plans.workspace import get_layer
from panelkit.session import get_shared_dir
from panelkit.sources.filesystem import ScratchFolder
from panelkit.sources.inputs import read_table
from panelkit.sources.runs import resumable_run
from panelkit.sources.tables import Output

log = logging.getLogger("panelkit.corpus_pipeline")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the source documents and labels."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates. Texts with no words are kept."""
    return minhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mixing.mix(docs, queries.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each row in the mix, with digests of the ids and the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet.

    Outputs are written to the ``corpus`` layer under ``out``, which defaults to a scratch directory kept for
    the application's lifetime. A restart with unchanged inputs resumes from the first incomplete stage.
    """
    out = out or ScratchFolder(spark, get_shared_dir(spark)).path
    docs = read_table(spark, sf_dir, "documents")
    corpus_layer = get_layer(spark, out, "corpus")
    with resumable_run(spark, out, "corpus", sf_dir) as batch_id:
        for name, stage in STAGES:
            table = corpus_layer.table(name)
            if not table.has_batch(batch_id):
                write_stats = table.replace(
                    Output(stage(spark, docs, sf_dir)), batch_id
                )
                log.info("Stage %s left %d rows", name, write_stats["n_rows"])
            docs = table.read()
    return docs
