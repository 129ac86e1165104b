"""Queries that run each corpus operator with its production settings on the tables in a source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    bpe,
    capture_index,
    embedding_dedup,
    embedding_recall,
    exact_dedup,
    language_model,
    line_dedup,
    minhash_dedup,
    mixing,
    quality,
    toxicity,
    warc,
)
from panelkit.llm.rows import KeyedRows
from panelkit.session import get_shared_dir
from panelkit.sources.filesystem import ScratchFolder
from panelkit.sources.inputs import read_table

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)
TOKENIZER_FILE = "byte_bpe_50k.json"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. Documents with a null id belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def _default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE file in the folder set by the TOKENIZER_DIR environment variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep in each group."""
    keyed_rows = KeyedRows.of(read_table(spark, source, "documents"), "doc_id")
    texts_df = keyed_rows.select(text="text")
    digests_df = texts_df.select(
        "key", F.sha2(exact_dedup.remove_whitespace("text"), 256).alias("text_sha256")
    )
    return keyed_rows.with_ids(
        exact_dedup.duplicate_groups(texts_df, "key").join(digests_df, "key"), "keep_id"
    )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93, and keep one per connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), group_column="label"
    )


def embedding_index_recall(
    spark: SparkSession,
    source: str,
    one_query_in: int = embedding_recall.QUERY_SAMPLING_INTERVAL,
) -> DataFrame:
    """Estimate the index's edge recall against brute-force cosine search, sampling one in ``one_query_in`` vectors."""
    vectors_df = read_table(spark, source, "embeddings")
    duplicates_df = embedding_near_duplicates(spark, source)
    return embedding_recall.estimate_edge_recall(
        vectors_df, duplicates_df, group_column="label", one_query_in=one_query_in
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with boosted trees, holding out 20% of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, 5)
    forest = quality.fit(docs, read_table(spark, source, "labels").filter(~held_out))
    return _predictions(quality.score(docs, forest), held_out)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from every document the lines with at least 0.8 word-level Jaccard similarity to an earlier line."""
    return line_dedup.remove_duplicate_lines(read_table(spark, source, "documents"))


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Run ``bpe.round_trip`` with a lexicon built from the frequent words in ``docs``."""
    return bpe.round_trip(
        docs,
        bpe.compile_codec(docs, tokenizer_file or _default_tokenizer_path()),
        with_ids=with_ids,
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, source, "documents"), tokenizer_file, with_ids=False
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's word allocation in a mix sized at 150% of the corpus, cycling weights 3, 1, 2."""
    return mixing.plan_mix(read_table(spark, source, "documents"), MIX_CONFIG)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Link documents with at least 0.75 Jaccard similarity on five-word shingles, and keep one per connected component."""
    return minhash_dedup.near_duplicate_classes(read_table(spark, source, "documents"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the documents."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, 5)
    model = language_model.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = language_model.score(docs, model)
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 75% of the documents and labels in ``folder``."""
    return toxicity.fit(
        *(
            read_table(spark, folder, name).filter(~_in_fold(2, 4))
            for name in ("documents", "labels")
        )
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity, holding out 25% of the documents from training."""
    return _predictions(
        toxicity.score(
            read_table(spark, source, "documents"), toxicity_model(spark, source)
        ),
        _in_fold(2, 4),
    )


def archived_pages(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and build an index of their capture histories.

    Archives are written to a new ``archives`` folder under ``out``, which defaults to a scratch folder
    that lasts for the lifetime of the application.
    """
    pages_df = read_table(spark, source, "pages")
    archive_dir = f"{out or ScratchFolder(spark, get_shared_dir(spark)).path}/archives"
    warc.write_archives(pages_df, archive_dir)
    index_df = capture_index.build_capture_index(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    page_id, refers_to = (
        F.col(name).cast(pages_df.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    history_columns = "url_key", "position", "capture_no", "n_captures"
    return index_df.select(
        page_id,
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        *history_columns,
    )
