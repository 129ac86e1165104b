"""Language-agnostic quality classifier using boosted trees over document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.llm.batches import (
    Columns,
    from_binary_array,
    from_list_array,
    map_chunks,
    segment_ids,
    segment_start_mask,
    segment_sums,
    text_udf,
    to_list_array,
)
from panelkit.llm.boosted_trees import Forest, fit_forest
from panelkit.llm.rows import sample_labelled_texts
from panelkit.llm.words import (
    Words,
    chain,
    is_digit,
    is_letter,
    is_upper,
    is_whitespace,
)

MAX_TRAINING_ROWS = 50_000

# Punctuation found in ordinary prose, and the subset that ends a sentence.
PROSE_PUNCTUATION = b".,;:!?'\"()-"
SENTENCE_TERMINATORS = b".!?"


def _is_any_of(data: np.ndarray, chars: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == char for char in chars])


def _repetition_stats(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    sorted_keys = np.sort(text_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
    run_starts = np.flatnonzero(segment_start_mask(sorted_keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, text_idx[run_starts], np.diff(run_starts, append=len(sorted_keys))
    )
    return np.bincount(text_idx[run_starts], minlength=n_texts), max_counts


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the model's features, keyed by name. All features are 0 for an empty text."""
    (data, byte_offsets), words = from_binary_array(texts), Words.of(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = words.counts
    text_idx = segment_ids(words.counts)
    hashes = words.hashes()

    def mean_per_byte(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, byte_offsets, np.int32) / np.maximum(n_bytes, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets, np.int64) / np.maximum(n_words, 1)

    prev_hashes = np.where(
        segment_start_mask(text_idx), np.uint64(0), np.roll(hashes, 1)
    )
    n_distinct_words, top_word_count = _repetition_stats(hashes, text_idx, len(texts))
    n_distinct_bigrams, top_bigram_count = _repetition_stats(
        chain(prev_hashes, hashes), text_idx, len(texts)
    )
    letter_mask = is_letter(data)
    digit_mask = is_digit(data)
    space_mask = is_whitespace(data)
    symbol_mask = ~(
        letter_mask | digit_mask | space_mask | _is_any_of(data, PROSE_PUNCTUATION)
    )
    first_byte_idx = words.starts
    last_byte_idx = words.starts + words.lengths - 1
    return {
        "bytes": n_bytes,
        "words": n_words,
        "letters": mean_per_byte(letter_mask),
        "capitals": mean_per_byte(is_upper(data)),
        "digits": mean_per_byte(digit_mask),
        "white_space": mean_per_byte(space_mask),
        "line_breaks": mean_per_byte(data == ord("\n")),
        "symbols": mean_per_byte(symbol_mask),
        "exclamations": mean_per_byte(_is_any_of(data, b"!?")),
        "word_length": mean_per_word(words.lengths),
        "short_words": mean_per_word(words.lengths <= 3),
        "overlong_words": mean_per_word(words.lengths > 24),
        "unlettered_words": mean_per_word(~letter_mask[first_byte_idx]),
        "symbol_endings": mean_per_word(symbol_mask[last_byte_idx]),
        "sentence_ends": mean_per_word(
            _is_any_of(data[last_byte_idx], SENTENCE_TERMINATORS)
        ),
        "stutters": mean_per_word(hashes == prev_hashes),
        "distinct_words": n_distinct_words / np.maximum(n_words, 1),
        "distinct_pairs": n_distinct_bigrams / np.maximum(n_words, 1),
        "commonest_word": top_word_count / np.maximum(n_words, 1),
        "commonest_pair": top_bigram_count / np.maximum(n_words, 1),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_features(texts).values()))


def _build_examples(part: pa.RecordBatch) -> Columns:
    rows = np.column_stack([_feature_matrix(part["text"]), part["label"].to_numpy()])
    return [to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train boosted trees on the labelled documents, hash-sampled down to at most ``max_training_rows``.

    Null labels and null ids are ignored, and rows that share an id count as one example. With no
    training examples, the model scores every document 0.5.
    """
    labelled_df = sample_labelled_texts(
        docs, labels, id_column, text_column, label_column, max_training_rows
    )
    examples = map_chunks(
        labelled_df, _build_examples, "example array<double>"
    ).toArrow()
    n_columns = _feature_matrix(pa.array([""])).shape[1] + 1
    rows = from_list_array(examples["example"].combine_chunks())[0].reshape(
        -1, n_columns
    )
    # Sort the rows so floating-point rounding doesn't depend on the partitioning.
    rows = rows[np.lexsort(rows.T)]
    return fit_forest(rows[:, :-1], rows[:, -1])


def score(
    docs: DataFrame,
    forest: Forest,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability of label 1, without a shuffle.

    The score depends only on the text, so ties, duplicate rows and null ids need no special handling.
    Null text is scored as empty text. Empty input returns no rows, and other columns are ignored.
    """
    score_udf = text_udf(
        lambda texts: forest.probabilities(_feature_matrix(texts)), "double"
    )
    return docs.select(
        quoted(id_column), score_udf(F.col(quoted(text_column))).alias("score")
    )
