"""Score texts with a maximum-entropy language model trained on the corpus.

Each text is tokenized into words followed by an end-of-sequence (EOS) token. A token's probability is
P(class | history) * P(outcome | class, history) * P(token | outcome). See ``maxent`` for the first two
factors; the last uses training counts with add-0.5 smoothing. Each outcome reserves a pseudocount of
0.5 for out-of-vocabulary words.

Exact token counts are kept in a DataFrame. Only the most frequent are sent to tasks; the rest are joined in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.llm.batches import (
    Columns,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
    segment_sums,
    sum_over_partitions,
    to_list_array,
)
from panelkit.llm.maxent import (
    N_WEIGHT_ROWS,
    N_OUTCOMES,
    SOFTMAX_WIDTH,
    Softmaxes,
    outcome_bounds,
)
from panelkit.llm.rows import KeyedRows, ScratchSpace, most_frequent
from panelkit.llm.words import Words
from panelkit.session import materialize

SMOOTHING = 0.5
MAX_FREQUENT_TOKENS = 500_000
_END_HASH, _END_SPELLING = 0, -1
_TOKEN_BUFFER_SIZE = 3_000_000
# Weight deltas are quantized to integer multiples of this step for aggregation.
_QUANTIZATION_STEP = 2.0**-10


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` covers every training ``token``, and ``frequent`` only the most frequent ones.
    ``mass`` is the smoothed token count per outcome.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.Table
    bounds: np.ndarray
    mass: np.ndarray
    softmaxes: Softmaxes


def _tokens(words: Words) -> np.ndarray:
    return np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_HASH)


def _token_sort_keys(words: Words) -> np.ndarray:
    return np.insert(words.spellings(), words.offsets[1:], _END_SPELLING)


def _to_outcome_ids(bounds: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, sort_keys, side="right")


def _count_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def flush_counts() -> Columns:
        token_indices, tokens = pd.factorize(
            np.concatenate([tokens for tokens, _ in buffer])
        )
        sort_keys = np.empty_like(tokens)
        sort_keys[token_indices] = np.concatenate(
            [sort_keys for _, sort_keys in buffer]
        )
        buffer.clear()
        return tokens, sort_keys, np.bincount(token_indices)

    buffer = []
    for batch in parts:
        words = Words.of(batch["text"])
        buffer.append((_tokens(words), _token_sort_keys(words)))
        if sum(len(tokens) for tokens, _ in buffer) >= _TOKEN_BUFFER_SIZE:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def _count_tokens_by_outcome(counts: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """Return the total and distinct training token counts per outcome."""

    def count_partition(parts: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((2, N_OUTCOMES), np.int64)
        for batch in parts:
            outcomes = _to_outcome_ids(bounds, batch["spelling"].to_numpy())
            np.add.at(totals[0], outcomes, batch["count"].to_numpy())
            np.add.at(totals[1], outcomes, 1)
        return totals.ravel()

    return sum_over_partitions(
        counts.select("spelling", "count"), count_partition, 2 * N_OUTCOMES
    ).reshape(2, -1)


def _train(texts: DataFrame, bounds: np.ndarray, initial_model: Softmaxes) -> Softmaxes:
    """Run gradient descent from ``initial_model`` on each partition and average the resulting weights.

    Each weight row is averaged over only the partitions that contain its feature.
    """

    def train_partition(parts: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = replace(initial_model, weights=initial_model.weights.copy())
        curvature = np.zeros(N_WEIGHT_ROWS, np.float32)
        for batch in parts:
            words = Words.of(batch["text"])
            local_model.learn(
                _to_outcome_ids(bounds, _token_sort_keys(words)),
                words.counts + 1,
                curvature,
            )
        return np.append(
            np.rint((local_model.weights - initial_model.weights) / _QUANTIZATION_STEP),
            curvature > 0,
        ).astype(np.int32)

    delta_sums, partition_counts = np.split(
        sum_over_partitions(
            texts, train_partition, N_WEIGHT_ROWS * (SOFTMAX_WIDTH + 1)
        ),
        [N_WEIGHT_ROWS * SOFTMAX_WIDTH],
    )
    mean_delta = np.divide(
        delta_sums.reshape(N_WEIGHT_ROWS, SOFTMAX_WIDTH),
        np.maximum(partition_counts, 1)[:, None],
        dtype=np.float32,
    )
    return replace(
        initial_model, weights=initial_model.weights + mean_delta * _QUANTIZATION_STEP
    )


def fit(
    docs: DataFrame,
    text_column: str = "text",
    updates: int = 3,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> LanguageModel:
    """Count all tokens and train for one epoch, split into ``updates`` rounds of parameter averaging.

    A null text contains only the EOS token. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select(F.col(quoted(text_column)).alias("text"))
    partial_counts = map_partitions(
        texts, _count_tokens, "token long, spelling long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            F.min("spelling").alias("spelling"), F.sum("count").alias("count")
        )
    )
    frequent = most_frequent(counts, frequent_tokens).toArrow()
    bounds = outcome_bounds(
        frequent["spelling"].to_numpy(), frequent["count"].to_numpy()
    )
    total_counts, distinct_counts = _count_tokens_by_outcome(counts, bounds)
    mass = total_counts + SMOOTHING * (
        distinct_counts + (np.arange(N_OUTCOMES) <= len(bounds))
    )
    softmaxes = Softmaxes.unigram(mass)
    # Give each task about one input partition of text, so that training outweighs the cost of sending weights.
    n_tasks = max(1, math.ceil(texts.rdd.getNumPartitions() / updates))
    for update in range(updates):
        shard = texts.where(F.pmod(F.xxhash64("text"), updates) == update)
        softmaxes = _train(shard.coalesce(n_tasks), bounds, softmaxes)
    return LanguageModel(
        counts,
        int(total_counts.sum()),
        int(distinct_counts.sum()),
        frequent,
        bounds,
        mass,
        softmaxes,
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same
    under a unigram model with add-0.5 smoothing. A null or empty text contains only the EOS token.
    Rows are scored independently, so duplicates get the same score and null ids are scored normally.
    Empty input returns no rows, and other columns are ignored.
    """
    bounds = model.bounds
    softmaxes = model.softmaxes
    log_mass = np.log10(np.maximum(model.mass, SMOOTHING))
    frequent_vocab = pd.Index(model.frequent["token"].to_numpy())
    # All other tokens fall back to the last entry as out-of-vocabulary; the join below corrects the known ones.
    log_counts = np.log10(np.append(model.frequent["count"].to_numpy(), 0) + SMOOTHING)

    def compute_partial_scores(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        tokens = _tokens(words)
        outcomes = _to_outcome_ids(bounds, _token_sort_keys(words))
        lengths = words.counts + 1
        offsets = lengths_to_offsets(lengths)
        token_indices = frequent_vocab.get_indexer(tokens)
        context_scores = (
            softmaxes.log10_probabilities(outcomes, lengths) - log_mass[outcomes]
        )
        n_rare = segment_sums(token_indices < 0, offsets, np.int64)
        sums = segment_sums(log_counts[token_indices], offsets), segment_sums(
            context_scores, offsets
        )
        return (
            batch["key"],
            lengths,
            lengths - n_rare,
            *sums,
            to_list_array(tokens[token_indices < 0], lengths_to_offsets(n_rare)),
        )

    keyed = KeyedRows.of(docs, id_column)
    schema = "key long, n_tokens long, n_known long, log_counts double, in_context double, rare array<long>"
    with ScratchSpace(docs.sparkSession) as scratch:
        partial_scores = scratch.store(
            map_chunks(keyed.select(text=text_column), compute_partial_scores, schema)
        )
        rare_tokens = partial_scores.select(
            "key", F.explode("rare").alias("token")
        ).join(model.counts, "token")
        log_correction = F.log10(F.col("count") / SMOOTHING + 1)
        rare_tokens = rare_tokens.select(
            "key", F.lit(1).alias("n_known"), log_correction.alias("log_counts")
        )
        score_terms = partial_scores.drop("rare").unionByName(
            rare_tokens, allowMissingColumns=True
        )
        sums = score_terms.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in score_terms.columns[1:])
        )
        log_normalizer = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
        scores = sums.select(
            "key",
            "n_tokens",
            "n_known",
            (F.col("log_counts") - F.col("n_tokens") * log_normalizer).alias(
                "base_score"
            ),
            (F.col("log_counts") + F.col("in_context")).alias("score"),
        )
        return keyed.with_ids(materialize(scores))
