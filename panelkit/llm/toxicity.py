"""A toxicity classifier trained with weak supervision.

1. Labelled examples, if any, are used to prune the built-in lexicons and to mine lexicons of words and
   stems in the corpus's own languages.
2. All voters are applied to all documents, and a generative label model is fitted to the vote pattern counts.
3. A linear classifier over the votes and the hashed words is trained on that model's posterior labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.llm.batches import (
    BATCH_BYTES,
    Columns,
    from_list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    sum_over_partitions,
    text_udf,
    to_list_array,
)
from panelkit.llm.boosted_trees import sigmoid
from panelkit.llm.label_model import LabelModel, fit_label_model
from panelkit.llm.logistic import fit_logistic
from panelkit.llm.rows import ScratchSpace, bounded_sample, sample_labelled_texts
from panelkit.llm.voters import (
    TERM_LENGTHS,
    Voters,
    is_consecutive_repeat,
    word_weights,
)
from panelkit.llm.words import Words

MAX_LABELLED_ROWS = 20_000
MAX_TRAINING_ROWS = 8_000
_WORD_HASH_BITS = 17
# L2 penalties for the vote weights and the word weights, respectively.
_L2_PENALTIES = (0.05, 2.0)
# Evidence needed to explain a toxic label. A term's evidence in a text is the total weight of its occurrences.
_EXPLAINED_THRESHOLD = 0.25
_MIN_GAIN = 0.1
_CANDIDATES_PER_LIST = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``vote_weights`` holds one weight per voter, followed by the intercept."""

    voters: Voters
    label_model: LabelModel
    vote_weights: np.ndarray
    word_weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts, punctuation=False)
        columns, values, lengths = _word_features(words)
        word_logits = segment_sums(
            self.word_weights[columns] * values, lengths_to_offsets(lengths)
        )
        return sigmoid(
            _with_intercept(_vote_matrix(self.voters, texts, words)) @ self.vote_weights
            + word_logits
        )


def _vote_matrix(
    voters: Voters, texts: pa.Array, words: Words | None = None
) -> np.ndarray:
    return np.column_stack(
        list(voters.votes(texts, words or Words.of(texts, punctuation=False)).values())
    )


def _with_intercept(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([votes, np.ones(len(votes))])


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def _unpack_votes(patterns: np.ndarray, voters: Voters) -> np.ndarray:
    n_voters = _vote_matrix(voters, pa.array([""])).shape[1]
    return patterns[:, None] >> np.arange(n_voters) & 1 == 1


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed word features: bucket indices, their weights, and the number of buckets per text."""
    buckets = (words.hashes() >> np.uint64(64 - _WORD_HASH_BITS)).view(np.int64)
    keys, counts = np.unique(
        segment_ids(words.counts) << _WORD_HASH_BITS | buckets, return_counts=True
    )
    text_idx = keys >> _WORD_HASH_BITS
    columns = keys & (2**_WORD_HASH_BITS - 1)
    return (
        columns,
        counts * word_weights(words.counts)[text_idx],
        np.bincount(text_idx, minlength=len(words.counts)),
    )


def _prune_built_in_voters(labelled_df: DataFrame) -> Voters:
    """Return the built-in voters without the terms that occur mostly in this corpus's clean texts.

    A term that is abusive in English may be harmless in another language.
    """
    lexicons = Voters.built_in().lexicons
    terms = np.concatenate([terms for _, terms in lexicons.values()])

    def count_texts(parts: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, len(terms)), np.int64)
        for part in parts:
            words = Words.of(part["text"], punctuation=False)
            term_idx = pd.Index(terms).get_indexer(words.hashes())
            text_idx, term_idx = np.unique(
                [segment_ids(words.counts)[term_idx >= 0], term_idx[term_idx >= 0]],
                axis=1,
            )
            np.add.at(counts, (part["label"].to_numpy()[text_idx], term_idx), 1)
        return counts.ravel()

    n_clean, n_toxic = sum_over_partitions(
        labelled_df, count_texts, 2 * len(terms)
    ).reshape(2, -1)
    return Voters(
        {
            name: (None, np.setdiff1d(hashes, terms[n_clean > n_toxic]))
            for name, (_, hashes) in lexicons.items()
        }
    )


def _find_minable_words(
    built_in: Voters, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of minable words, and the evidence each text still needs after its built-in lexicon hits.

    A word is minable unless it is in a built-in lexicon or is a consecutive repeat.
    """
    minable = ~is_consecutive_repeat(words.hashes(), words.counts)
    hit_idx = np.concatenate(list(built_in.hits(words).values()))
    minable[hit_idx] = False
    n_hits = np.bincount(
        segment_ids(words.counts)[hit_idx], minlength=len(words.counts)
    )
    return minable, _EXPLAINED_THRESHOLD - n_hits * word_weights(words.counts)


def _compute_term_evidence(
    words: Words, minable: np.ndarray, length: int | None
) -> tuple[np.ndarray, ...]:
    """Return the distinct terms, and the text index, term index and evidence of each (text, term) pair."""
    term_idx, terms = pd.factorize(words.hashes(length).view(np.int64)[minable])
    keys, counts = np.unique(
        segment_ids(words.counts)[minable] << 32 | term_idx, return_counts=True
    )
    text_idx = keys >> 32
    return (
        terms,
        text_idx,
        keys & (2**32 - 1),
        np.minimum(counts * word_weights(words.counts)[text_idx], _EXPLAINED_THRESHOLD),
    )


def _term_totals(
    built_in: Voters, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for part in parts:
        words = Words.of(part["text"], punctuation=False)
        labels = part["label"].to_numpy()
        minable, _ = _find_minable_words(built_in, words)
        for kind, length in enumerate(TERM_LENGTHS):
            terms, text_idx, term_idx, evidence = _compute_term_evidence(
                words, minable, length
            )
            weights = (
                labels[text_idx],
                evidence * labels[text_idx],
                evidence * (1 - labels[text_idx]),
            )
            yield np.full(len(terms), kind), terms, *(
                np.bincount(term_idx, weight) for weight in weights
            )


def _candidate_hits(
    built_in: Voters, candidates: list[np.ndarray], parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's candidate terms, with the evidence the text still needs after its built-in lexicon hits."""
    for part in parts:
        words = Words.of(part["text"], punctuation=False)
        row_ids = part["row"].to_numpy()
        minable, unexplained = _find_minable_words(built_in, words)
        for kind, length in enumerate(TERM_LENGTHS):
            terms, text_idx, term_idx, evidence = _compute_term_evidence(
                words, minable, length
            )
            mask = np.isin(terms, candidates[kind])[term_idx] & (
                unexplained[text_idx] > 0
            )
            text_idx = text_idx[mask]
            yield np.full(len(text_idx), kind), terms[term_idx[mask]], row_ids[
                text_idx
            ], evidence[mask], unexplained[text_idx]


def _greedy_set_cover(hits: pd.DataFrame) -> np.ndarray:
    """Greedily select the terms that explain the toxic texts.

    A term that correlates with toxicity only because one toxic text has many duplicates has no gain
    once those are explained, so it is not selected.
    """
    (term_idx, terms), (text_idx, row_ids) = pd.factorize(
        hits["term"], sort=True
    ), pd.factorize(hits["row"])
    unexplained = np.zeros(len(row_ids))
    evidence = hits["evidence"].to_numpy(copy=True)
    selected = []
    unexplained[text_idx] = hits["unexplained"]
    while (
        gains := np.bincount(
            term_idx, np.minimum(evidence, unexplained[text_idx]), 1
        ).round(9)
    ).max() >= _MIN_GAIN:
        is_best = term_idx == gains.argmax()
        unexplained[text_idx[is_best]] = np.maximum(
            unexplained[text_idx[is_best]] - evidence[is_best], 0
        )
        evidence[is_best] = 0
        selected.append(terms[gains.argmax()])
    return np.array(selected, np.int64).view(np.uint64)


def _mine_voters(labelled_df: DataFrame, built_in: Voters) -> Voters:
    """Extend the built-in voters with one lexicon per term length, of terms with evidence mostly in toxic texts."""
    schema = "kind int, term long, n_toxic double, toxic double, clean double"
    margin = F.round(F.col("toxic") - 2 * F.col("clean"), 9)
    top_terms = (
        map_partitions(
            labelled_df, partial(_term_totals, built_in), schema, BATCH_BYTES
        )
        .groupBy("kind", "term")
        .agg(*(F.sum(name).alias(name) for name in ("n_toxic", "toxic", "clean")))
        .where((F.col("n_toxic") >= 2) & (margin > _EXPLAINED_THRESHOLD))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("kind").orderBy(margin.desc(), "term")
            ),
        )
        .where(F.col("rank") <= _CANDIDATES_PER_LIST)
        .toArrow()
        .to_pandas()
    )
    candidates = [
        top_terms["term"][top_terms["kind"] == kind].to_numpy()
        for kind in range(len(TERM_LENGTHS))
    ]
    toxic_df = labelled_df.withColumn("row", F.monotonically_increasing_id()).where(
        "label = 1"
    )
    schema = "kind int, term long, row long, evidence double, unexplained double"
    hits = (
        map_partitions(toxic_df, partial(_candidate_hits, built_in, candidates), schema)
        .toArrow()
        .to_pandas()
    )
    mined_lexicons = {
        f"mined_{length or 'words'}": (
            length,
            _greedy_set_cover(hits[hits["kind"] == kind]),
        )
        for kind, length in enumerate(TERM_LENGTHS)
    }
    return Voters(built_in.lexicons | mined_lexicons)


def _fit_label_model(
    texts_df: DataFrame, labelled_df: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model. Only distinct vote patterns, at most 2 ** n_voters, are collected to the driver."""
    pattern = text_udf(lambda texts: _pack_votes(_vote_matrix(voters, texts)), "long")(
        "text"
    ).alias("pattern")
    # The labelled texts also appear in texts_df, so subtract them from the unlabelled count.
    patterns_df = (
        texts_df.withColumn("label", F.lit(None).cast("int"))
        .union(labelled_df)
        .select(pattern, "label")
    )
    counts_df = patterns_df.groupBy("pattern").agg(
        F.expr("count_if(label = 0)"),
        F.expr("count_if(label = 1)"),
        F.expr("count_if(label IS NULL) - count(label)"),
    )
    patterns, *counts = counts_df.toArrow().columns
    counts, labels = np.concatenate(
        [column.to_numpy() for column in counts]
    ), np.repeat([0, 1, np.nan], len(patterns))
    votes = np.tile(_unpack_votes(patterns.to_numpy(), voters), (3, 1))
    return fit_label_model(votes[counts > 0], counts[counts > 0], labels[counts > 0])


def _build_examples(voters: Voters, part: pa.RecordBatch) -> Columns:
    words = Words.of(part["text"], punctuation=False)
    columns, values, lengths = _word_features(words)
    features = (
        to_list_array(items, lengths_to_offsets(lengths))
        for items in (columns.astype(np.int32), values.astype(np.float32))
    )
    return (
        part["order"],
        _pack_votes(_vote_matrix(voters, part["text"], words)),
        *features,
    )


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model from the votes on all documents and a hash-based sample of ``max_labelled_rows`` labels.

    The classifier is trained on the posterior labels of a hash-based sample of ``max_training_rows``
    documents. Rows with a null label or null id are treated as unlabelled, as are all but one of the
    rows that share an id. Without labels, only the built-in voters are used. Without documents, they
    all get equal weight.
    """
    texts_df = docs.select(F.col(quoted(text_column)).alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        if labels is None:
            labelled_df, voters = (
                texts_df.limit(0).withColumn("label", F.lit(0)),
                Voters.built_in(),
            )
        else:
            labelled_df = scratch.store(
                sample_labelled_texts(
                    docs,
                    labels,
                    id_column,
                    text_column,
                    label_column,
                    max_labelled_rows,
                )
            )
            voters = _mine_voters(labelled_df, _prune_built_in_voters(labelled_df))
        label_model = _fit_label_model(texts_df, labelled_df, voters)
    hashed_df = docs.select(
        F.xxhash64(quoted(id_column), quoted(text_column)), quoted(text_column)
    ).toDF("order", "text")
    schema = "order long, pattern long, columns array<int>, values array<float>"
    examples = map_chunks(
        bounded_sample(hashed_df, "order", max_training_rows),
        partial(_build_examples, voters),
        schema,
    )
    examples = examples.toArrow().sort_by("order")
    (columns, lengths), (values, _) = (
        from_list_array(examples[name].combine_chunks())
        for name in ("columns", "values")
    )
    # Add two empty examples, one with no votes and one with all votes, to stabilise the fit on few documents.
    votes = _unpack_votes(np.append(examples["pattern"].to_numpy(), [0, -1]), voters)
    sparse = columns.astype(np.int64), values, np.append(lengths, [0, 0])
    weights = fit_logistic(
        _with_intercept(votes),
        sparse,
        2**_WORD_HASH_BITS,
        label_model.posterior(votes),
        _L2_PENALTIES,
    )
    return ToxicityModel(voters, label_model, *weights)


def _score_column(model: ToxicityModel, text_column: str) -> Column:
    return text_udf(model.probabilities, "double")(F.col(quoted(text_column)))


def score(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its full text is toxic, without a shuffle.

    The score depends only on the text, so ties, duplicate rows and null ids need no special handling.
    Null text is scored as empty text. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        quoted(id_column), _score_column(model, text_column).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose ``score`` is below ``cutoff``, preserving all columns."""
    return docs.where(_score_column(model, text_column) < cutoff)
