"""Training and scoring for a hashed maximum-entropy model with a class-factored softmax (Goodman, 2001).

Tokens are mapped to ``SOFTMAX_WIDTH`` classes of ``SOFTMAX_WIDTH`` outcomes each. One softmax predicts the
class and a second the outcome within it, so a token costs ``2 * SOFTMAX_WIDTH`` logits. Each context
feature is hashed to a row of weights, and the logits are the unigram log frequencies plus those rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelkit.llm.batches import concat_ranges
from panelkit.llm.words import chain, mix64

SOFTMAX_WIDTH = 32
N_OUTCOMES = SOFTMAX_WIDTH * SOFTMAX_WIDTH
# Lags of the context tokens in each feature: bigram, trigram and two skip bigrams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
FEATURE_HASH_BITS = 15
N_WEIGHT_ROWS = len(FEATURE_TEMPLATES) << FEATURE_HASH_BITS

_BATCH_SIZE = 2048
_LEARNING_RATE = 0.8
_INITIAL_CURVATURE = 40.0
_ONES = np.ones(SOFTMAX_WIDTH, np.float32)
# One hash per within-class softmax, followed by one for the softmax over classes.
_SOFTMAX_HASHES = mix64(np.arange(1, SOFTMAX_WIDTH + 2, dtype=np.uint64))


def outcome_bounds(sort_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return bounds that bucket words alphabetically into outcomes; words sharing a prefix tend to behave alike.

    The most frequent words get their own outcomes, and the rest share outcomes of roughly equal frequency.
    A word's outcome is the number of bounds at or below its sort key, even if it is out of vocabulary.
    """
    sort_keys, inverse = np.unique(sort_keys, return_inverse=True)
    counts = np.bincount(inverse, counts)
    most_frequent = np.argsort(-counts, kind="stable")[: N_OUTCOMES // 4]
    singleton_bounds = np.concatenate(
        [[0], sort_keys[most_frequent], sort_keys[most_frequent] + 1]
    )
    counts[most_frequent] = 0
    quantile_ranks = np.linspace(
        0, counts.sum(), N_OUTCOMES - len(singleton_bounds), endpoint=False
    )[1:]
    return np.union1d(
        singleton_bounds,
        (
            sort_keys[np.searchsorted(np.cumsum(counts), quantile_ranks)]
            if counts.any()
            else singleton_bounds
        ),
    )


@dataclass(frozen=True)
class Softmaxes:
    """Two-level softmax. ``prior`` has a row of log frequencies per softmax; ``weights`` has a row per hashed feature."""

    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, mass: np.ndarray) -> Softmaxes:
        """Build a unigram model from the probability mass of each outcome."""
        mass = np.maximum(mass, 1e-9).reshape(SOFTMAX_WIDTH, SOFTMAX_WIDTH)
        mass = np.vstack([mass, mass.sum(axis=1)])
        prior = np.log(mass / mass.sum(axis=1, keepdims=True))
        return cls(
            prior.astype(np.float32),
            np.zeros((N_WEIGHT_ROWS, SOFTMAX_WIDTH), np.float32),
        )

    def _decisions(
        self, outcomes: np.ndarray, lengths: np.ndarray, interleaved: bool
    ) -> Iterator[tuple]:
        """Yield the token slice, feature rows, exponentiated logits, normalizers and flat target indices per batch and level."""
        position = concat_ranges(0, lengths)
        outcome_hashes = mix64(outcomes.astype(np.uint64) + np.uint64(1))
        lags = {lag for template in FEATURE_TEMPLATES for lag in template}
        context = {
            lag: np.where(position >= lag, np.roll(outcome_hashes, lag), np.uint64(0))
            for lag in lags
        }
        features = np.zeros((len(FEATURE_TEMPLATES), len(outcomes)), np.uint64)
        for feature, template in zip(features, FEATURE_TEMPLATES):
            for lag in template:
                feature[:] = mix64(chain(feature, context[lag]))
        row_offsets = np.arange(len(FEATURE_TEMPLATES))[:, None] << FEATURE_HASH_BITS
        n_batches = -(-len(outcomes) // _BATCH_SIZE)
        for batch in range(n_batches):
            token_slice = (
                slice(batch, None, n_batches)
                if interleaved
                else slice(batch * _BATCH_SIZE, (batch + 1) * _BATCH_SIZE)
            )
            classes, members = np.divmod(outcomes[token_slice], SOFTMAX_WIDTH)
            for softmax_ids, targets in (
                (np.full_like(classes, SOFTMAX_WIDTH), classes),
                (classes, members),
            ):
                hashed = features[:, token_slice] + _SOFTMAX_HASHES[softmax_ids]
                rows = (hashed >> np.uint64(64 - FEATURE_HASH_BITS)).view(
                    np.int64
                ) + row_offsets
                scores = self.prior.take(softmax_ids, axis=0)
                for row in rows:
                    scores += self.weights.take(row, axis=0)
                np.exp(scores.clip(-80, 80, out=scores), out=scores)
                yield token_slice, rows, scores, scores @ _ONES, np.arange(
                    len(targets)
                ) * SOFTMAX_WIDTH + targets

    def log10_probabilities(
        self, outcomes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each outcome's log10 probability given those before it in its text; ``lengths`` are tokens per text."""
        log_probs = np.zeros(len(outcomes))
        for token_slice, _, scores, normalizers, target_indices in self._decisions(
            outcomes, lengths, interleaved=False
        ):
            log_probs[token_slice] += np.log10(
                scores.ravel()[target_indices].astype(np.float64) / normalizers
            )
        return log_probs

    def learn(
        self, outcomes: np.ndarray, lengths: np.ndarray, accumulator: np.ndarray
    ) -> None:
        """Run one AdaGrad pass in place. ``accumulator`` holds each row's running sum of squared gradients."""
        # View the weights as complex numbers to update two at a time.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.arange(SOFTMAX_WIDTH // 2)
        for _, rows, scores, normalizers, target_indices in self._decisions(
            outcomes, lengths, interleaved=True
        ):
            gradient = scores * (-1 / normalizers)[:, None]
            gradient.ravel()[target_indices] += 1
            squared_norms = np.einsum("ij,ij->i", gradient, gradient)
            for row in rows:
                old_sum = accumulator[row]
                np.add.at(accumulator, row, squared_norms)
                new_sum = accumulator[row]
                # Limit a feature's total update to about 1, even if it occurs many times in the batch.
                updates = (
                    gradient
                    / np.maximum(
                        np.sqrt(new_sum + _INITIAL_CURVATURE) / _LEARNING_RATE,
                        new_sum - old_sum,
                    )[:, None]
                )
                np.add.at(
                    weight_pairs,
                    (row[:, None] * len(columns) + columns).ravel(),
                    updates.view(np.complex64).ravel(),
                )
