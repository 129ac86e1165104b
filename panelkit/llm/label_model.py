"""A generative model of labelling function (LF) votes given a latent label (after Ratner et al., 2016).

Given the label, each LF depends on at most one other. The dependencies form the tree that maximizes
conditional mutual information (Chow and Liu, 1968), so correlated LFs are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from panelkit.llm.boosted_trees import sigmoid

_EM_ITERATIONS = 30
# Weight of the tree's posterior for each vote pattern, as a pseudocount of labelled examples.
_TREE_WEIGHT = 2
# Prior probability that an LF fires on clean and on toxic texts, respectively.
_PRIOR_RATES = np.array([0.02, 0.2])


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model.

    ``rates[label, lf, parent_vote]`` is the probability that an LF fires. The root is its own parent.
    ``examples`` maps each vote pattern in the labelled data to its counts of label 0 and label 1.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    examples: dict[bytes, np.ndarray] = field(default_factory=dict)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each vote pattern. Observed labels outweigh the tree given enough ``examples``."""
        lf_indices = np.arange(len(self.parents))
        rates = self.rates[
            :,
            lf_indices,
            (votes[:, self.parents] & (self.parents != lf_indices)).astype(int),
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        tree_posterior = sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.prevalence / (1 - self.prevalence))
        )
        label_counts = np.array(
            [self.examples.get(pattern.tobytes(), (0, 0)) for pattern in votes]
        ).reshape(-1, 2)
        return (label_counts[:, 1] + _TREE_WEIGHT * tree_posterior) / (
            label_counts.sum(axis=1) + _TREE_WEIGHT
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.divmod(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters (M-step) from each vote pattern's weights under labels 0 and 1."""
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    lf_indices = np.arange(votes.shape[1])
    pair_counts = np.einsum(
        "yr,ria,rjb->yijab", weights, one_hot, one_hot, optimize=True
    )
    joint = (pair_counts + 1e-9) / (pair_counts + 1e-9).sum(axis=(3, 4), keepdims=True)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    parents = _maximum_spanning_tree(
        (pair_counts * np.log(joint / marginal_product)).sum(axis=(0, 3, 4))
    )
    parent_child_counts = pair_counts[:, parents, lf_indices]
    parent_child_counts[:, 0] = parent_child_counts[:, 0].sum(axis=1, keepdims=True)
    rates = (parent_child_counts[..., 1] + _PRIOR_RATES[:, None, None]) / (
        parent_child_counts.sum(axis=3) + 1
    )
    vote_counts = weights @ votes
    covariance = np.tensordot(
        weights.sum(axis=1), (joint - marginal_product)[..., 1, 1], 1
    )
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
    prevalence = (weights[1].sum() + 0.1) / (weights.sum() + 1)
    return LabelModel(
        prevalence,
        parents,
        rates,
        (vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
        covariance / np.outer(std, std),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximization over distinct vote patterns with frequencies ``counts``.

    ``labels`` is NaN for unlabelled rows. Known labels stay fixed, and unlabelled rows are downweighted
    so that their total weight does not exceed that of the labelled rows. In the result, ``accuracies``
    holds each LF's precision, and ``correlations`` holds the correlations between LFs given the label.
    """
    is_labelled, weights = ~np.isnan(labels), counts
    if is_labelled.any() and not is_labelled.all():
        weights = np.where(
            is_labelled,
            counts,
            counts * min(1, counts[is_labelled].sum() / counts[~is_labelled].sum()),
        )
    posterior = (votes.sum(axis=1) >= 3).astype(float)
    for step in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        step_weights = (
            weights * is_labelled
            if step == 0 and len(set(labels[is_labelled])) == 2
            else weights
        )
        model = _estimate_parameters(
            votes, np.stack([1 - posterior, posterior]) * step_weights
        )
        posterior = model.posterior(votes)
    for pattern, count, label in zip(
        votes[is_labelled], counts[is_labelled], labels[is_labelled]
    ):
        model.examples.setdefault(pattern.tobytes(), np.zeros(2))[int(label)] += count
    return model
