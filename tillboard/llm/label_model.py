"""A generative label model for noisy votes, fitted by expectation maximisation.

The true label is latent. Conditioned on it, each labelling function (LF) depends on at most one
other, following the tree that best explains their correlation (Chow and Liu, 1968). This avoids
double counting correlated LFs. Fitting only requires the frequency of each vote combination.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tillboard.llm.learning import sigmoid

UNLABELLED = -1

# LF pairs with mutual information below this threshold, in nats, are treated as independent.
# Spurious edges would absorb correlation explained by the label and bias the accuracy estimates.
MIN_MUTUAL_INFORMATION = 0.001

_EM_ITERATIONS = 60
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """A fitted model, where ``joint[y, a, b, i, j]`` is P(LF i = a, LF j = b | label = y).

    An LF's value is 1 if it votes and 0 if it abstains. An LF that is its own parent is a root.
    """

    says_toxic: Mapping[str, bool]
    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each vote bitmask."""
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for lf, parent in enumerate(self.parents):
            probs = self.joint[:, :, :, lf, parent]
            if parent != lf:
                probs = probs / probs.sum(axis=1, keepdims=True)
            log_odds += np.log(probs[1] / probs[0])[
                votes >> lf & 1, votes >> parent & 1
            ]
        return sigmoid(log_odds)

    def accuracies(self) -> dict[str, float]:
        """Return each LF's estimated accuracy when it does not abstain."""
        vote_probs = self.prior[:, None] * self.joint[:, 1, 1].diagonal(
            axis1=1, axis2=2
        )
        label_probs = (vote_probs / vote_probs.sum(axis=0)).T.tolist()
        return {
            name: probs[label]
            for (name, label), probs in zip(self.says_toxic.items(), label_probs)
        }

    def correlations(self) -> dict[tuple[str, str], float]:
        """Return the mutual information of each LF and its parent given the label, in nats."""
        names = list(self.says_toxic)
        mutual_info = _conditional_mutual_information(self.prior, self.joint)
        edges = ((lf, parent) for lf, parent in enumerate(self.parents) if lf != parent)
        return {(names[i], names[j]): float(mutual_info[i, j]) for i, j in edges}


def fit_label_model(
    says_toxic: Mapping[str, bool],
    votes: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Fit a model to vote combinations, each with a label (or ``UNLABELLED``) and a text count.

    EM is initialised from the majority vote. Known labels stay fixed and are upweighted so that
    their total weight is at least that of the unlabelled texts.
    """
    vote_matrix = (votes[:, None] >> np.arange(len(says_toxic)) & 1).astype(np.float32)
    is_labelled = labels != UNLABELLED
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1)
    posterior = vote_matrix @ np.where(list(says_toxic.values()), 1, -1) > 0
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        weights_by_class = [weights * (1 - posterior), weights * posterior]
        prior = np.sum(weights_by_class, axis=1) + [2, 1]
        prior = prior / prior.sum()
        joint = np.array(
            [_pairwise_joint_probabilities(vote_matrix, w) for w in weights_by_class]
        )
        model = LabelModel(
            says_toxic,
            prior,
            joint,
            _maximum_spanning_tree(_conditional_mutual_information(prior, joint)),
        )
        posterior = model.posterior(votes)
    return model


def _pairwise_joint_probabilities(
    vote_matrix: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    indicators = 1 - vote_matrix, vote_matrix
    pair_counts = np.array(
        [[(left.T * weights) @ right for right in indicators] for left in indicators]
    )
    return (pair_counts + _PSEUDO_COUNT) / (weights.sum() + 4 * _PSEUDO_COUNT)


def _conditional_mutual_information(prior: np.ndarray, joint: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    return np.einsum("y,yabij->ij", prior, joint * np.log(joint / marginal_product))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, or the node itself for a weak edge."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, node = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[node] = (
            parent if weights[parent, node] >= MIN_MUTUAL_INFORMATION else node
        )
        visited[node] = True
    return parents
