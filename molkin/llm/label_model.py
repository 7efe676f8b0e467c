"""A generative label model that combines votes from noisy labeling functions (LFs) into probabilistic labels.

Each LF either fires or abstains. Given the label, it depends on at most one other LF. The dependency
forest maximises conditional mutual information (Chow and Liu, 1968), so correlated LFs
are not counted as independent evidence. The forest and firing rates are estimated by
expectation maximisation. Rows with a known label anchor the estimate; without any, it relies on
the agreement rates between LFs.
"""

from typing import NamedTuple

import numpy as np

# Prior firing rates of an LF on negative and positive rows,
# weighted as a pseudocount of one row.
_PRIOR_RATES = np.array([0.001, 0.2])

# Weaker correlations are attributed to the label. Modelling them as dependencies would explain the label away.
_MIN_CORRELATION = 0.3

# Weight kept by the initial estimate (a row is positive if any LF fires). It breaks ties when votes are inconclusive.
_VOTER_PRIOR_WEIGHT = 0.01

_MAX_STEPS, _TOLERANCE = 200, 1e-6


class LabelModel(NamedTuple):
    """Fitted model. ``rates[label, lf, parent_vote]`` is the firing probability, and a root is its own parent."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of a binary vote matrix."""
        rates = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to ``votes`` patterns with frequencies ``counts`` and ``labels`` (NaN where unknown).

    The model's ``accuracies`` hold the precision of each LF, and its
    ``correlations`` the within-class correlations between LFs.
    """
    votes = votes.astype(float)
    initial_probs = np.where(votes.any(axis=1), 0.9, 0.0)
    probs = np.where(np.isnan(labels), initial_probs, labels)
    for _ in range(_MAX_STEPS):
        model = _fit_maximum_likelihood(votes, counts * np.stack([1 - probs, probs]))
        estimate = (1 - _VOTER_PRIOR_WEIGHT) * model.posterior(
            votes
        ) + _VOTER_PRIOR_WEIGHT * initial_probs
        previous_probs = probs
        probs = np.where(np.isnan(labels), estimate, labels)
        if np.abs(probs - previous_probs).max(initial=0) < _TOLERANCE:
            break
    return model


def _fit_maximum_likelihood(
    votes: np.ndarray, expected_counts: np.ndarray
) -> LabelModel:
    """Run the M-step. ``expected_counts[label, pattern]`` is the pattern's expected number of rows with that label."""
    outcomes = np.stack([1 - votes, votes], axis=2)
    lf_idx = np.arange(votes.shape[1])
    prior_outcomes = np.stack([1 - _PRIOR_RATES, _PRIOR_RATES], axis=1)
    # joint[label, i, j, a, b] counts the rows in which LF i votes a and LF j votes b.
    joint = np.einsum(
        "yn,nia,njb->yijab", expected_counts, outcomes, outcomes, optimize=True
    )
    joint += np.einsum("ya,yb->yab", prior_outcomes, prior_outcomes)[:, None, None]
    class_totals = expected_counts.sum(axis=1) + 1
    independent_joint = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / class_totals[:, None, None, None, None]
    )
    fire_counts = joint[:, lf_idx, lf_idx, 1].sum(axis=2)

    covariance = (joint - independent_joint)[:, :, :, 1, 1].sum(axis=0)
    stddev = np.sqrt(
        (fire_counts * (1 - fire_counts / class_totals[:, None])).sum(axis=0)
    )
    correlations = np.where(
        np.eye(len(lf_idx)), 1.0, covariance / np.outer(stddev, stddev)
    )
    is_correlated = np.abs(correlations) >= _MIN_CORRELATION
    parents = _maximum_spanning_tree(
        is_correlated * (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))
    )
    parents = np.where(is_correlated[lf_idx, parents], parents, lf_idx)

    parent_joint = joint[:, lf_idx, parents]
    is_root = parents == lf_idx
    rates = parent_joint[:, :, 1] / parent_joint.sum(axis=2)
    rates[:, is_root] = (fire_counts / class_totals[:, None])[:, is_root, None]
    return LabelModel(
        class_totals[1] / class_totals.sum(),
        parents,
        rates,
        fire_counts[1] / fire_counts.sum(axis=0),
        correlations,
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
