"""A generative label model for weak supervision, fitted by expectation maximisation (EM).

Each labelling function (LF) fires at its own rate given the latent label. LFs that are correlated
beyond what the label explains are linked in a dependency forest (Chow and Liu, 1968), where each is
also conditioned on its parent, so near-duplicate LFs do not count as independent evidence. The
model is fitted to counts of vote *patterns*: integer bitmasks with one bit per LF.
"""

from dataclasses import dataclass

import numpy as np

# Prior LF firing rates for labels 0 and 1, and the strength of the prior as a pseudo-count.
_PRIOR_RATES = np.array([0.002, 0.2])
_PRIOR_WEIGHT = 2.0
_PRIOR_POSITIVE = 0.1
_FOREST_ITERATIONS = 5
_ROUNDS_PER_FOREST = 40


@dataclass(frozen=True)
class LabelModel:
    """A fitted model, where ``rates[lf, parent_vote, label]`` is the probability that an LF fires.

    ``parents`` is -1 for an LF that depends only on the label.
    """

    positive: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return P(label = 1 | votes) for each pattern."""
        votes = unpack_votes(patterns, len(self.parents))
        rates = self.rates[
            np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        joint = np.where(votes[:, :, None], rates, 1 - rates).prod(axis=1)
        joint *= [1 - self.positive, self.positive]
        return joint[:, 1] / joint.sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return the estimated precision of each LF, P(label = 1 | LF fires)."""
        joint = np.array([self._firing(lf_idx) for lf_idx in range(len(self.parents))])
        joint *= [1 - self.positive, self.positive]
        return joint[:, 1] / joint.sum(axis=1)

    def _firing(self, lf_idx: int) -> np.ndarray:
        parent_rate = (
            self._firing(self.parents[lf_idx]) if self.parents[lf_idx] >= 0 else 0
        )
        return (1 - parent_rate) * self.rates[lf_idx, 0] + parent_rate * self.rates[
            lf_idx, 1
        ]


def unpack_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one row per pattern."""
    return patterns[:, None] >> np.arange(n_lfs) & 1


def fit_label_model(
    patterns: np.ndarray,
    unlabelled_counts: np.ndarray,
    labelled_counts: np.ndarray,
    n_lfs: int,
) -> LabelModel:
    """Fit the model to per-pattern counts of unlabelled and labelled texts (one column per label).

    Initialisation assumes that each vote halves the probability of label 0. The dependency forest
    and the rates are then updated alternately. Labelled texts are optional.
    """
    votes = unpack_votes(patterns, n_lfs)

    def get_expected_counts(posterior: np.ndarray) -> np.ndarray:
        return labelled_counts + unlabelled_counts[:, None] * np.column_stack(
            [1 - posterior, posterior]
        )

    posterior = 1 - 0.99 * 0.5 ** votes.sum(axis=1)
    for _ in range(_FOREST_ITERATIONS):
        parents = _fit_dependency_forest(votes, get_expected_counts(posterior))
        for _ in range(_ROUNDS_PER_FOREST):
            model = _m_step(votes, get_expected_counts(posterior), parents)
            posterior = model.posterior(patterns)
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _m_step(votes: np.ndarray, weights: np.ndarray, parents: np.ndarray) -> LabelModel:
    parent_one_hot = np.eye(2)[_get_parent_votes(votes, parents)]
    total_counts = np.einsum("pvg,pl->vgl", parent_one_hot, weights)
    fired_counts = np.einsum("pvg,pl->vgl", parent_one_hot * votes[:, :, None], weights)
    rates = (fired_counts + _PRIOR_WEIGHT * _PRIOR_RATES) / (
        total_counts + _PRIOR_WEIGHT
    )
    positive_count = weights[:, 1].sum() + _PRIOR_WEIGHT * _PRIOR_POSITIVE
    return LabelModel(positive_count / (weights.sum() + _PRIOR_WEIGHT), parents, rates)


def _fit_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of mutual information given the label.

    An edge is kept only if its gain exceeds the Bayesian information criterion (BIC) penalty for
    its two parameters.
    """
    one_hot = np.eye(2)[votes]
    observed = (
        np.einsum("pia,pjb,pl->ijabl", one_hot, one_hot, weights, optimize=True) + 1e-9
    )
    expected = observed.sum(2, keepdims=True) * observed.sum(3, keepdims=True)
    expected /= observed.sum((2, 3), keepdims=True)
    gain = (observed * np.log(observed / expected)).sum((2, 3, 4)) - np.log(
        weights.sum() + 2
    )

    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        lf_idx = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[lf_idx] = False
        improved = unvisited & (gain[lf_idx] > best_gain)
        parents[improved], best_gain[improved] = lf_idx, gain[lf_idx, improved]
    return parents
