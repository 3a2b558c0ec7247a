"""A generative label model that infers the probability of a latent label from noisy, correlated voters.

Given the label, each voter fires with a probability that may depend on one other voter. The dependencies form the
maximum spanning forest over conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Expectation-maximisation estimates the forest and probabilities from vote pattern counts alone.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 60
# Minimum correlation, under both labels, for an edge between two voters. Weaker edges would absorb the
# agreement that the latent label should explain.
MIN_CORRELATION = 0.5
# Additive smoothing for the pairwise tables, so that no vote pattern has zero probability.
PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``pairs[label, i, j, a, b]`` is the joint probability of the label, voter i voting a, and voter j voting b.

    ``parents[i]`` is the voter that voter i depends on, or i itself for a root.
    """

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        label_probs: np.ndarray,
        labels: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of binary ``votes``, weighted by ``counts``.

        ``label_probs`` are the initial probabilities. ``labels`` are NaN where unknown; known labels stay fixed.
        """
        one_hot = (
            np.stack((1 - votes, votes), axis=2)
            .reshape(len(votes), 2 * votes.shape[1])
            .astype(float)
        )
        for _ in range(ITERATIONS):
            soft_labels = np.where(np.isnan(labels), label_probs, labels)
            tables = np.array(
                [
                    (one_hot.T * (counts * weight)) @ one_hot
                    for weight in (1 - soft_labels, soft_labels)
                ]
            )
            pairs = (
                tables.reshape(2, votes.shape[1], 2, votes.shape[1], 2).swapaxes(2, 3)
                + PSEUDO_COUNT
            )
            pairs /= pairs[:, 0, 0].sum()
            model = cls(pairs, _max_spanning_forest(pairs))
            label_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        joint = self.pairs[:, 0, 0].sum(axis=(1, 2))[:, None]
        for voter, parent in enumerate(self.parents):
            table = (
                _expected_if_independent(self.pairs) if parent == voter else self.pairs
            )[:, voter, parent]
            joint = (
                joint
                * (table / table.sum(axis=1, keepdims=True))[
                    :, votes[:, voter], votes[:, parent]
                ]
            )
        return joint[1] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability that the label is 1 when it fires."""
        fired = self.pairs[:, :, 0, 1].sum(axis=2)
        return fired[1] / fired.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, conditioned on each label."""
        return _correlations(self.pairs)


def _expected_if_independent(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.sum(axis=4, keepdims=True)
        * pairs.sum(axis=3, keepdims=True)
        / pairs.sum(axis=(3, 4), keepdims=True)
    )


def _correlations(pairs: np.ndarray) -> np.ndarray:
    expected = _expected_if_independent(pairs)
    return (pairs - expected)[..., 1, 1] / np.sqrt(
        expected[..., 0, 0] * expected[..., 1, 1]
    )


def _max_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    mutual_info = (pairs * np.log(pairs / _expected_if_independent(pairs))).sum(
        axis=(0, 3, 4)
    )
    mutual_info *= _correlations(pairs).min(axis=0) >= MIN_CORRELATION
    parents = np.arange(len(mutual_info))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(np.outer(~visited, visited), mutual_info, -np.inf)
        child, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if mutual_info[child, parent] else child
        ), True
    return parents
