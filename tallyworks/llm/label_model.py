"""A generative model that combines noisy voters (labelling functions) into probabilistic labels.

Given the class, each voter depends on at most one other voter. Dependencies come from the tree
that maximises mutual information (Chow and Liu, 1968), so correlated voters are not double-counted.
The tree and vote rates are fitted by expectation maximisation, which needs only the count of each
vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.term_classifier import logistic

MAX_ITERATIONS, TOLERANCE = 1000, 1e-6
# A tree cannot capture every dependency, and many unlabelled rows would bias the classes towards
# explaining the rest. Cap their weight at this fraction of any labelled rows (Nigam et al., 2000).
UNLABELLED_FRACTION = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A label model over vote patterns: bitmasks with bit ``n`` set if voter ``n`` is positive."""

    prior: float
    # Each voter's parent in the dependency tree. A voter without a parent points to itself.
    parents: np.ndarray
    # Probability of a positive vote, indexed by [class, parent vote, voter].
    rates: np.ndarray
    # Each voter's precision: the fraction of its positive votes that are correct.
    accuracies: np.ndarray
    # Correlations between voters within the positive class.
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        num_voters: int,
    ) -> "LabelModel":
        """Fit the model to row ``counts`` by vote pattern and label (0, 1, or NaN if unknown)."""
        votes = _unpack_votes(patterns, num_voters)
        is_labelled = ~np.isnan(labels)
        num_labelled = counts[is_labelled].sum()
        num_unlabelled = counts[~is_labelled].sum()
        unlabelled_weight = (
            min(1.0, UNLABELLED_FRACTION * num_labelled / num_unlabelled)
            if num_labelled and num_unlabelled
            else 1.0
        )
        weights = counts * np.where(is_labelled, 1.0, unlabelled_weight)
        posteriors = 1 - 0.25 ** votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            soft_labels = np.where(is_labelled, labels, posteriors)
            model = cls._most_likely(votes, weights * [1 - soft_labels, soft_labels])
            previous_posteriors = posteriors
            posteriors = model.posteriors(patterns)
            if np.allclose(posteriors, previous_posteriors, rtol=0, atol=TOLERANCE):
                break
        return model

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        voter_indices = np.arange(len(self.parents))
        votes = _unpack_votes(patterns, len(voter_indices))
        vote_probs = self.rates[:, votes[:, self.parents], voter_indices]
        log_likelihood_neg, log_likelihood_pos = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return logistic(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood_pos
            - log_likelihood_neg
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model from ``votes`` and a row of ``weights`` per class."""
        class_totals = weights.sum(axis=1)
        voter_indices = np.arange(votes.shape[1])
        one_hot_votes = np.array([1 - votes, votes], dtype=float)
        # Indexed by [class, vote of voter i, vote of voter j, i, j].
        joint_counts = np.array(
            [
                [[a.T * w @ b for b in one_hot_votes] for a in one_hot_votes]
                for w in weights
            ]
        )
        positive_counts = weights @ votes
        marginal_rates = (positive_counts + 0.01) / (class_totals[:, None] + 1)

        mutual_info = _mutual_information(joint_counts)
        parents = _maximum_spanning_tree(mutual_info)
        # Keep an edge only if the Bayesian information criterion justifies its two parameters.
        parents = np.where(
            mutual_info[parents, voter_indices] > np.log(class_totals.sum() + 2),
            parents,
            voter_indices,
        )
        parent_child_counts = joint_counts[:, :, :, parents, voter_indices]
        rates = (parent_child_counts[:, :, 1] + marginal_rates[:, None]) / (
            parent_child_counts.sum(axis=2) + 1
        )
        rates = np.where(parents == voter_indices, marginal_rates[:, None], rates).clip(
            1e-12, 1 - 1e-12
        )

        covariances = joint_counts[1, 1, 1] / (class_totals[1] + 1) - np.outer(
            marginal_rates[1], marginal_rates[1]
        )
        std_devs = np.sqrt(marginal_rates[1] * (1 - marginal_rates[1]))
        return cls(
            prior=(class_totals[1] + 0.1) / (class_totals.sum() + 1),
            parents=parents,
            rates=rates,
            accuracies=(positive_counts[1] + 0.01)
            / (positive_counts.sum(axis=0) + 0.02),
            correlations=covariances / np.outer(std_devs, std_devs),
        )


def _unpack_votes(patterns: np.ndarray, num_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(num_voters) & 1


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return each voter pair's mutual information given the class, scaled by the total count."""
    observed = joint_counts + 1e-9
    first_marginal = observed.sum(axis=2, keepdims=True)
    second_marginal = observed.sum(axis=1, keepdims=True)
    expected = (
        first_marginal * second_marginal / observed.sum(axis=(1, 2), keepdims=True)
    )
    return (observed * np.log(observed / expected)).sum(axis=(0, 1, 2))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), dtype=int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
