"""A generative model of labelling function (LF) votes on clean and toxic texts, fitted by expectation-maximisation.

The true label is latent (Ratner et al., "Data Programming", 2016). Given the label, the votes follow a
dependency tree (Chow and Liu, 1968), so correlated LFs are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

_MAX_PASSES, _TOLERANCE = 100, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """`joint[y, a, b, i, j]` is the joint probability of label `y`, LF `i` voting `a` and LF `j` voting `b`.

    Each LF is conditioned on its entry in `parents`; a root is its own parent and depends only on the label.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def toxic_shares(self) -> np.ndarray:
        """The fraction of toxic texts among those each LF fires on: its precision, if it votes toxic."""
        p_fired = np.diagonal(self.joint[:, 1, 1], axis1=1, axis2=2)
        return p_fired[1] / p_fired.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs, conditional on the label."""
        p_fired = self.joint[:, 1].sum(axis=1)
        covariance = (
            self.joint[:, 1, 1] - p_fired * p_fired.mT / self.joint.sum(axis=(1, 2))
        ).sum(axis=0)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        lf_indices = np.arange(len(self.parents))
        votes = _unpack_votes(vote_masks, len(lf_indices))
        parent_votes = votes[:, self.parents]
        marginals = self.joint.sum(axis=2)[..., 0]
        prior = marginals.sum(axis=1)[:, :1]
        p_parent = np.where(
            self.parents == lf_indices,
            prior[:, None],
            marginals[:, parent_votes, self.parents],
        )
        log_likelihood = np.log(
            self.joint[:, votes, parent_votes, lf_indices, self.parents] / p_parent
        ).sum(axis=2)
        log_p_clean, log_p_toxic = np.log(prior) + log_likelihood
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))


def fit_label_model(
    vote_masks: np.ndarray,
    num_unlabelled: np.ndarray,
    num_clean: np.ndarray,
    num_toxic: np.ndarray,
    polarities: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct `vote_masks`, given each one's count of unlabelled, known clean and known toxic texts.

    Gold labels anchor the fit. Masks without any are initialised by majority vote using `polarities`.
    Dependencies are added one at a time, so that they do not absorb agreement that the label explains.
    """
    votes = _unpack_votes(vote_masks, len(polarities))
    posterior = (num_toxic + (votes @ polarities > 0)) / (num_clean + num_toxic + 1)
    for max_edges in range(1, len(polarities) + 1):
        for _ in range(_MAX_PASSES):
            weights = np.stack(
                [
                    num_clean + num_unlabelled * (1 - posterior),
                    num_toxic + num_unlabelled * posterior,
                ]
            )
            joint = _smoothed_pair_counts(votes, weights)
            parents, gains = _dependency_forest(joint, weights.sum())
            pruned = np.argsort(-gains)[max_edges:]
            parents[pruned] = pruned
            model = LabelModel(joint, parents)
            posterior, prev_posterior = model.posterior(vote_masks), posterior
            if np.allclose(posterior, prev_posterior, rtol=0, atol=_TOLERANCE):
                break
        if not gains[pruned].any():
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, num_lfs: int) -> np.ndarray:
    return np.asarray(vote_masks, np.int64)[:, None] >> np.arange(num_lfs) & 1


def _smoothed_pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted pair counts, smoothed and normalised to joint probabilities.

    Smoothing adds one pseudo-example per label, on which LFs fire independently at their overall rates.
    """
    outcomes = np.stack([1 - votes, votes]).astype(float)
    counts = np.einsum("yn,ani,bnj->yabij", weights, outcomes, outcomes, optimize=True)
    rates = (weights.sum(axis=0) @ outcomes + 0.5) / (weights.sum() + 1)
    diagonal = np.einsum("ab,ai->abi", np.eye(2), rates)[..., None]
    counts += np.where(
        np.eye(votes.shape[1], dtype=bool),
        diagonal,
        np.einsum("ai,bj->abij", rates, rates),
    )
    return counts / (weights.sum() + 2)


def _dependency_forest(
    joint: np.ndarray, num_texts: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each LF's parent and edge BIC gain in the maximum spanning forest of conditional mutual information."""
    independent = (
        joint.sum(axis=2, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / joint.sum(axis=(1, 2), keepdims=True)
    )
    mutual_info = (joint * np.log(np.where(joint > 0, joint / independent, 1))).sum(
        axis=(0, 1, 2)
    )
    gains = num_texts * mutual_info - np.log(num_texts + 2)
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents, best_gains
