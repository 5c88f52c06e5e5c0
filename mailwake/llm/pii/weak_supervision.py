"""Estimate labeler reliabilities from vote pattern counts, and use them to train a span classifier.

The label model follows Ratner et al., "Data Programming" (2016): labeler errors are independent, and each labeler has
its own accuracy when it does not abstain. Both models are fitted on one row per distinct evidence pattern, so the input
size is bounded by the number of kinds, labelers and context features rather than by the corpus size.
"""

from dataclasses import dataclass

import numpy as np

from mailwake.llm.pii.labelers import LABELERS, CONTEXT_FEATURES, Gazetteers
from mailwake.llm.pii.spans import KINDS

EVIDENCE_WIDTH = 1 + len(LABELERS) + len(CONTEXT_FEATURES)
_VOTE_SLICE = slice(1, 1 + len(LABELERS))

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Assume that labelers are better than random, which makes the two classes identifiable, and that none is perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
# A corpus may contain only false positives of some kind. Regularising kinds and context features more strongly makes
# the vote weights explain that, so the classifier still trusts the votes for a true positive.
_L2_PENALTIES = np.repeat(
    [10.0, 1.0, 10.0], [len(KINDS), len(LABELERS), len(CONTEXT_FEATURES)]
)
_MAX_STEPS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's kind, votes and context features, with the labeler reliabilities used to train it."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]
    gazetteers: Gazetteers

    @classmethod
    def fit(
        cls, evidence: np.ndarray, counts: np.ndarray, gazetteers: Gazetteers
    ) -> "SpanClassifier":
        votes = evidence[:, _VOTE_SLICE]
        reliabilities = estimate_reliabilities(votes, counts)
        has_votes = votes.any(axis=1)
        prior = np.concatenate(
            [
                np.zeros(len(KINDS)),
                _log_odds(reliabilities),
                np.zeros(len(CONTEXT_FEATURES)),
            ]
        )
        soft_labels = _sigmoid(votes[has_votes] @ _log_odds(reliabilities))
        weights = _fit_logistic(
            _build_features(evidence[has_votes]),
            soft_labels,
            counts[has_votes],
            prior / 2,
        )
        labeler_names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(labeler_names, reliabilities.tolist())),
            tuple(weights.tolist()),
            gazetteers,
        )

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        return _sigmoid(_build_features(evidence) @ np.array(self.weights))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation over vote rows (1, -1, or 0 to abstain) weighted by ``counts``.

    Rows with a single vote are skipped: they are equally likely under any reliability and would only slow convergence.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
        correct_votes = (
            counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
            + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        total_votes = counts @ (votes != 0) + _PRIOR_VOTES
        previous = reliabilities
        reliabilities = np.clip(correct_votes / total_votes, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _build_features(evidence: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[evidence[:, 0]], evidence[:, 1:]])


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise the cross-entropy on soft targets with damped Newton steps and L2 regularisation towards ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + _L2_PENALTIES * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.diag(
            _L2_PENALTIES
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
