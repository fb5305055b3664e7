"""Weak supervision: a label model fitted to noisy votes by EM, and a linear scorer trained on its posteriors.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates
Using the EM Algorithm", 1979. Both models are fitted on summaries of bounded size.
"""

from dataclasses import dataclass

import numpy as np

ACCEPT, ABSTAIN, REJECT = 1, 0, -1

# Prior pseudo-counts of (correct, incorrect) votes on good and on bad texts.
# They prevent label switching, and keep a corpus with no bad texts from being split into two classes.
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = (19, 1), (6, 4)
_PRIOR_COUNTS = (8, 2)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior for good texts, and each labeller's per-class accuracy when it votes."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Estimate the parameters by EM from the distinct vote patterns and the number of texts with each."""
        accepts = votes == ACCEPT
        rejects = votes == REJECT
        p_good = 0.25 ** rejects.sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                _smoothed_proportion(
                    good_counts.sum(), bad_counts.sum(), _PRIOR_COUNTS
                ),
                _smoothed_proportion(
                    good_counts @ accepts, good_counts @ rejects, _PRIOR_ON_GOOD
                ),
                _smoothed_proportion(
                    bad_counts @ rejects, bad_counts @ accepts, _PRIOR_ON_BAD
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes. Abstentions are ignored."""
        accept_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        reject_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_logit
            + (votes == ACCEPT) @ accept_log_ratio
            + (votes == REJECT) @ reject_log_ratio
        )


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression over hashed binary features. Hash slots not listed in `slots` have zero weight.

    Features are passed in sparse coordinate form, as parallel arrays of text indices (`rows`) and
    hash slots (`slots`). Slots must be distinct within a text.
    """

    slot_count: int
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        slots: np.ndarray,
        targets: np.ndarray,
        slot_count: int,
        max_features: int,
        prior: float,
    ) -> "LinearScorer":
        """Fit soft `targets` by Newton's method, using up to `max_features` of the most significant slots.

        L2 regularization shrinks the weights towards zero and the bias towards the log-odds of `prior`.
        """
        selected_slots = _select_significant_features(
            rows, slots, targets, slot_count, max_features
        )
        slot_to_column = np.full(slot_count, len(selected_slots), np.int32)
        slot_to_column[selected_slots] = np.arange(len(selected_slots))
        design = np.zeros((len(targets), len(selected_slots) + 1), np.float32)
        design[rows, slot_to_column[slots]] = 1
        design[:, -1] = 1

        offset, weights = np.log(prior / (1 - prior)), np.zeros(design.shape[1])

        def compute_logits(weights: np.ndarray) -> np.ndarray:
            return offset + design @ weights.astype(np.float32)

        def compute_loss(weights: np.ndarray) -> float:
            logits = compute_logits(weights)
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + weights @ weights / 2
            )

        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(compute_logits(weights)).astype(np.float32)
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            gradient = (probs - targets.astype(np.float32)) @ design + weights
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.eye(len(weights)), gradient
            )
            if gradient @ step <= _TOLERANCE * len(targets):
                break
            weights = min(
                (weights - step / 3**exponent for exponent in range(4)),
                key=compute_loss,
            )
        return cls(slot_count, selected_slots, weights[:-1], offset + weights[-1])

    def score(self, rows: np.ndarray, slots: np.ndarray, text_count: int) -> np.ndarray:
        """Return the probability that each of the `text_count` texts is good."""
        dense_weights = np.zeros(self.slot_count, np.float32)
        dense_weights[self.slots] = self.weights
        return sigmoid(self.bias + np.bincount(rows, dense_weights[slots], text_count))


def _smoothed_proportion(
    successes: np.ndarray, failures: np.ndarray, prior: tuple[int, int]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))


def _select_significant_features(
    rows: np.ndarray,
    slots: np.ndarray,
    targets: np.ndarray,
    slot_count: int,
    max_features: int,
) -> np.ndarray:
    """Select the top slots significantly associated with the targets, allowing for multiple comparisons."""
    if not len(targets):
        return np.zeros(0, np.int64)
    doc_freq = np.bincount(slots, minlength=slot_count)
    residual_sums = np.bincount(slots, (targets - targets.mean())[rows], slot_count)
    scores = residual_sums**2 / (
        doc_freq * (1 - doc_freq / len(targets)) * targets.var() + 0.25
    )
    top_slots = np.argsort(-scores, kind="stable")[:max_features]
    return top_slots[scores[top_slots] > np.log(slot_count)]
