"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm import arrays

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 30
_TOLERANCE = 1e-5
_SHRINKAGE = 0.1


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF, defined by feature weights for label 1 and a matrix of label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> "ChainModel":
        """Fit the model to concatenated labelled sequences by maximising the L2-regularised log-likelihood."""
        features, labels = features.astype(np.float32), labels.astype(np.int64)
        successors = np.flatnonzero(arrays.expand_groups(lengths)[1])
        observed = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )

        def build_model(params: np.ndarray) -> "ChainModel":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = (features @ params[:-4].astype(np.float32)).astype(float)
            marginals, expected, log_partition = build_model(params).expectations(
                scores, lengths
            )
            log_likelihood = (
                (labels - 0.5) @ scores + observed @ params[-4:] - log_partition
            )
            gradient = np.concatenate(
                [
                    (labels - marginals).astype(np.float32) @ features,
                    observed - expected.ravel(),
                ]
            )
            return (
                _SHRINKAGE * params @ params / 2 - log_likelihood,
                _SHRINKAGE * params - gradient,
            )

        return build_model(
            _minimize_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 4))
        )

    def expectations(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute label 1 marginals, expected transition counts and the log partition function by forward-backward.

        In the partition function, half of each item's score is added to label 1 and half subtracted from label 0.
        """
        starts = arrays.sizes_to_offsets(lengths)[:-1]
        indices_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        transitions = np.exp(self.transitions)
        emissions = np.exp(np.outer(scores, [-0.5, 0.5]))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for indices in indices_by_step:
            forward[indices] *= _normalize_pairs(forward[indices - 1]) @ transitions
        log_partition = np.log(forward @ np.ones(2)).sum()
        forward = _normalize_pairs(forward)
        expected = np.zeros((2, 2))
        for indices in reversed(indices_by_step):
            prev_alpha = forward[indices - 1]
            weighted_beta = emissions[indices] * backward[indices]
            prev_beta = weighted_beta @ transitions.T
            expected += transitions * (
                prev_alpha.T
                @ (weighted_beta / ((prev_alpha * prev_beta) @ np.ones((2, 1))))
            )
            backward[indices - 1] = _normalize_pairs(prev_beta)
        return _normalize_pairs(forward * backward)[:, 1], expected, log_partition

    def decode(self, scores: Iterable[float]) -> list[bool]:
        """Return the most likely labels for one sequence using the Viterbi algorithm. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0 = best_1 = 0.0
        backpointers = []
        for score in scores:
            candidates_0 = (
                (best_0 + trans_00, best_1 + trans_10) if backpointers else (0.0, 0.0)
            )
            candidates_1 = (
                (best_0 + trans_01, best_1 + trans_11) if backpointers else (0.0, 0.0)
            )
            backpointers.append(
                (candidates_0[1] > candidates_0[0], candidates_1[1] > candidates_1[0])
            )
            best_0 = max(candidates_0)
            best_1 = max(candidates_1) + score
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex function with L-BFGS (Nocedal, 1980). `loss_fn` returns the loss and its gradient."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step += param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )

        step /= max(np.abs(step).max(), 1)
        while (expected_decrease := gradient @ step) > _TOLERANCE * max(loss, 1):
            new_loss, new_gradient = loss_fn(params - step)
            if new_loss <= loss - expected_decrease / 100:
                break
            step /= 2
        else:
            break
        history.append((-step, new_gradient - gradient))
        params = params - step
        loss = new_loss
        gradient = new_gradient
    return params


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs @ np.ones((2, 1)))
