"""A linear-chain conditional random field (CRF) over batches of equal-length sequences.

Each token has one weight row index per feature template. Sequence arrays have shape (time, batch, label).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A score low enough to rule out any path. Masks disallowed transitions and forces padding to label 0.
_FORBIDDEN_TRANSITION_SCORE = -1e4
# Prior weight of every feature for label 0, so that features unseen in training default to label 0.
_PRIOR_VOTE = 0.5


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights `weights[feature, label]` and transition scores `transitions[label, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-token emission scores from `features[template, token]`, plus a padding row at index -1."""
        scores = np.zeros(
            (features.shape[1] + 1, self.weights.shape[1]), self.weights.dtype
        )
        for feature_ids in features:
            scores[:-1] += self.weights.take(feature_ids, axis=0)
        scores[-1, 1:] = _FORBIDDEN_TRANSITION_SCORE
        return scores

    def viterbi(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label path for each sequence, with shape (time, batch)."""
        scores = emissions.transpose(0, 2, 1).copy()
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        paths = np.empty(emissions.shape[:2], np.intp)
        paths[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 2, -1, -1):
            paths[t] = (scores[t] + self.transitions.take(paths[t + 1], axis=1)).argmax(
                axis=0
            )
        return paths

    def expectations(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for t in range(len(exp_emissions)):
            if t:
                forward[t] *= forward[t - 1] @ exp_transitions
            scale = forward[t].sum(axis=1, keepdims=True)
            forward[t] /= scale
            exp_emissions[t] /= scale
        for t in range(len(exp_emissions) - 2, -1, -1):
            backward[t] = (exp_emissions[t + 1] * backward[t + 1]) @ exp_transitions.T
        return forward * backward, exp_transitions * _transition_counts(
            forward[:-1], exp_emissions[1:] * backward[1:]
        )


def fit_crf(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    feature_count: int,
    allowed_transitions: np.ndarray,
    epochs: int = 8,
    batch_size: int = 64,
    learning_rate: float = 0.8,
    l2_penalty: float = 1e-3,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad. Training is deterministic.

    `allowed_transitions[label, next]` marks the valid transitions. Every sequence is padded with label 0 on both sides.
    """
    priors = np.tile(
        _PRIOR_VOTE * np.eye(len(allowed_transitions))[0], (feature_count, 1)
    ), np.where(allowed_transitions, 0.0, _FORBIDDEN_TRANSITION_SCORE)
    model = ChainCrf(*map(np.copy, priors))
    params = (model.weights, model.transitions)
    squared_grad_sums = [1e-2, 1e-2]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(features))
        for batch_indices in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            grads = _compute_gradient(
                model,
                [features[i] for i in batch_indices],
                [labels[i] for i in batch_indices],
            )
            for index, (param, grad) in enumerate(zip(params, grads)):
                grad -= l2_penalty * (param - priors[index])
                squared_grad_sums[index] += grad**2
                param += learning_rate * grad / np.sqrt(squared_grad_sums[index])
    return ChainCrf(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def _compute_gradient(
    model: ChainCrf, features: list[np.ndarray], labels: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the weights and transitions."""
    lengths = np.array([len(path) for path in labels])
    flat_features = np.concatenate(features, axis=1)
    timesteps = np.arange(-1, lengths.max() + 1)[:, None]
    token_indices = np.where(
        (timesteps >= 0) & (timesteps < lengths),
        np.cumsum(lengths) - lengths + timesteps,
        -1,
    )
    one_hot_labels = np.eye(len(model.transitions))[
        np.concatenate([*labels, [0]])[token_indices]
    ]
    marginals, expected_transitions = model.expectations(
        model.emissions(flat_features)[token_indices]
    )

    is_token = token_indices >= 0
    weight_grad = np.empty_like(model.weights)
    feature_ids = flat_features[:, token_indices[is_token]].reshape(-1)
    errors = (one_hot_labels - marginals)[is_token]
    for label, error in enumerate(errors.T):
        weight_grad[:, label] = np.bincount(
            feature_ids, np.tile(error, len(flat_features)), len(weight_grad)
        )
    return (
        weight_grad,
        _transition_counts(one_hot_labels[:-1], one_hot_labels[1:])
        - expected_transitions,
    )


def _transition_counts(
    prev_weights: np.ndarray, next_weights: np.ndarray
) -> np.ndarray:
    """Sum the product of the weights of each (label, next label) pair over the time and batch axes."""
    return np.tensordot(prev_weights, next_weights, axes=([0, 1], [0, 1]))
