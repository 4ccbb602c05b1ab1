"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Tag 1 marks the tokens of a span. Texts are concatenated into one chain whose state resets at each
text boundary, so forward-backward is vectorized regardless of the individual text lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_START_STATE = 2
_MAX_SCORE = 30.0

_LEARNING_RATE = 1.5
_REG_PARAM = 0.02


class TokenSequences(NamedTuple):
    """Tokenized texts: start offsets followed by the token count, and (token, feature) pairs."""

    bounds: np.ndarray
    tokens: np.ndarray
    features: np.ndarray

    def firsts(self) -> np.ndarray:
        """Return the index of the first token of each non-empty text."""
        return self.bounds[:-1][np.diff(self.bounds) > 0]


class CrfWeights(NamedTuple):
    """Feature weights for tag 1, and transition scores from tag 0, tag 1 and the start state."""

    weights: np.ndarray
    transitions: np.ndarray


def _compute_potentials(model: CrfWeights, sequences: TokenSequences) -> np.ndarray:
    """Compute the potentials, indexed by previous tag, current tag and token."""
    scores = np.bincount(
        sequences.tokens, model.weights[sequences.features], sequences.bounds[-1]
    )
    transitions = np.exp(model.transitions)
    potentials = np.repeat(transitions[:_START_STATE, :, None], len(scores), axis=2)
    potentials[:, :, sequences.firsts()] = transitions[_START_STATE][None, :, None]
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    return potentials


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the incoming forward and backward messages at each position.

    Multiplies adjacent potentials, recurses on the half-length chain, then propagates its messages
    to the positions in between. Values are normalized at each level for numerical stability.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.concatenate((potentials, np.eye(2)[:, :, None]), axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, :1] * right[None, 0] + left[:, 1:] * right[None, 1]
    products /= products.sum(axis=(0, 1))
    pair_forward, pair_backward = _forward_backward(products)

    forward, backward = np.empty((2, 2, potentials.shape[2]))
    mid_forward = pair_forward[0] * left[0] + pair_forward[1] * left[1]
    mid_backward = right[:, 0] * pair_backward[0] + right[:, 1] * pair_backward[1]
    forward[:, 0::2], forward[:, 1::2] = pair_forward, mid_forward / mid_forward.sum(
        axis=0
    )
    backward[:, 0::2], backward[:, 1::2] = (
        mid_backward / mid_backward.sum(axis=0),
        pair_backward,
    )
    return forward[:, :length], backward[:, :length]


def _compute_pairwise_marginals(
    model: CrfWeights, sequences: TokenSequences
) -> np.ndarray:
    marginals = _compute_potentials(model, sequences)
    forward, backward = _forward_backward(marginals)
    marginals *= forward[:, None]
    marginals *= backward[None, :]
    marginals /= marginals.sum(axis=(0, 1))
    return marginals


def compute_marginals(model: CrfWeights, sequences: TokenSequences) -> np.ndarray:
    """Compute each token's marginal probability of tag 1, given its full text."""
    return _compute_pairwise_marginals(model, sequences)[:, 1].sum(axis=0)


def compute_gradient(
    model: CrfWeights, sequences: TokenSequences, tags: np.ndarray
) -> CrfWeights:
    """Compute the log-likelihood gradient: observed counts minus expected counts."""
    residuals = -_compute_pairwise_marginals(model, sequences)
    residuals[np.roll(tags, 1), tags, np.arange(len(tags))] += 1
    errors = residuals[:, 1].sum(axis=0)
    start_gradient = residuals[:, :, sequences.firsts()].sum(axis=2)
    return CrfWeights(
        np.bincount(sequences.features, errors[sequences.tokens], len(model.weights)),
        np.vstack((residuals.sum(axis=2) - start_gradient, start_gradient.sum(axis=0))),
    )


def fit_crf(
    examples: Sequence[tuple[TokenSequences, np.ndarray]],
    num_features: int,
    num_steps: int,
) -> CrfWeights:
    """Maximize the L2-regularized log-likelihood with AdaGrad, using one example per step."""
    tags = np.concatenate([tags for _, tags in examples])
    prior = np.log((tags.sum() + 1) / (len(tags) - tags.sum() + 100))
    model = CrfWeights(np.zeros(num_features), np.tile([0.0, prior], (3, 1)))
    squared_grad_sums = [np.full(param.shape, 1e-2) for param in model]
    for step in range(num_steps):
        grads = compute_gradient(model, *examples[step % len(examples)])
        grads = grads._replace(
            weights=grads.weights - _REG_PARAM / len(examples) * model.weights
        )
        for param, grad, squared_grad_sum in zip(model, grads, squared_grad_sums):
            squared_grad_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model
