"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    ``weights`` score a position's features for label 1 relative to label 0.
    ``transitions[a, b]`` is the score of a transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels for concatenated sequences delimited by ``offsets``.

    Ties are broken in favour of label 1.
    """
    scores = (features * model.weights).sum(axis=1).tolist()
    bounds = offsets.tolist()
    (trans_00, trans_01), (trans_10, trans_11) = model.transitions.tolist()
    labels = [False] * len(scores)
    for start, end in zip(bounds, bounds[1:]):
        if start == end:
            continue
        best_0 = 0.0
        best_1 = scores[start]
        backpointers = [(False, False)]
        for score in scores[start + 1 : end]:
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (scores_0[1] >= scores_0[0], scores_1[1] >= scores_1[0])
            )
            best_0 = max(scores_0)
            best_1 = max(scores_1) + score
        label = best_1 >= best_0
        for position in reversed(range(start, end)):
            labels[position], label = label, backpointers.pop()[label]
    return np.array(labels, bool)


def compute_marginals(
    model: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability of label 1 at each position and the expected transition counts.

    Uses the forward-backward algorithm. ``features`` has shape (positions, sequences, features).
    """
    positive_probs = 1 / (1 + np.exp(-np.clip(features @ model.weights, -50, 50)))
    emissions = np.stack([1 - positive_probs, positive_probs], axis=1)
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position in range(1, len(emissions)):
        alpha = emissions[position] * (transitions.T @ forward[position - 1])
        beta = transitions @ (emissions[-position] * backward[-position])
        forward[position], backward[-position - 1] = alpha / alpha.sum(
            0
        ), beta / beta.sum(0)
    unary = forward * backward
    pairwise = (
        forward[:-1, :, None]
        * transitions[:, :, None]
        * (emissions * backward)[1:, None]
    )
    pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
    return unary[:, 1] / unary.sum(axis=1), pairwise.sum(axis=(0, 3))


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float = 1.0,
    iterations: int = 150,
) -> LinearChainCRF:
    """Fit a CRF with Rprop, maximising the likelihood of boolean ``labels`` under a Gaussian prior.

    Each parameter has its own step size, which grows while the sign of its gradient is unchanged
    (Riedmiller and Braun, 1993). ``labels`` has shape (positions, sequences).
    """
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    prior_mean = np.append(prior.weights, prior.transitions)
    params = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    last_sign = np.zeros(len(prior_mean))
    for _ in range(iterations):
        marginals, expected_counts = compute_marginals(
            LinearChainCRF(params[:-4], params[-4:].reshape(2, 2)), features
        )
        gradient = np.append(
            np.tensordot(labels - marginals, features),
            observed_counts - expected_counts.ravel(),
        )
        gradient_sign = np.sign(gradient - l2_penalty * (params - prior_mean))
        sign_product = gradient_sign * last_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        last_sign = np.where(sign_product < 0, 0, gradient_sign)
        params += last_sign * step_sizes
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
