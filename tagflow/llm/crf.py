"""A linear-chain conditional random field with two labels: bad (0) and good (1).

See Lafferty, McCallum and Pereira (ICML 2001). Sequences are batched by concatenation, and
``lengths`` holds the number of items in each. ``scores`` holds each item's unary log-odds of the
good label, ignoring transitions, and ``transitions[a, b]`` is the score of label b following a.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    good: np.ndarray
    """Each item's marginal probability of the good label."""
    pair_counts: np.ndarray
    """Expected transition counts for each pair of labels."""
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute exact marginals for all sequences with the forward-backward algorithm."""
    end_offsets = np.cumsum(lengths)
    positions = np.arange(len(scores)) - np.repeat(end_offsets - lengths, lengths)
    reverse_positions = np.repeat(lengths, lengths) - positions - 1
    log_normalizers = np.logaddexp(0, scores)
    emissions = np.exp(np.column_stack([-log_normalizers, scores - log_normalizers]))
    transition_weights = np.exp(transitions)

    forward = _compute_messages(emissions, transition_weights, positions)
    backward = _compute_messages(
        emissions[::-1], transition_weights.T, reverse_positions[::-1]
    )[::-1]
    non_initial = np.flatnonzero(positions)
    incoming = np.ones_like(forward)
    incoming[non_initial] = forward[non_initial - 1] @ transition_weights
    joint = incoming * backward
    normalizers = joint.sum(axis=1)
    return Posterior(
        good=joint[:, 1] / normalizers,
        pair_counts=transition_weights
        * (
            forward[non_initial - 1].T
            @ (backward[non_initial] / normalizers[non_initial, None])
        ),
        log_partition=log_normalizers.sum()
        + np.log((incoming * emissions).sum(axis=1)).sum(),
    )


def negative_log_likelihood(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for ``labels`` and its gradients with respect to scores and transitions."""
    posterior = forward_backward(scores, transitions, lengths)
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    label_pairs = (2 * labels[:-1] + labels[1:])[sequence_ids[:-1] == sequence_ids[1:]]
    pair_counts = np.bincount(label_pairs, minlength=4).reshape(2, 2)
    loss = posterior.log_partition - scores @ labels - (transitions * pair_counts).sum()
    return loss, posterior.good - labels, posterior.pair_counts - pair_counts


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex ``objective``, which returns (value, gradient), using L-BFGS."""
    params = np.zeros(num_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient < 1e-7 * (1 + value):
            break
        new_value, new_gradient = objective(params + step)
        while not new_value <= value + 1e-4 * (step @ gradient):
            step /= 2
            new_value, new_gradient = objective(params + step)
        history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


def _compute_messages(
    emissions: np.ndarray, transition_weights: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution, given itself and the earlier items in its sequence.

    The recursion is a prefix product of 2 x 2 matrices. A parallel scan doubles the stride on each
    pass, so the number of array operations is logarithmic in the length of the longest sequence.
    """
    products = (
        np.where(positions[:, None, None] > 0, transition_weights, 1)
        * emissions[:, None, :]
    )
    stride = 1
    while (indices := np.flatnonzero(positions >= stride)).size:
        combined = products[indices - stride] @ products[indices]
        products[indices] = (
            combined / combined.reshape(-1, 4).sum(axis=1)[:, None, None]
        )
        stride *= 2
    return products[:, 0] / products[:, 0].sum(axis=1, keepdims=True)
