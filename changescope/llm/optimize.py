"""L-BFGS and Adagrad optimisers for training the text classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search.

    Stops after ``max_steps``, or once the relative improvement in the loss is at most ``tolerance``.
    """
    params, (loss, gradient), history = (
        initial_params,
        loss_and_gradient(initial_params),
        deque(maxlen=8),
    )
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        new_loss, new_gradient = loss_and_gradient(params + step)
        while not new_loss <= loss + 1e-4 * gradient @ step:
            step /= 2
            new_loss, new_gradient = loss_and_gradient(params + step)
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * loss:
            break
    return params


class Adagrad:
    """Updates a parameter array in place, lowering each entry's learning rate as its squared gradients accumulate."""

    def __init__(self, params: np.ndarray, learning_rate: float, damping: float = 1e-3):
        self._values = params
        self._rate = learning_rate
        self._squares = np.full_like(params, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one update to ``rows``, which must be distinct. ``gradient`` covers only those rows."""
        self._squares[rows] += gradient**2
        self._values[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])
