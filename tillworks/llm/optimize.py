"""L-BFGS minimisation of a smooth convex objective over a small model's weights."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_iter: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run limited-memory BFGS (Nocedal, 1980) from zero weights. ``objective`` returns the loss and its gradient."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        while (
            not new_loss <= loss + 1e-4 * (gradient @ step)
            and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_loss, new_gradient = objective(weights + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * loss:
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
