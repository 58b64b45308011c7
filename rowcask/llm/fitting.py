"""Numerical optimisation utilities for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS with a backtracking line search.

    Args:
        objective: Function that returns the value and gradient for the given parameters.
        initial_params: Starting point, of any shape.
        max_iterations: Maximum number of iterations.
        tolerance: Stop when the relative decrease in the objective falls below this threshold.
    """
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        while True:
            new_value, new_gradient = objective(params + step)
            if new_value <= value + _SUFFICIENT_DECREASE * _inner_product(
                gradient, step
            ):
                break
            step = step / 2
            if not np.abs(step).max() > _MIN_STEP_SIZE:
                return params
        if _inner_product(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, _inner_product(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_inner_product(step, direction) / _inner_product(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _inner_product(step, grad_diff) / _inner_product(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha
            - _inner_product(grad_diff, direction) / _inner_product(step, grad_diff)
        ) * step
    return direction


def _inner_product(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
