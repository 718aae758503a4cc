"""An L-BFGS optimizer for training small models with smooth loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-10
_TOLERANCE = 1e-7


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``loss_fn``, which returns the loss and its gradient, using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(history, gradient)
        step_size = 1.0
        slope = gradient @ direction
        while (
            not (trial := loss_fn(x + step_size * direction))[0]
            <= loss + _SUFFICIENT_DECREASE * step_size * slope
        ):
            step_size /= 2
            if step_size < _SMALLEST_STEP:
                return x
        step = step_size * direction
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        x, (loss, gradient) = x + step, trial
        if improvement <= _TOLERANCE * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
    return x


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    result *= curvature / (grad_diff @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (alpha - grad_diff @ result / curvature) * step
    return result
