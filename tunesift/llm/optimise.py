"""A small quasi-Newton minimiser for models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


#: Samples are drawn by comparing a hash below this number, so that small shares of huge tables keep their size.
DRAWS = 1 << 50


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             steps: int = 100, memory: int = 8, tolerance: float = 1e-5) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search; ``loss`` gives value and gradient."""
    x = start.astype(np.float64)
    value, gradient = loss(x)
    history: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        direction, alphas = -gradient, []
        for s, y, rho in reversed(history):
            alphas.append(rho * (s @ direction))
            direction = direction - alphas[-1] * y
        if history:
            s, y, rho = history[-1]
            direction = direction / (rho * (y @ y))
        for (s, y, rho), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - rho * (y @ direction)) * s
        slope = gradient @ direction
        if slope >= 0:
            history, direction, slope = [], -gradient, -(gradient @ gradient)
        step = 1.0 if history else min(1.0, 1.0 / (np.abs(gradient).sum() + 1e-12))
        for _ in range(30):
            new_value, new_gradient = loss(x + step * direction)
            if new_value <= value + 1e-4 * step * slope:
                break
            step /= 2
        else:
            break
        s, y = step * direction, new_gradient - gradient
        if s @ y > 1e-12:
            history = [*history[-memory + 1:], (s, y, 1 / (s @ y))]
        done = value - new_value <= tolerance * max(1.0, abs(value)) * 0.01
        x, value, gradient = x + s, new_value, new_gradient
        if done:
            break
    return x
