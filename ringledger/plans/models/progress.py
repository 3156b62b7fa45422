"""Convergence monitoring for iterative solvers."""

import math

# A solver is considered stalled after this many consecutive iterations without improving on its lowest error.
MAX_STALLED_ITERATIONS = 50


class ConvergenceMonitor:
    """Track an iterative solver's error to distinguish slow convergence from a stall."""

    def __init__(self, task: str):
        self._task = task
        self._lowest = math.inf
        self._idle_steps = 0

    def record(self, error: float) -> float:
        """Record and return this iteration's error. Raise if it is not finite or the solver has stalled."""
        self._idle_steps = 0 if error < self._lowest else self._idle_steps + 1
        self._lowest = min(self._lowest, error)
        if not math.isfinite(error) or self._idle_steps >= MAX_STALLED_ITERATIONS:
            raise ArithmeticError(
                f"{self._task} has stalled at an error of {error:.3g}"
            )
        return error
