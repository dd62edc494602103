"""Trust-region Newton optimiser. Each objective evaluation runs a Spark job, so it must converge in few passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_PASSES = 100


class FitError(RuntimeError):
    """Raised when a model cannot be fitted to the given customers."""


class ConvergenceError(FitError):
    """Raised when a search does not converge within `MAX_PASSES`. Unlike with divergence, a minimum may still exist."""


class Derivatives(NamedTuple):
    """A function's value, gradient and Hessian at a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, other: Derivatives) -> Derivatives:
        """Return the value and derivatives of the sum of both functions."""
        return Derivatives(
            *(left + right for left, right in zip(self, other, strict=True))
        )

    def times(self, factor: float) -> Derivatives:
        """Return the value and derivatives scaled by `factor`."""
        return Derivatives(*(factor * component for component in self))

    def in_logs(self, parameters: np.ndarray) -> Derivatives:
        """Return the derivatives with respect to the log parameters."""
        gradient = self.gradient * parameters
        return Derivatives(
            self.value,
            gradient,
            self.hessian * np.outer(parameters, parameters) + np.diag(gradient),
        )


class Minimum(NamedTuple):
    """The best point found by a search and the objective evaluated at that point."""

    point: np.ndarray
    objective: Derivatives


@dataclass
class _TrustRegionSearch:
    """State of one search. The trust radius limits step size, growing on accepted steps and shrinking otherwise."""

    trial: np.ndarray
    radius: float = 0.5
    best: Minimum | None = None
    converged: bool = False

    def advance(self, objective: Derivatives, tolerance: float) -> None:
        """Accept or reject the trial point based on its objective, then compute the next trial point."""
        is_finite = all(np.isfinite(component).all() for component in objective)
        if is_finite and (
            self.best is None or objective.value <= self.best.objective.value + 1e-12
        ):
            self.best = Minimum(self.trial, objective)
            self.radius = min(2 * self.radius, max(3.0, np.abs(self.trial).max()))
        elif self.best is None:
            return
        else:
            self.radius = np.abs(self.trial - self.best.point).max() / 3
        point, (_, gradient, hessian) = self.best
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        # Use absolute eigenvalues to ensure a descent direction where the objective is non-convex.
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-16)
        )
        step_norm = np.abs(step).max()
        self.converged = eigenvalues.min() > 0 and step_norm <= tolerance * max(
            1.0, np.abs(point).max()
        )
        self.trial = point + (
            step if step_norm <= self.radius else step * self.radius / step_norm
        )


def minimise[Key: Hashable](
    evaluate: Callable[[Mapping[Key, np.ndarray]], Sequence[Derivatives]],
    initial_points: Mapping[Key, Sequence[float]],
    tolerance: float,
    bound: float = math.inf,
    may_give_up: bool = False,
) -> dict[Key, Minimum | None]:
    """Minimise a batch of objectives, calling `evaluate` once per pass for all active searches.

    A search returns None if there is no minimum: a coordinate diverges beyond +/-`bound`, or the objective
    is not finite at the initial point. A search still active after `MAX_PASSES` raises `ConvergenceError`.
    Callers with a fallback can set `may_give_up` to get None instead.
    """
    searches = {
        key: _TrustRegionSearch(np.asarray(start, dtype=float))
        for key, start in initial_points.items()
    }
    active = dict(searches)
    for _ in range(MAX_PASSES):
        if not active:
            break
        objectives = evaluate({key: search.trial for key, search in active.items()})
        for search, objective in zip(active.values(), objectives, strict=True):
            search.advance(objective, tolerance)
        active = {
            key: search
            for key, search in active.items()
            if search.best
            and not search.converged
            and np.abs(search.best.point).max() <= bound
        }
    if active and not may_give_up:
        raise ConvergenceError(
            f"the fit does not converge within {MAX_PASSES} passes: {list(active)}"
        )
    return {
        key: search.best if search.converged else None
        for key, search in searches.items()
    }


def minimise_one(
    evaluate: Callable[[np.ndarray], Derivatives],
    start: Sequence[float],
    tolerance: float,
) -> Minimum | None:
    """Minimise a single objective. See `minimise`."""
    return minimise(lambda points: [evaluate(points[0])], {0: start}, tolerance)[0]
