import numpy as np
import pytest

from tillwise.models import newton
from tillwise.models.newton import Derivatives, ConvergenceError, minimise, minimise_one


def bowl(point):
    return Derivatives(((point - 50) ** 2).sum(), 2 * (point - 50), np.array([[2.0]]))


def test_minimise_returns_none_on_divergence():
    def evaluate_exponential(points):
        return [
            Derivatives(np.exp(x).sum(), np.exp(x), np.diag(np.exp(x)))
            for x in points.values()
        ]

    assert minimise(
        evaluate_exponential, {"market": [0.0]}, tolerance=1e-6, bound=10
    ) == {"market": None}


def test_exceeding_max_passes_raises_convergence_error(monkeypatch):
    assert minimise_one(bowl, [0.0], tolerance=1e-9).point == pytest.approx([50])
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        minimise_one(bowl, [0.0], tolerance=1e-9)
