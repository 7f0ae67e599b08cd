"""A small logistic regression for a handful of figures per document."""

from __future__ import annotations

import numpy as np


def fit_logistic(figures: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> dict:
    """Fit by Newton's method on standardised figures.

    ``ridge`` keeps weights finite when the classes are separable.  With no
    rows, or one class only, the fit gives the smoothed share of label 1.
    """
    width = figures.shape[1]
    centre = figures.mean(0) if len(figures) else np.zeros(width)
    scale = figures.std(0) if len(figures) else np.ones(width)
    scale = np.where(scale > 1e-9, scale, 1.0)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.zeros(width + 1)
    weights[0] = np.log(share / (1 - share))
    if 0 < labels.sum() < len(labels):
        rows = np.column_stack([np.ones(len(figures)), (figures - centre) / scale])
        penalty = np.full(width + 1, ridge)
        penalty[0] = 1e-6

        def loss(w: np.ndarray) -> float:
            logit = rows @ w
            return float((np.logaddexp(0, logit) - labels * logit).sum() + (penalty * w * w).sum() / 2)

        for _ in range(steps):
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (labels - chance) - penalty * weights
            curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            # A full step can overshoot where most chances are near 0 or 1.
            before = loss(weights)
            while loss(weights + step) > before and np.abs(step).max() >= 1e-6:
                step /= 2
            if np.abs(step).max() < 1e-6:
                break
            weights += step
    return {"centre": centre, "scale": scale, "weights": weights}
