"""Minimum covariance determinant (MCD) estimator for weighted four-dimensional points."""

import math
from dataclasses import dataclass

import numpy as np

DIMENSIONS = 4

_NUM_STARTS = 30
_MAX_STEPS = 50
_REWEIGHTING_LEVEL = 0.975


@dataclass(frozen=True)
class Ellipsoid:
    centre: np.ndarray
    scatter: np.ndarray

    def whitening(self) -> np.ndarray:
        """Return the lower triangular matrix that maps Mahalanobis distances to Euclidean ones."""
        return np.linalg.inv(np.linalg.cholesky(self.scatter))

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.centre) @ self.whitening().T).sum(axis=1)


def fit_mcd(
    points: np.ndarray, weights: np.ndarray, support_fraction: float
) -> Ellipsoid:
    """Fit the reweighted MCD centre and scatter, using `support_fraction` of the total weight.

    Concentration steps start from the median and from small random subsets, some of which are
    likely to be outlier-free. Each step selects the nearest points up to the support weight and
    refits, repeating while the determinant decreases. Every scatter matrix is regularized by adding
    the identity, so coordinates should be scaled to make 1 the smallest meaningful spread. This
    keeps the estimate non-singular when most points share a value, and for any number of points.
    """
    total_weight = weights.sum()
    support_weight = min(
        total_weight,
        max(
            math.ceil(support_fraction * total_weight),
            (total_weight + DIMENSIONS + 1) // 2,
        ),
    )
    median = np.array([_weighted_quantile(column, weights, 0.5) for column in points.T])
    draws = np.random.default_rng(0).uniform(
        0, total_weight, (_NUM_STARTS, DIMENSIONS + 1)
    )
    subsets = points[np.searchsorted(np.cumsum(weights), draws)]
    initial_fits = [Ellipsoid(median, np.eye(DIMENSIONS))]
    initial_fits += [
        _estimate_ellipsoid(subset, np.ones(len(subset)), 1) for subset in subsets
    ]
    fits = [
        _run_concentration_steps(points, weights, support_weight, initial_fit)
        for initial_fit in initial_fits
    ]
    raw_fit = min(fits, key=lambda fit: np.linalg.det(fit.scatter))
    is_inlier = raw_fit.squared_distances(points) <= chi_square_quantile(
        _REWEIGHTING_LEVEL
    )
    if not is_inlier.any():
        return raw_fit
    return _estimate_ellipsoid(
        points, weights * is_inlier, _consistency_factor(_REWEIGHTING_LEVEL)
    )


def chi_square_cdf(x: float, degrees: int = DIMENSIONS) -> float:
    """Return the chi-square CDF at `x`. The number of degrees of freedom must be even."""
    return 1 - math.exp(-x / 2) * sum(
        (x / 2) ** k / math.factorial(k) for k in range(degrees // 2)
    )


def chi_square_quantile(level: float) -> float:
    """Return the squared distance that encloses a fraction `level` of normally distributed points."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle) < level else (low, middle)
    return high


def _run_concentration_steps(
    points: np.ndarray,
    weights: np.ndarray,
    support_weight: float,
    initial_fit: Ellipsoid,
) -> Ellipsoid:
    fit, determinant = initial_fit, math.inf
    correction = _consistency_factor(support_weight / weights.sum())
    for _ in range(_MAX_STEPS):
        order = np.argsort(fit.squared_distances(points), kind="stable")
        trimmed_weights = np.diff(
            np.minimum(np.cumsum(weights[order]), support_weight), prepend=0
        )
        candidate = _estimate_ellipsoid(points[order], trimmed_weights, correction)
        if np.linalg.det(candidate.scatter) >= determinant:
            break
        fit = candidate
        determinant = np.linalg.det(candidate.scatter)
    return fit


def _estimate_ellipsoid(
    points: np.ndarray, weights: np.ndarray, correction: float
) -> Ellipsoid:
    centre = np.average(points, axis=0, weights=weights)
    scatter = np.cov(points.T, aweights=weights, bias=True)
    return Ellipsoid(centre, scatter * correction + np.eye(DIMENSIONS))


def _consistency_factor(fraction: float) -> float:
    """Return the scatter correction for normal data truncated to its central `fraction`."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction), DIMENSIONS + 2)


def _weighted_quantile(values: np.ndarray, weights: np.ndarray, level: float) -> float:
    order = np.argsort(values)
    return values[order][
        np.searchsorted(np.cumsum(weights[order]), level * weights.sum())
    ]
