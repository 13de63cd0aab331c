"""Long-only minimum-variance portfolio optimization that scales to any number of symbols.

A covariance matrix would grow quadratically with the number of symbols. The dual problem has only
one variable per day. Let x be a symbol's centred returns, scaled so that |x|^2 is their variance v:

    minimize  f(y) = |y|^2 / 2 + the sum over all symbols of max(0, 1 - x.y)^2 / 2v

The weights are proportional to max(0, 1 - x.y) / v. Newton's method converges in a few iterations,
each of which aggregates a days-by-days matrix across tasks. For any y, 1 / 4f(y) is a lower bound
on portfolio risk, so the duality gap provides the stopping criterion.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, size

from pricelake.operators.tiles import dot, stack_vectors, sum_over_batches
from pricelake.session import checkpoint

MAX_ITERATIONS = 200


class _DualState(NamedTuple):
    """The dual objective and its derivatives at `y`, with the corresponding weight sum and risk."""

    y: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    total: float
    risk: float


def optimize_minimum_variance(
    return_vectors: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return each symbol's `variance` and `weight`, with `risk` minimized to within `tolerance`.

    `return_vectors` is the output of `build_return_vectors`. Risk is half the variance of the
    weighted returns plus half the sum of squared weight times variance. The second term treats the
    symbols as independent, which prevents overfitting to spurious correlations.
    """
    return_vectors = checkpoint(return_vectors)
    num_days = return_vectors.agg(F.max(size("vector"))).first()[0] or 0
    stddev = col("length") / max(num_days - 1, 1) ** 0.5
    scaled = return_vectors.select("symbol", "vector", stddev.alias("deviation"))
    y, weight_sum, risk = [], 1.0, None
    if num_days:
        solution = _solve_dual(scaled, num_days, tolerance)
        y = solution.y.tolist()
        weight_sum = solution.total
        risk = solution.risk
    variance = col("deviation") ** 2
    exposure = col("deviation") * dot(col("vector"), lit(y).cast("array<double>"))
    return scaled.select(
        "symbol",
        variance.alias("variance"),
        (greatest(1 - exposure, lit(0.0)) / variance / weight_sum).alias("weight"),
        lit(risk).cast("double").alias("risk"),
    )


def _solve_dual(
    return_vectors: DataFrame, num_days: int, tolerance: float
) -> _DualState:
    best = _evaluate_dual(return_vectors, np.zeros(num_days))
    step_size = 1.0
    for _ in range(MAX_ITERATIONS):
        if 4 * best.value * best.risk <= 1 + tolerance:
            return best
        candidate = _evaluate_dual(
            return_vectors,
            best.y - step_size * np.linalg.solve(best.curvature, best.gradient),
        )
        best, step_size = (
            (candidate, 1.0) if candidate.value < best.value else (best, step_size / 4)
        )
    raise ArithmeticError(f"the weights did not settle within {MAX_ITERATIONS} passes")


def _evaluate_dual(return_vectors: DataFrame, y: np.ndarray) -> _DualState:
    def compute_partial_sums(batch: pd.DataFrame) -> np.ndarray:
        unit_vectors = stack_vectors(batch)
        stddev = batch["deviation"].to_numpy()
        slack = np.maximum(1 / stddev - unit_vectors @ y, 0)
        active_vectors = unit_vectors[slack > 0]
        totals = [slack @ slack, (slack / stddev).sum()]
        return np.concatenate(
            [totals, slack @ unit_vectors, (active_vectors.T @ active_vectors).ravel()]
        )

    (squared_slack, weight_sum), weighted_returns, gram = np.split(
        sum_over_batches(return_vectors, compute_partial_sums), [2, 2 + len(y)]
    )
    hessian = np.eye(len(y)) + gram.reshape(len(y), len(y))
    risk = (
        (weighted_returns @ weighted_returns + squared_slack) / (2 * weight_sum**2)
        if weight_sum
        else np.inf
    )
    return _DualState(
        y,
        (y @ y + squared_slack) / 2,
        y - weighted_returns,
        hessian,
        float(weight_sum),
        float(risk),
    )
