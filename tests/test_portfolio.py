"""Test portfolio optimization against coordinate descent on the full covariance matrix."""

import numpy as np
import pandas as pd
import pytest

from pricelake.models.portfolio import optimize_minimum_variance
from pricelake.plans import learning
from tests.test_similarity import make_series_df, load_centred_series


def assert_minimum_risk(result_df, centred_returns):
    actual = result_df.toArrow().to_pandas().set_index("symbol")
    assert sorted(actual.index) == sorted(centred_returns.index)
    actual = actual.loc[centred_returns.index]
    covariance = np.atleast_2d(np.cov(centred_returns))
    regularized_cov = covariance + np.diag(np.diag(covariance))
    weights = actual.weight.to_numpy()
    ref_weights = np.zeros(len(regularized_cov))
    for i in np.tile(np.arange(len(regularized_cov)), 2000):
        ref_weights[i] = max(
            0,
            ref_weights[i]
            + (1 - regularized_cov[i] @ ref_weights) / regularized_cov[i, i],
        )
    ref_weights /= ref_weights.sum()

    assert actual.variance.to_numpy() == pytest.approx(np.diag(covariance))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert actual.risk.to_numpy() == pytest.approx(
        weights @ regularized_cov @ weights / 2, rel=1e-9
    )
    assert actual.risk.max() <= 1.0002 * ref_weights @ regularized_cov @ ref_weights / 2


@pytest.mark.parametrize("market", ["awkward_market", "large_market"])
def test_portfolio_query_minimizes_risk(request, spark, market):
    data_dir = request.getfixturevalue(market)

    result_df = learning.minimum_variance_portfolio(spark, data_dir)

    assert_minimum_risk(
        result_df, load_centred_series(data_dir, "2025-01-01", min_returns=200)
    )


@pytest.mark.parametrize("symbols", [1, 300])
def test_handles_singular_covariance_with_duplicate_series_and_unequal_variances(
    spark, symbols
):
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(symbols, 12)) + rng.normal(
        1, 1, (symbols, 1)
    ) * rng.normal(size=12)
    returns *= 10 ** rng.uniform(-3, -1, (symbols, 1))
    returns[::3] = returns[0]
    centred_returns = pd.DataFrame(
        returns - returns.mean(axis=1, keepdims=True)
    ).rename(index=str)

    assert_minimum_risk(
        optimize_minimum_variance(make_series_df(spark, centred_returns)),
        centred_returns,
    )


def test_empty_input_returns_no_rows(spark):
    assert optimize_minimum_variance(
        make_series_df(spark, pd.DataFrame(np.zeros((0, 3))))
    ).isEmpty()
