"""Every query that SQL can state must equal its statement, in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricelake.plans import discover_queries
from pricelake.plans.statements import load_sql_statements
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()

# These do arithmetic on floats. All others pass their values on and must match to the last bit.
COMPUTED = {
    "crossover_rule_selection",
    "daily_returns",
    "intraday_bars",
    "liquid_correlations",
    "market_beta",
    "market_breadth_index",
    "momentum_backtest",
    "moving_averages",
    "rebuilt_adjusted_closes",
    "rolling_volatility",
    "split_adjusted_bars",
    "stream_sliding_vwap",
    "trade_feed_quality",
    "traded_value_rollup",
    "value_at_risk_backtest",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """The selected cases, run a few at a time because each leaves most cores idle."""
    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["market"]),
        )
        for item in request.session.items
        if item.originalname == test_query_equals_its_statement.__name__
    ]

    def run(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("market", ["awkward_market", "sample_market"])
def test_query_equals_its_statement(request, results, market, name):
    folder = request.getfixturevalue(market)
    actual = results[name, folder].result()
    expected = run_sql(folder, STATEMENTS[name])

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(
        collect_sorted_rows(actual),
        collect_sorted_rows(expected),
        1e-9 if name in COMPUTED else 0.0,
    )
