"""Evaluate the models on held-out dates and on synthetic markets with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest

from pricelake.models.forecasts import (
    forecast_direction,
    forecast_volatility,
    score_direction,
)
from pricelake.models.misprints import rank_misprints
from pricelake.models.segments import CLUSTER_FEATURES, cluster_symbols
from pricelake.plans import learning
from pricelake.plans.parameters import TEST_FROM
from pricelake.schemas import CORPORATE_ACTIONS
from pricelake.sources.datasets import Dataset
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_price_histories,
    collect_sorted_rows,
    run_sql,
    make_warehouse_row,
    make_warehouse_df,
)

DAYS = [date(2025, 1, 1) + timedelta(offset) for offset in range(330)]


def generate_prices(autocorrelation=0.0, symbols=20):
    """Generate random-walk prices whose log returns are AR(1) with the given `autocorrelation`."""
    returns = np.random.default_rng(5).normal(0, 0.01, (symbols, len(DAYS)))
    for day in range(1, len(DAYS)):
        returns[:, day] += autocorrelation * returns[:, day - 1]
    return 50 * np.exp(returns.cumsum(axis=1))


def prices_to_warehouse_df(spark, prices):
    rows = [
        make_warehouse_row(f"S{i}", day, price)
        for i, history in enumerate(prices.tolist())
        for day, price in zip(DAYS, history)
    ]
    return make_warehouse_df(spark, rows)


def build_volatility_examples(data_dir):
    bars = load_price_histories(data_dir).dropna(subset="log_return")
    grouped = bars.assign(move=bars.log_return.abs().clip(upper=0.2)).groupby("symbol")
    examples = bars.assign(
        actual=sum(grouped.move.shift(-offset) for offset in range(1, 6)) / 5,
        known_on=grouped.date.shift(-5),
    )
    return examples[grouped.cumcount() >= 19].dropna(subset="actual")


@pytest.mark.parametrize("market", ["awkward_market", "sample_market", "large_market"])
def test_volatility_forecast_beats_mean_baseline_on_held_out_dates(
    request, spark, market
):
    data_dir = request.getfixturevalue(market)
    examples = build_volatility_examples(data_dir)
    test_examples = examples[examples.date >= TEST_FROM]

    rows = collect_sorted_rows(learning.volatility_forecast(spark, data_dir))

    expected = list(zip(test_examples.symbol, test_examples.date, test_examples.actual))
    assert_same_rows([row[:3] for row in rows], expected, 1e-9)
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert ((predicted >= 0) & (predicted <= 0.2)).all()
    baseline = examples.actual[examples.known_on < TEST_FROM].mean()
    assert np.abs(actual - predicted).mean() <= 0.92 * np.abs(actual - baseline).mean()


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(forecast_volatility, "predicted"), (forecast_direction, "probability_up")],
)
def test_forecast_has_no_lookahead_bias(spark, forecast, column):
    prices = generate_prices(0.3, symbols=5)
    modified_prices = prices.copy()
    modified_prices[:, DAYS.index(TEST_FROM) + 1 :] *= 3

    before, after = (
        collect_sorted_rows(
            forecast(prices_to_warehouse_df(spark, price_matrix), TEST_FROM),
            "date",
            "symbol",
            column,
        )
        for price_matrix in (prices, modified_prices)
    )

    first_day_forecasts = [
        [row for row in rows if row[0] == TEST_FROM] for rows in (before, after)
    ]
    assert len(first_day_forecasts[0]) == 5
    assert_same_rows(*first_day_forecasts, 1e-9)


def test_direction_model_learns_autocorrelated_returns(spark):
    forecasts_df = forecast_direction(
        prices_to_warehouse_df(spark, generate_prices(0.6)), TEST_FROM
    )

    metrics = score_direction(forecasts_df).first()

    assert metrics.accuracy > 0.65
    assert metrics.brier < 0.85 * metrics.base_rate_brier
    assert (
        collect_sorted_rows(forecasts_df.where("went_up IS NULL"), "date")
        == [(DAYS[-1],)] * 20
    )


def test_models_learn_from_small_training_set(spark, caplog):
    alternating_prices = 50 * np.exp(
        np.cumsum(np.resize([0.02, -0.02, 0.01, -0.01], (1, 80)), axis=1)
    )
    warehouse_df = prices_to_warehouse_df(spark, alternating_prices)

    directions_df = forecast_direction(warehouse_df, DAYS[60])
    volatility = np.array(
        collect_sorted_rows(
            forecast_volatility(warehouse_df, DAYS[60]), "actual", "predicted"
        )
    )

    assert score_direction(directions_df).first().accuracy == 1
    assert (
        np.abs(volatility[:, 0] - volatility[:, 1]).mean()
        < np.abs(volatility[:, 0] - 0.015).mean() + 1e-5
    )
    assert volatility[:, 1].std() > 0 and not caplog.messages
    forecast_direction(warehouse_df, DAYS[0])
    assert "using the base rate" in caplog.text


def test_direction_model_does_not_overfit(spark, sample_market):
    metrics = score_direction(learning.next_day_direction(spark, sample_market)).first()

    assert metrics.brier < 1.01 * metrics.base_rate_brier


@pytest.mark.parametrize("market", ["sample_market", "large_market"])
def test_clusters_explain_most_of_the_variance(request, spark, market):
    data_dir = request.getfixturevalue(market)
    bars = load_price_histories(data_dir).dropna(subset="log_return")
    expected = [
        (
            symbol,
            symbol_bars.log_return.abs().clip(upper=0.2).mean(),
            np.log1p(symbol_bars.volume.clip(lower=0).mean()),
            np.log(symbol_bars.adj_close.mean()),
        )
        for symbol, symbol_bars in bars[
            [day.year == 2025 for day in bars.date]
        ].groupby("symbol")
        if len(symbol_bars) >= 20
    ]

    result = learning.symbol_clusters(spark, data_dir).toArrow()

    assert_same_rows(
        collect_sorted_rows(result, "symbol", *CLUSTER_FEATURES), expected, 1e-9
    )
    clusters = result.to_pandas()
    scaled = clusters[list(CLUSTER_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    residuals = scaled - scaled.groupby(clusters.cluster).transform("mean")
    assert set(clusters.cluster) == set(range(8))
    assert (residuals**2).sum().sum() <= 0.42 * (scaled**2).sum().sum()


def test_misprints_outrank_splits_and_level_shifts(spark):
    prices = generate_prices()
    misprints = {
        (0, 100): 10,
        (1, 50): 0.1,
        (2, 200): 1.3,
        (3, 0): 10,
        (4, len(DAYS) - 1): 10,
    }
    for index, error_factor in misprints.items():
        prices[index] *= error_factor
    prices[5, 120:] *= 0.6
    prices[6, -1:] /= 4
    prices[7, 150:] /= 4
    splits = [
        (1, "S6", DAYS[-1], "split", 4.0, None),
        (2, "S7", DAYS[151], "split", 4.0, None),
    ]

    ranked_df = rank_misprints(
        prices_to_warehouse_df(spark, prices), make_df(spark, splits, CORPORATE_ACTIONS)
    )

    rows = sorted(collect_sorted_rows(ranked_df, "rank", "symbol", "date"))
    assert [row[0] for row in rows] == list(range(1, prices.size + 1))
    assert {row[1:] for row in rows[:5]} == {
        (f"S{symbol}", DAYS[day]) for symbol, day in misprints
    }


def test_tenfold_closes_score_highest_but_are_excluded_from_ranking(
    spark, large_market
):
    tenfold_closes_sql = """
        SELECT symbol, date
        FROM (SELECT DISTINCT ON (symbol, date) * FROM price_warehouse
              ORDER BY load_timestamp DESC, inserted_at DESC)
        WHERE close > 5 * high AND low > 0 AND open > 0
    """
    known_misprints = set(
        collect_sorted_rows(run_sql(large_market, tenfold_closes_sql))
    )

    ranked_df = learning.bad_bar_detector(spark, large_market)

    top_violations_df = (
        ranked_df.orderBy(ranked_df.score.desc())
        .limit(len(known_misprints) + 10)
        .where("breaks_rule")
    )
    assert known_misprints and known_misprints <= set(
        collect_sorted_rows(top_violations_df, "symbol", "date")
    )
    assert ranked_df.where("breaks_rule = (rank IS NOT NULL)").isEmpty()


def test_corrected_first_prints_rank_highest(spark, large_market):
    corrected_bars_sql = f"""
        SELECT symbol, date FROM '{large_market}/first_prints.parquet' AS first
        JOIN provider_bars AS today ON ticker = symbol AND bar_ts = date
        WHERE (first.open, first.high, first.low, first.close)
           <> (today.open, today.high, today.low, today.close)
    """
    timestamp_exprs = [
        f"timestamp_ntz'2026-01-01' AS {name}"
        for name in ("load_timestamp", "inserted_at")
    ]
    first_prints_df = spark.read.parquet(f"{large_market}/first_prints.parquet")
    warehouse_df = first_prints_df.selectExpr(
        "*", "double(NULL) AS adj_close", *timestamp_exprs
    )

    ranked_df = rank_misprints(warehouse_df, Dataset(spark, large_market).actions)

    top_keys = collect_sorted_rows(ranked_df.where("rank <= 200"), "symbol", "date")
    assert (
        len(
            set(top_keys)
            & set(collect_sorted_rows(run_sql(large_market, corrected_bars_sql)))
        )
        >= 0.9 * 200
    )


@pytest.mark.parametrize("bars", [0, 1, 30])
def test_models_handle_insufficient_training_data(spark, awkward_market, bars):
    rows = [
        make_warehouse_row("A", TEST_FROM + timedelta(offset)) for offset in range(bars)
    ]
    warehouse_df = make_warehouse_df(spark, rows)
    actions_df = Dataset(spark, awkward_market).actions

    predicted_volatility = collect_sorted_rows(
        forecast_volatility(warehouse_df, TEST_FROM), "predicted"
    )
    up_probabilities = collect_sorted_rows(
        forecast_direction(warehouse_df, TEST_FROM), "probability_up"
    )

    assert_same_rows(predicted_volatility, [(0.0,)] * max(bars - 25, 0), 1e-9)
    assert up_probabilities == [(0.5,)] * max(bars - 20, 0)
    assert cluster_symbols(warehouse_df, 2025).count() == (bars > 20)
    assert rank_misprints(warehouse_df, actions_df).count() == bars
