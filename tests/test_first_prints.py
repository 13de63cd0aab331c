from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from pricelake.models.first_prints import rank_against_corrections, score_first_prints
from pricelake.plans import learning
from pricelake.schemas import CORPORATE_ACTIONS, FIRST_PRINTS, PROVIDER_BARS
from tests.helpers import make_df, collect_sorted_rows, run_sql

DAYS = [date(2025, 1, 1) + timedelta(offset) for offset in range(300)]
VALID_OHLC_CONDITION = "isfinite(high) AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high"


def test_all_misprint_types_outrank_splits_real_moves_and_flat_bars(spark):
    rng = np.random.default_rng(0)
    open_close = 50 * np.exp(
        np.cumsum(rng.normal(0.001, 0.006, 2 * len(DAYS)))
    ).reshape(-1, 2)
    wick_factors = 1 + rng.uniform(0, 0.01, len(DAYS))
    bars = np.stack(
        [
            open_close[:, 0],
            open_close.max(axis=1) * wick_factors,
            open_close.min(axis=1) / wick_factors,
            open_close[:, 1],
        ],
        1,
    )
    bars[200:] *= 0.7
    bars[250] = bars[249, 3]
    bars[-1] /= 4
    # Inject synthetic misprints.
    bars[20] *= 10
    bars[40] *= 1.15
    bars[60, [0, 1]] = bars[60, 0] * 1.2
    bars[80, [2, 3]] = bars[80, 3] * 0.8
    bars[100, 1] *= 1.2
    bars[150] = bars[90]
    first_print_rows = [
        ("A", day, *prices, None) for day, prices in zip(DAYS, bars.tolist())
    ]
    splits = [
        (1, "A", DAYS[-1], "split", 4.0, None),
        (2, "A", DAYS[120], "split", 2.0, None),
    ]

    scored_df = score_first_prints(
        make_df(spark, first_print_rows * 2, FIRST_PRINTS),
        make_df(spark, splits, CORPORATE_ACTIONS),
    )

    ranked = sorted(collect_sorted_rows(scored_df, "score", "date"), reverse=True)
    assert {DAYS.index(day) for _, day in ranked[:6]} == {20, 40, 60, 80, 100, 150}
    assert len(ranked) == len(DAYS)


def test_bar_is_marked_corrected_only_if_all_candidate_versions_differ(spark):
    versions = {
        "A": [10.09],
        "B": [10.2],
        "C": [10.2, 10.0],
        "D": [-1.0],
        "E": [10.2, -1.0],
    }
    midnight, afternoon = (datetime.combine(DAYS[0], time(hour)) for hour in (0, 15))
    provider_rows = [
        (symbol, midnight, *[p] * 5, 1)
        for symbol, prices in versions.items()
        for p in prices
    ]
    provider_rows += [("B", afternoon, *[10.0] * 5, 1)]
    first_prints_df = make_df(
        spark, [(symbol, DAYS[0], *[10.0] * 4, 1) for symbol in versions], FIRST_PRINTS
    )
    scored_df = score_first_prints(
        first_prints_df, make_df(spark, [], CORPORATE_ACTIONS)
    )

    ranked_df = rank_against_corrections(
        scored_df, make_df(spark, provider_rows, PROVIDER_BARS)
    )

    assert [row[3:] for row in collect_sorted_rows(ranked_df)] == [
        *enumerate([False, True, False, None, True], 1)
    ]


@pytest.mark.parametrize("market", ["sample_market", "large_market"])
def test_corrected_bars_rank_highest(request, spark, market):
    data_dir = request.getfixturevalue(market)

    result = learning.first_print_misprints(spark, data_dir).toArrow()

    valid_bars = run_sql(
        data_dir,
        f"SELECT DISTINCT symbol, date FROM first_prints WHERE {VALID_OHLC_CONDITION}",
    )
    assert collect_sorted_rows(result, "symbol", "date") == collect_sorted_rows(
        valid_bars
    )
    sorted_by_score = (
        result.sort_by("date").sort_by("symbol").sort_by([("score", "descending")])
    )
    assert sorted_by_score["rank"].to_pylist() == list(range(1, len(valid_bars) + 1))
    is_corrected = sorted_by_score["corrected"].drop_null().to_numpy()
    assert (
        np.isfinite(result["score"]).all()
        and is_corrected[: is_corrected.sum()].mean() >= 0.9
    )
