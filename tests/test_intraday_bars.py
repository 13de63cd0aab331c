"""Tests for five-minute bars: shuffle counts and handling of duplicate and invalid trades."""

import math
import re
from datetime import datetime, timedelta

import pytest

from pricelake.operators.skew import MAX_HOT_KEYS
from pricelake.operators.ticks import intraday_bars, get_distinct_valid_trades
from pricelake.plans import trades
from pricelake.schemas import TRADE_TICKS
from pricelake.sources.datasets import Dataset
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows

MIDNIGHT = datetime(2025, 3, 4)


def at(minute):
    return MIDNIGHT + timedelta(minutes=minute)


def make_tick(trade_id, minute, price=10.0, size=100, ticker="A", venue="X"):
    return (
        trade_id,
        ticker,
        None if minute is None else at(minute),
        price,
        size,
        venue,
        at(60),
    )


def test_plan_shuffles_and_sorts_trades_once_and_reshuffles_only_hot_key_bars(
    spark, sample_market
):
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(trades.intraday_bars(spark, sample_market))
    )

    # In each branch, the broadcast subplan that counts trades per day follows the branch's own operators.
    regular_branch, hot_key_branch, _ = re.split(
        r"BroadcastExchange.*?FileScan", plan, flags=re.DOTALL
    )
    shuffle_pattern = re.compile(r"Exchange \w+\((.*), \d+\)")
    assert shuffle_pattern.findall(regular_branch) == ["ticker, cast(ts as date)"]
    assert regular_branch.count("Sort [") == 1 and regular_branch.count("FileScan") == 1
    assert shuffle_pattern.findall(hot_key_branch) == [
        "symbol, date",
        "ticker, date, bar_start",
    ]
    assert hot_key_branch.count("Sort [") == 2 and hot_key_branch.count("FileScan") == 1
    assert plan.count(f"TakeOrderedAndProject(limit={MAX_HOT_KEYS},") == 2


@pytest.mark.parametrize("listed_days", [1, MAX_HOT_KEYS])
def test_hot_and_regular_keys_produce_same_bars(spark, monkeypatch, listed_days):
    monkeypatch.setattr("pricelake.operators.ticks.MAX_HOT_KEYS", listed_days)
    # Synthetic data: redeliveries turn one day each of A and B into a hot key.
    delivery_counts = {"A": 1500, "B": 1600, "C": 1}
    daily_trades = [(1, 0, 10.0), (None, 5, 30.0), (2, None, 1.0), (3, 0, None)]
    rows = [
        make_tick(*trade, ticker=ticker)
        for ticker, n in delivery_counts.items()
        for trade in daily_trades * n
    ]
    rows += [make_tick(4, -1, 4.0), *[make_tick(5, 0, ticker=None)] * 3000]

    expected_bars = [
        (at(0), 10.0, 10.0, 10.0, 10.0, 100, 1, 10.0, 10.0),
        (at(5), 30.0, 30.0, 30.0, 30.0, 100, 1, 30.0, 20.0),
    ]
    assert collect_sorted_rows(intraday_bars(make_df(spark, rows, TRADE_TICKS))) == [
        ("A", at(-5), 4.0, 4.0, 4.0, 4.0, 100, 1, 4.0, 4.0),
        *[(ticker, *bar) for ticker in delivery_counts for bar in expected_bars],
    ]


def test_deduplicates_trades_and_drops_invalid_rows(spark):
    # Synthetic data: redeliveries, a reused trade ID, and trades with a null ID.
    rows = [
        make_tick(1, -1, 4.0),
        make_tick(2, 0),
        make_tick(2, 0),
        make_tick(2, 0, venue="Y"),
        make_tick(2, 1, 20.0),
    ]
    rows += [make_tick(None, 5, 30.0), make_tick(None, 5, 30.0), make_tick(3, 5, 40.0)]
    rows += [
        make_tick(4, None),
        make_tick(5, 0, ticker=None),
        make_tick(6, 0, size=None),
        make_tick(7, 0, size=0),
    ]
    rows += [make_tick(8, 0, price) for price in (None, math.nan, math.inf, 0.0)]

    assert collect_sorted_rows(intraday_bars(make_df(spark, rows, TRADE_TICKS))) == [
        ("A", at(-5), 4.0, 4.0, 4.0, 4.0, 100, 1, 4.0, 4.0),
        ("A", at(0), 10.0, 20.0, 10.0, 20.0, 200, 2, 15.0, 15.0),
        ("A", at(5), 30.0, 40.0, 30.0, 40.0, 200, 2, 35.0, 25.0),
    ]
    assert intraday_bars(make_df(spark, [], TRADE_TICKS)).isEmpty()


def test_grouping_does_not_change_distinct_valid_trades(spark, awkward_market):
    ticks_df = Dataset(spark, awkward_market).ticks

    assert collect_sorted_rows(
        get_distinct_valid_trades(ticks_df, grouped_by=["ticker"])
    ) == collect_sorted_rows(get_distinct_valid_trades(ticks_df))
