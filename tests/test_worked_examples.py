"""Test the analytics operators on small inputs against hand-calculated values."""

import math
from datetime import date, datetime, time, timedelta

from pricelake.operators import (
    corporate_actions,
    market,
    series,
    ticks,
    warehouse_audit,
)
from pricelake.schemas import CORPORATE_ACTIONS, TRADE_TICKS, TRADING_DAYS, WATCHLIST
from tests.helpers import (
    LOAD_TIMESTAMP,
    assert_same_rows,
    make_bar,
    make_df,
    make_payload_row,
    make_raw_df,
    collect_sorted_rows,
    make_warehouse_row,
    make_warehouse_df,
)

# Two weeks of trading days, starting on Monday 3 March.
D = [date(2025, 3, day) for day in (3, 4, 5, 6, 7, 10, 11, 12, 13, 14)]


def make_price_history_df(spark, **closes_by_symbol):
    """Build a warehouse DataFrame from each symbol's closes on `DAYS`; None skips that day."""
    rows = [
        make_warehouse_row(symbol, day, float(close))
        for symbol, closes in closes_by_symbol.items()
        for day, close in zip(D, closes)
        if close is not None
    ]
    return make_warehouse_df(spark, rows)


def calendar(spark):
    sessions = [
        (day, datetime.combine(day, time(14)), datetime.combine(day, time(21)))
        for day in D
    ]
    return make_df(spark, sessions, TRADING_DAYS)


def make_corporate_actions_df(spark, *rows):
    """Build corporate actions from (ticker, date, action type, amount or new ticker) tuples."""
    values = [
        (None, detail) if action_type == "rename" else (float(detail), None)
        for *_, action_type, detail in rows
    ]
    rows_with_ids = [
        (n, *row[:3], *value) for n, (row, value) in enumerate(zip(rows, values))
    ]
    return make_df(spark, rows_with_ids, CORPORATE_ACTIONS)


def make_trade(trade_id, minute_offset, price, size, delay_seconds=1):
    trade_time = datetime.combine(D[1], time(14)) + timedelta(minutes=minute_offset)
    return (
        trade_id,
        "A",
        trade_time,
        float(price),
        size,
        "X",
        trade_time + timedelta(seconds=delay_seconds),
    )


def feed(spark):
    """Build ticks covering pre-market, duplicate, same-timestamp, late and zero-price trades."""
    duplicate = make_trade(2, 1, 10, 100)
    rows = [
        make_trade(1, -30, 8, 100),
        duplicate,
        duplicate,
        make_trade(4, 6, 11, 200, 91),
        make_trade(3, 6, 14, 100),
    ]
    return make_df(spark, [*rows, make_trade(5, 7, 0, 100)], TRADE_TICKS)


def assert_result_rows(result_df, columns, *expected_rows):
    assert_same_rows(
        collect_sorted_rows(result_df, *columns.split()), list(expected_rows), 1e-9
    )


def test_returns_span_gaps_and_skip_invalid_prices(spark):
    result_df = series.daily_returns(
        make_price_history_df(spark, A=[10, 12, None, 0, 9])
    )

    assert_result_rows(
        result_df,
        "date previous_date simple_return growth",
        (D[0], None, None, 1.0),
        (D[1], D[0], 0.2, 1.2),
        (D[4], D[1], -0.25, 0.9),
    )


def test_moving_averages_are_null_until_window_is_full(spark):
    result_df = series.moving_averages(
        make_price_history_df(spark, A=[1, 3, 5, 11]), (2, 4)
    )

    assert_result_rows(
        result_df, "sma_2 sma_4", (None, None), (2.0, None), (4.0, None), (8.0, 5.0)
    )


def test_52_week_range_flags_new_highs_and_lows(spark):
    result_df = series.fifty_two_week_range(
        make_price_history_df(spark, A=[5, 7, 7, 4])
    )

    assert_result_rows(
        result_df,
        "bars high_52w low_52w new_high new_low",
        (1, 5.0, 5.0, False, False),
        (2, 7.0, 5.0, True, False),
        (3, 7.0, 5.0, False, False),
        (4, 7.0, 4.0, False, True),
    )


def test_max_drawdown_reports_peak_trough_and_recovery(spark):
    result_df = series.max_drawdown(
        make_price_history_df(spark, A=[10, 8, 20, 12, 19, 20], B=[1, 2])
    )

    columns = "symbol drawdown peak_date trough_date recovery_date"
    assert_result_rows(
        result_df, columns, ("A", 0.4, D[2], D[3], D[5]), ("B", 0.0, None, None, None)
    )


def test_value_at_risk_window_excludes_current_day(spark):
    # The losses are 0.5, -1, 0.2, 0.25 and 0.
    result_df = series.value_at_risk(
        make_price_history_df(spark, A=[100, 50, 100, 80, 60, 60]), 3, 2
    )

    columns = "date value_at_risk expected_shortfall breach breaches"
    assert_result_rows(
        result_df, columns, (D[4], 0.2, 0.35, True, 1), (D[5], 0.2, 0.225, False, 1)
    )


def test_weekly_resampling_and_forward_fill(spark):
    warehouse_df = make_price_history_df(spark, A=[3, 9, None, 1, 4, 6])

    assert_result_rows(
        series.resample(warehouse_df, ["1wk"]),
        "period_start open high low close volume",
        (D[0], 3.0, 9.0, 1.0, 4.0, 400),
        (D[5], 6.0, 6.0, 6.0, 6.0, 100),
    )
    filled_df = series.forward_fill(warehouse_df, calendar(spark)).where("filled")
    assert_result_rows(filled_df, "date source_date close volume", (D[2], D[1], 9.0, 0))


def test_split_adjustment_skips_ex_date_bar(spark):
    splits_df = make_corporate_actions_df(
        spark, ("A", D[1], "split", 3), ("A", D[1], "split", 2)
    )

    result_df = corporate_actions.adjust_for_splits(
        make_price_history_df(spark, A=[100, 51]), splits_df
    )

    assert_result_rows(
        result_df, "date close volume", (D[0], 50.0, 200.0), (D[1], 51.0, 100.0)
    )


def test_dividend_on_split_date_is_per_post_split_share(spark):
    actions_df = make_corporate_actions_df(
        spark, ("A", D[1], "split", 2), ("A", D[1], "dividend", 5)
    )

    result_df = corporate_actions.rebuild_adjusted_closes(
        make_price_history_df(spark, A=[100, 45]), actions_df, D[9]
    )

    # The split adjusts the close from 100 to 50, so the dividend of 5 is a 10% adjustment.
    assert_result_rows(result_df, "date rebuilt_adj_close", (D[0], 45.0), (D[1], 45.0))


def test_stitch_histories_assigns_reused_ticker_bars_to_correct_company(spark):
    # One company is renamed OLD -> MID -> NEW. A second used MID earlier; a third reuses OLD later.
    renames = [("OLD", D[2], "MID"), ("MID", D[4], "NEW"), ("MID", D[1], "GONE")]
    actions_df = make_corporate_actions_df(
        spark, *[(old, day, "rename", new) for old, day, new in renames]
    )
    warehouse_df = make_price_history_df(
        spark, OLD=[1, 2, None, 77], MID=[55, None, 3, 4], NEW=[None] * 4 + [5]
    )

    assert_result_rows(
        corporate_actions.stitch_histories(warehouse_df, actions_df),
        "symbol close stored_as",
        ("NEW", 1.0, "OLD"),
        ("NEW", 2.0, "OLD"),
        ("NEW", 3.0, "MID"),
        ("NEW", 4.0, "MID"),
        ("NEW", 5.0, "NEW"),
        ("GONE", 55.0, "MID"),
        ("OLD", 77.0, "OLD"),
    )


def test_stitch_histories_handles_rename_back_to_original_ticker(spark):
    actions_df = make_corporate_actions_df(
        spark, ("A", D[1], "rename", "B"), ("B", D[2], "rename", "A")
    )
    warehouse_df = make_price_history_df(spark, A=[1, None, 3], B=[None, 2])

    result_df = corporate_actions.stitch_histories(warehouse_df, actions_df)

    assert_result_rows(result_df, "symbol close", ("A", 1.0), ("A", 2.0), ("A", 3.0))


def test_top_movers_and_market_breadth(spark):
    warehouse_df = make_price_history_df(
        spark, A=[10, 20], B=[10, 11], C=[10, 5], E=[10, 10]
    )

    movers_df = market.top_movers(warehouse_df, count=1)
    breadth_df = market.market_breadth(warehouse_df, calendar(spark))

    assert_result_rows(
        movers_df,
        "side symbol simple_return",
        ("gainer", "A", 1.0),
        ("loser", "C", -0.5),
    )
    columns = "advancers decliners unchanged ad_line index_level"
    assert_result_rows(breadth_df, columns, (2, 1, 1, 1, 100 * 1.1**0.25))


def test_market_beta_of_2x_inverse_symbol(spark):
    levels = {D[0] + timedelta(day): math.exp(day % 3 / 100) for day in range(25)}
    rows = [make_warehouse_row("M", day, level) for day, level in levels.items()]
    rows += [make_warehouse_row("A", day, level**-2) for day, level in levels.items()]

    result_df = market.market_beta(make_warehouse_df(spark, rows), "M")

    assert_result_rows(
        result_df,
        "symbol pairs beta correlation",
        ("A", 24, -2.0, -1.0),
        ("M", 24, 1.0, 1.0),
    )


def test_traded_value_rollup_totals(spark):
    result_df = market.traded_value_rollup(
        make_price_history_df(spark, A=[1, 2], B=[4, -1])
    )

    assert_result_rows(
        result_df, "bars symbols volume traded_value", *[(3, 2, 300, 700.0)] * 3
    )


def test_aggregates_trades_into_daily_and_intraday_bars(spark):
    daily_df = ticks.build_daily_bars(feed(spark))
    intraday_df = ticks.intraday_bars(feed(spark))

    assert_result_rows(
        daily_df, "open high low close volume trades", (8.0, 14.0, 8.0, 11.0, 500, 4)
    )
    assert_result_rows(
        intraday_df,
        "volume vwap day_vwap",
        (100, 8.0, 8.0),
        (100, 10.0, 9.0),
        (300, 12.0, 10.8),
    )


def test_compares_trades_with_warehouse_closes(spark):
    warehouse_df = make_price_history_df(spark, A=[4, 10])

    prior_close_df = ticks.with_prior_close(feed(spark), warehouse_df)
    reconciled_df = ticks.reconcile_closes(feed(spark), calendar(spark), warehouse_df)

    assert_result_rows(
        prior_close_df, "trade_id price_ratio", (1, 2.0), (2, 2.5), (3, 3.5), (4, 2.75)
    )
    assert_result_rows(
        reconciled_df, "tick_close close_ratio trades outside_range", (11.0, 1.1, 3, 2)
    )


def test_feed_quality(spark):
    columns = "trades redeliveries unusable late mean_delay_seconds max_delay_seconds"

    assert_result_rows(
        ticks.summarize_feed_quality(feed(spark)), columns, (5, 1, 1, 1, 23.5, 91.0)
    )


def test_audit_counts_conflicting_and_stale_duplicates(spark):
    first_ts, second_ts, third_ts = (
        LOAD_TIMESTAMP + timedelta(days) for days in range(3)
    )
    rows = [
        make_warehouse_row("A", D[0], 1.0, second_ts),
        make_warehouse_row("A", D[0], 2.0, first_ts, third_ts),
    ]
    rows += [make_warehouse_row("A", D[1], 3.0, second_ts)] * 3

    result_df = warehouse_audit.audit_duplicates(make_warehouse_df(spark, rows))

    assert collect_sorted_rows(result_df) == [("A", 5, 2, 2, 3, 1, 1)]


def test_detects_date_gaps_stale_symbols_and_rule_violations(spark):
    warehouse_df = make_price_history_df(spark, A=[1, None, None, 1, 1, None, -1])
    watchlist_df = make_df(spark, [("A",), ("B",)], WATCHLIST)

    gaps_df = warehouse_audit.find_date_gaps(warehouse_df, calendar(spark))
    freshness_df = warehouse_audit.check_freshness(
        watchlist_df, warehouse_df, calendar(spark), D[9]
    )
    violations_df = warehouse_audit.find_rule_violations(warehouse_df, calendar(spark))

    assert_result_rows(
        gaps_df, "gap_start gap_end missing_days", (D[1], D[2], 2), (D[5], D[5], 1)
    )
    assert_result_rows(
        freshness_df,
        "ticker days_behind status",
        ("A", 3, "stale"),
        ("B", None, "absent"),
    )
    assert_result_rows(violations_df, "date rule", (D[6], "not_positive"))


def test_reconciles_raw_and_warehouse_bars(spark):
    raw_bars = [
        make_bar(D[1], 2.0),
        make_bar(D[2], 9.0),
        make_bar(D[3], 4.0, **{"Adj Close": 3.0}),
        make_bar(D[4]),
    ]
    raw_df = make_raw_df(spark, [make_payload_row("A", raw_bars)])

    result_df = warehouse_audit.reconcile(
        raw_df, make_price_history_df(spark, A=[1, 2, 3, 4])
    )

    assert collect_sorted_rows(result_df) == [("A", 1, 1, 1, 1, 1)]
