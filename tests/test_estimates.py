"""Compare sketches, samples and exponential moving averages against exact computations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.operators.curation import extract_valid_bars
from pricelake.operators.load_audit import estimate_load_cardinality
from pricelake.operators.ticks import estimate_busiest_tickers
from pricelake.operators.warehouse_audit import stratified_sample
from pricelake.plans import audits, market, series, trades
from pricelake.session import session_setting
from pricelake.sources.datasets import Dataset
from tests.helpers import (
    assert_same_rows,
    load_price_histories,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["awkward_market", "large_market"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent_and_ignore_duplicates(spark, folder):
    payloads_df = Dataset(spark, folder).payloads
    keys_by_day = defaultdict(list)
    for load_timestamp, *key in collect_sorted_rows(
        extract_valid_bars(payloads_df), "load_timestamp", "symbol", "date"
    ):
        keys_by_day[load_timestamp.date()].append(tuple(key))

    estimates = sorted(
        collect_sorted_rows(audits.approx_load_cardinality(spark, folder))
    )

    assert [row[:2] for row in estimates] == sorted(
        (day, len(keys_by_day[day])) for day in keys_by_day
    )
    seen_keys = set()
    for day, _, *estimated in estimates:
        seen_keys.update(keys_by_day[day])
        exact = [
            len({symbol for symbol, _ in keys_by_day[day]}),
            len(set(keys_by_day[day])),
            len(seen_keys),
        ]
        assert estimated == pytest.approx(exact, rel=0.05)
    duplicated_estimates_df = estimate_load_cardinality(
        payloads_df.union(payloads_df).repartition(5)
    )
    assert [
        row[2:] for row in sorted(collect_sorted_rows(duplicated_estimates_df))
    ] == [row[2:] for row in estimates]


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    returns = load_price_histories(folder).dropna(subset="log_return")
    returns_by_year = returns.log_return.groupby([day.year for day in returns.date])

    rows = collect_sorted_rows(market.approx_return_quantiles(spark, folder))

    assert len(rows) == 7 * returns_by_year.ngroups
    for year, percentile, count, estimate in rows:
        sorted_returns = np.sort(returns_by_year.get_group(year))
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count) + 1, count)
        assert count == len(sorted_returns)
        assert (
            sorted_returns[min_rank - 1] - 1e-12
            <= estimate
            <= sorted_returns[max_rank - 1] + 1e-12
        )


def assert_heavy_hitters(rows, messages):
    counts = Counter(messages)
    totals = Counter(day for day, _ in messages)
    heavy_hitters = {
        key for key, count in counts.items() if count >= totals[key[0]] / 500
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for day, ticker, estimate, total in rows:
        assert total == totals[day]
        assert counts[day, ticker] >= total / 1000
        assert abs(estimate - counts[day, ticker]) <= total / 1000


def test_busiest_tickers_include_all_heavy_hitters(spark, folder):
    messages_sql = (
        "SELECT received_at::DATE, ticker FROM trade_ticks WHERE ticker IS NOT NULL"
    )

    rows = collect_sorted_rows(trades.approx_busiest_tickers(spark, folder))

    assert_heavy_hitters(rows, collect_sorted_rows(run_sql(folder, messages_sql)))


def test_finds_busiest_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    ticks_df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        "string(CASE WHEN id % 2 = 0 THEN id ELSE -floor(sqrt(id % 80000)) END) AS ticker",
        "TIMESTAMP_NTZ '2025-12-01 10:00:00' AS received_at",
    )

    rows = collect_sorted_rows(estimate_busiest_tickers(ticks_df))

    assert_heavy_hitters(
        rows, collect_sorted_rows(ticks_df.selectExpr("date(received_at)", "ticker"))
    )


def test_sample_is_stratified_unbiased_and_deterministic(spark, folder):
    latest_bars_sql = """
        SELECT DISTINCT ON (symbol, date) symbol, year(date), date, close, volume
        FROM price_warehouse ORDER BY load_timestamp DESC, inserted_at DESC
    """
    strata = defaultdict(dict)
    for symbol, year, day, *values in collect_sorted_rows(
        run_sql(folder, latest_bars_sql)
    ):
        strata[symbol, year][day] = tuple(values)

    sample = collect_sorted_rows(audits.audit_sample(spark, folder))

    assert Counter(row[:2] for row in sample) == {
        key: min(3, len(strata[key])) for key in strata
    }
    assert_same_rows(
        [row[3:] for row in sample],
        [(*strata[row[:2]][row[2]], len(strata[row[:2]])) for row in sample],
    )
    in_first_half = [
        row[2] < sorted(strata[row[:2]])[row[5] // 2] for row in sample if row[5] >= 50
    ]
    assert abs(np.mean(in_first_half) - 0.5) <= 2 / math.sqrt(len(in_first_half))
    warehouse_df = Dataset(spark, folder).warehouse
    assert_same_rows(
        collect_sorted_rows(
            stratified_sample(warehouse_df.union(warehouse_df).repartition(7))
        ),
        sample,
    )


def test_smoothing_matches_reference_ema_across_arrow_batches(spark, awkward_market):
    expected = []
    for symbol, bars in load_price_histories(awkward_market).groupby("symbol"):
        prev_price = fast_ema = slow_ema = avg_gain = avg_loss = None
        for day, price in zip(bars.date, bars.adj_close):
            fast_ema = update_ema(fast_ema, price, 2 / 13)
            slow_ema = update_ema(slow_ema, price, 2 / 27)
            if prev_price is not None:
                avg_gain = update_ema(avg_gain, max(price - prev_price, 0), 1 / 14)
                avg_loss = update_ema(avg_loss, max(prev_price - price, 0), 1 / 14)
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
            )
            expected.append((symbol, day, fast_ema, slow_ema, rsi))
            prev_price = price

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        actual = collect_sorted_rows(series.smoothed_indicators(spark, awkward_market))

    assert_same_rows(actual, expected, 1e-10)


def update_ema(ema, value, alpha):
    return value if ema is None else alpha * value + (1 - alpha) * ema
