"""Per-symbol time series: returns, moving averages, ranges, resampling and forward fill.

All operators read the current bars, so a symbol has at most one row per calendar day and its
window partition fits in one task. There is no look-ahead unless a docstring says otherwise.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from operator import add, and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    var_pop,
    when,
)

from pricelake.functions.prices import clip, is_price, sorted_array_median
from pricelake.functions.times import DateRange, date_literal, get_period_base_date
from pricelake.operators.trading_calendar import join_calendar, number_trading_days
from pricelake.operators.warehouse import (
    current_bars,
    filter_through_date,
    get_priced_bars,
)
from pricelake.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DATE,
    DOUBLE,
    PRICES,
    STRING,
    make_schema,
)

# Clip returns used for comparison or model fitting; otherwise a bad price or an unadjusted split
# would outweigh years of normal returns.
MAX_ABS_LOG_RETURN = 0.2
BARS_PER_MONTH = 21
BARS_PER_YEAR = 252
# Date truncation unit for each resampling interval; weeks start on Monday.
INTERVAL_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
TRAILING_PERIODS = ("1mo", "ytd", "1y", "3y", "5y")


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(count: int) -> WindowSpec:
    """Return a window over the symbol's last `count` rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - count, 0)


def with_returns(priced_df: DataFrame) -> DataFrame:
    """Add `previous_date`, `ratio` and `log_return`, relative to the symbol's previous row."""
    return priced_df.withColumns(
        {
            "previous_date": lag("date").over(symbol_date_window()),
            "ratio": col("adj_close") / lag("adj_close").over(symbol_date_window()),
        }
    ).withColumn("log_return", log("ratio"))


def compute_returns(warehouse: DataFrame, *columns: str) -> DataFrame:
    """Compute returns for the priced bars, dropping each symbol's first bar, which has none."""
    return with_returns(get_priced_bars(warehouse, *columns)).where(
        col("previous_date").isNotNull()
    )


def compute_returns_in_range(
    warehouse: DataFrame, date_range: DateRange, *columns: str
) -> DataFrame:
    """Compute returns within `date_range`. Also reads earlier bars, as a return can span any gap."""
    return compute_returns(
        filter_through_date(warehouse, date_range.last), *columns
    ).where(date_range.covers("date"))


def clipped_return() -> Column:
    return clip(col("log_return"), MAX_ABS_LOG_RETURN)


def daily_returns(warehouse: DataFrame) -> DataFrame:
    """Compute simple returns, log returns and cumulative growth since the symbol's first bar."""
    return with_returns(get_priced_bars(warehouse)).select(
        *BAR_KEY,
        "previous_date",
        (col("ratio") - 1).alias("simple_return"),
        "log_return",
        (col("adj_close") / first("adj_close").over(symbol_date_window())).alias(
            "growth"
        ),
    )


def _over_full_window(aggregate: Column, count: int) -> Column:
    """Evaluate `aggregate` over the last `count` rows, or return null if there are fewer."""
    window = trailing_window(count)
    return when(F.count("*").over(window) == count, aggregate.over(window))


def _lagged_block_stats(
    stat_col: str, block_size: int, window_size: int
) -> list[Column]:
    """Return `stat_col` lagged to each block of `block_size` rows in the last `window_size` rows."""
    return [
        lag(stat_col, offset).over(symbol_date_window())
        for offset in range(0, window_size, block_size)
    ]


def moving_averages(
    warehouse: DataFrame, window_sizes: Sequence[int] = (20, 50, 200)
) -> DataFrame:
    """Compute simple moving averages of the adjusted close, null until the window is full.

    Spark re-aggregates a sliding frame for every row. Combining precomputed sums of short blocks
    takes a third of the time and avoids the precision loss of subtracting cumulative sums.
    """
    block_size = math.gcd(*window_sizes)
    block_sums_df = get_priced_bars(warehouse).withColumn(
        "_sum", _over_full_window(F.sum("adj_close"), block_size)
    )
    sma_cols = [
        (reduce(add, _lagged_block_stats("_sum", block_size, size)) / size).alias(
            f"sma_{size}"
        )
        for size in window_sizes
    ]
    return block_sums_df.select(*BAR_KEY, "adj_close", *sma_cols)


def rolling_volatility(warehouse: DataFrame) -> DataFrame:
    """Compute the annualized standard deviation of log returns over the trailing month and year.

    The yearly variance is derived from twelve monthly blocks using the law of total variance:
    the within-month variance plus the variance of the monthly means.
    """
    monthly_df = compute_returns(warehouse).withColumns(
        {
            "_mean": _over_full_window(avg("log_return"), BARS_PER_MONTH),
            "_variance": _over_full_window(var_pop("log_return"), BARS_PER_MONTH),
        }
    )
    num_months = BARS_PER_YEAR // BARS_PER_MONTH
    monthly_means = {
        f"_mean_{month}": mean
        for month, mean in enumerate(
            _lagged_block_stats("_mean", BARS_PER_MONTH, BARS_PER_YEAR)
        )
    }
    within_sum = reduce(
        add, _lagged_block_stats("_variance", BARS_PER_MONTH, BARS_PER_YEAR)
    )
    yearly_df = monthly_df.withColumns(
        {**monthly_means, "_within": within_sum}
    ).withColumn("_year_mean", reduce(add, map(col, monthly_means)) / num_months)
    between_sum = reduce(
        add, [(col(name) - col("_year_mean")) ** 2 for name in monthly_means]
    )

    def annualize(variance: Column, count: int) -> Column:
        return sqrt(variance * (count / (count - 1) * BARS_PER_YEAR)).alias(
            f"volatility_{count}"
        )

    return yearly_df.select(
        *BAR_KEY,
        annualize(col("_variance"), BARS_PER_MONTH),
        annualize((col("_within") + between_sum) / num_months, BARS_PER_YEAR),
    )


def fifty_two_week_range(warehouse: DataFrame) -> DataFrame:
    """Compute the trailing 52-week high and low for each bar, and flag new highs and lows.

    A sliding frame would rescan a year for every row. Instead, dates are bucketed into blocks the
    length of the lookback, and each bar is replicated into the next block (flagged by `_guest`).
    The lookback then reduces to two running aggregates within a block: one over the original bars
    before the current offset, and one over the replicas at or after it.
    """
    lookback_days = 52 * 7 - 1
    epoch_day = unix_date("date")
    price = col("adj_close")
    is_replica = col("_guest")
    bucketed_df = (
        get_priced_bars(warehouse)
        .repartition("symbol")
        .withColumn("_guest", explode(lit([False, True])))
        .withColumn("_block", floor(epoch_day / lookback_days) + is_replica.cast("int"))
        .withColumn("_place", pmod(epoch_day, lookback_days))
    )
    block_window = Window.partitionBy("symbol", "_block")
    prefix_window = block_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("_place"))
    original_price = when(~is_replica, price)
    replica_price = when(is_replica, price)
    extremes_df = bucketed_df.withColumns(
        {
            "_high": greatest(
                F.max(original_price).over(prefix_window),
                F.max(replica_price).over(suffix_window),
            ),
            "_low": least(
                F.min(original_price).over(prefix_window),
                F.min(replica_price).over(suffix_window),
            ),
            "_bars": F.count(original_price).over(prefix_window)
            + F.count(replica_price).over(suffix_window),
        }
    ).where(~is_replica)
    prior_high = col("_high")
    prior_low = col("_low")
    return extremes_df.select(
        *BAR_KEY,
        greatest(price, prior_high).alias("high_52w"),
        least(price, prior_low).alias("low_52w"),
        (col("_bars") + 1).alias("bars"),
        coalesce(price > prior_high, lit(False)).alias("new_high"),
        coalesce(price < prior_low, lit(False)).alias("new_low"),
    )


def trailing_performance(
    warehouse: DataFrame, as_of: date, periods: Sequence[str] = TRAILING_PERIODS
) -> DataFrame:
    """Compute each symbol's simple return per period up to `as_of`; null if history is too short."""

    def price_as_of(day: date) -> Column:
        return max_by("adj_close", when(col("date") <= date_literal(day), col("date")))

    return_cols = [
        (
            price_as_of(as_of) / price_as_of(get_period_base_date(period, as_of)) - 1
        ).alias(f"return_{period}")
        for period in periods
    ]
    priced_df = get_priced_bars(filter_through_date(warehouse, as_of))
    return priced_df.groupBy("symbol").agg(
        F.max("date").alias("last_date"), *return_cols
    )


def max_drawdown(warehouse: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    running_peak = F.max(struct("adj_close", "date")).over(symbol_date_window())
    drawdown = struct(
        (col("adj_close") / col("peak.adj_close")).alias("ratio"), "date", "peak"
    )
    troughs_df = (
        get_priced_bars(warehouse)
        .withColumn("peak", running_peak)
        .withColumn("trough", F.min(drawdown).over(Window.partitionBy("symbol")))
    )
    is_recovered = (col("date") > col("trough.date")) & (
        col("adj_close") >= col("trough.peak.adj_close")
    )
    max_drawdown_df = troughs_df.groupBy("symbol").agg(
        first("trough").alias("trough"),
        F.min(when(is_recovered, col("date"))).alias("recovery"),
    )
    has_drawdown = col("trough.ratio") < 1
    return max_drawdown_df.select(
        "symbol",
        (1 - col("trough.ratio")).alias("drawdown"),
        when(has_drawdown, col("trough.peak.date")).alias("peak_date"),
        when(has_drawdown, col("trough.date")).alias("trough_date"),
        when(has_drawdown, col("recovery")).alias("recovery_date"),
    )


def value_at_risk(
    warehouse: DataFrame, lookback: int = 250, tail_size: int = 3
) -> DataFrame:
    """Backtest each day's `loss` against the historical VaR of the previous `lookback` losses.

    `value_at_risk` is the minimum of the `tail_size` largest losses, and `expected_shortfall` is
    their mean. `breaches` counts the VaR breaches in the symbol's last `lookback` rows.

    The top losses are precomputed over short blocks, so each row only merges those partial results.
    """
    divisors = [size for size in range(1, lookback + 1) if lookback % size == 0]
    block_size = min(divisors, key=lambda size: size + tail_size * lookback // size)

    def top_k(values: Column) -> Column:
        return F.slice(sort_array(values, asc=False), 1, tail_size)

    losses_df = compute_returns(warehouse).withColumn("loss", 1 - col("ratio"))
    prior_losses = collect_list("loss").over(
        symbol_date_window().rowsBetween(-block_size, -1)
    )
    blocks_df = losses_df.withColumns(
        {"block": top_k(prior_losses), "row": row_number().over(symbol_date_window())}
    )
    tail_losses = top_k(concat(*_lagged_block_stats("block", block_size, lookback)))
    tail_sum = F.aggregate("tail", lit(0.0), lambda acc, loss: acc + loss)
    return (
        blocks_df.withColumn("tail", tail_losses)
        .where(col("row") > lookback)
        .select(*BAR_KEY, "loss", "tail")
        .withColumns(
            {
                "value_at_risk": array_min("tail"),
                "expected_shortfall": tail_sum / tail_size,
            }
        )
        .withColumn("breach", col("loss") > col("value_at_risk"))
        .withColumn("breaches", count_if("breach").over(trailing_window(lookback)))
        .drop("tail")
    )


def volume_spikes(
    warehouse: DataFrame, lookback: int = 20, multiple: float = 3.0
) -> DataFrame:
    """Find days whose volume exceeds `multiple` times the median of the previous `lookback` bars."""
    prior_volumes = sort_array(
        collect_list("volume").over(symbol_date_window().rowsBetween(-lookback, -1))
    )
    volume = col("volume")
    median_volume = col("usual_volume")
    return (
        current_bars(warehouse, "volume")
        .where(volume >= 0)
        .withColumn("_before", prior_volumes)
        .where(F.size("_before") == lookback)
        .withColumn("usual_volume", sorted_array_median(col("_before")))
        .where((median_volume > 0) & (volume > multiple * median_volume))
        .select(
            *BAR_KEY, volume, median_volume, (volume / median_volume).alias("multiple")
        )
    )


def smoothed_indicators(
    warehouse: DataFrame, ema_spans: Sequence[int] = (12, 26), rsi_span: int = 14
) -> DataFrame:
    """Compute exponential moving averages and the relative strength index of the adjusted close.

    These indicators are recursive, which window functions cannot express, so they run in pandas.
    Spark sorts the rows, and each task holds one Arrow batch plus one symbol in memory at a time.
    """
    indicator_names = [*(f"ema_{span}" for span in ema_spans), f"rsi_{rsi_span}"]

    def compute_indicators(bars_pdf: pd.DataFrame) -> pd.DataFrame:
        symbol_codes = bars_pdf["symbol"].factorize()[0]

        def compute_ema(values: pd.Series, alpha: float) -> pd.Series:
            return (
                values.groupby(symbol_codes)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .droplevel(0)
            )

        price = bars_pdf["adj_close"]
        change = price.groupby(symbol_codes).diff()
        avg_gain = compute_ema(change.clip(lower=0), 1 / rsi_span)
        avg_loss = compute_ema((-change).clip(lower=0), 1 / rsi_span)
        emas = [compute_ema(price, 2 / (span + 1)) for span in ema_spans]
        values = [*emas, 100 * avg_gain / (avg_gain + avg_loss)]
        return bars_pdf[list(BAR_KEY)].assign(
            **dict(zip(indicator_names, values, strict=True))
        )

    sorted_df = (
        get_priced_bars(warehouse).repartition("symbol").sortWithinPartitions(*BAR_KEY)
    )
    return sorted_df.mapInPandas(
        lambda batches: map(compute_indicators, _rebatch_by_symbol(batches)),
        make_schema(symbol=STRING, date=DATE, **dict.fromkeys(indicator_names, DOUBLE)),
    )


def _rebatch_by_symbol(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch input that is sorted by symbol so that no symbol spans two batches."""
    pending_pdf = None
    for batch in batches:
        pdf = pd.concat([pending_pdf, batch], ignore_index=True)
        is_last_symbol = pdf["symbol"] == pdf["symbol"].iloc[-1]
        pending_pdf = pdf[is_last_symbol]
        if not is_last_symbol.all():
            yield pdf[~is_last_symbol]
    if pending_pdf is not None:
        yield pending_pdf


def resample(
    warehouse: DataFrame, intervals: Sequence[str] = tuple(INTERVAL_UNITS)
) -> DataFrame:
    """Resample daily bars with valid OHLC prices to weekly, monthly or quarterly bars."""
    periods = array(
        *[
            struct(
                lit(interval).alias("bar_interval"),
                trunc("date", INTERVAL_UNITS[interval]).alias("period_start"),
            )
            for interval in intervals
        ]
    )
    # Repartition by symbol first so each bar is shuffled once rather than once per interval.
    return (
        current_bars(warehouse, *BAR_VALUES)
        .where(reduce(and_, map(is_price, PRICES)))
        .repartition("symbol")
        .select("*", inline(periods))
        .groupBy("symbol", "bar_interval", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            max_by("adj_close", "date").alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("days"),
        )
    )


def forward_fill(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill the close to every trading day in a symbol's history; filled rows get volume 0."""
    trading_days_df = number_trading_days(calendar).select("trade_date", "day_number")
    bars_df = current_bars(warehouse, "close", "volume").where(is_price("close"))
    fill_end_day = coalesce(
        lead("day_number").over(symbol_date_window()) - 1, "day_number"
    )
    exploded_df = (
        join_calendar(bars_df, trading_days_df, col("date"))
        .withColumn("_until", fill_end_day)
        .select(
            "symbol",
            col("date").alias("source_date"),
            "close",
            "volume",
            explode(sequence("day_number", "_until")).alias("day_number"),
        )
    )
    is_filled = col("source_date") < col("trade_date")
    return exploded_df.join(broadcast(trading_days_df), "day_number").select(
        "symbol",
        col("trade_date").alias("date"),
        "source_date",
        "close",
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )
