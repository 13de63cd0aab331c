"""Aggregate tick data into bars and reconcile trades against the stored daily bars."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    last,
    lit,
    rank,
    row_number,
    struct,
    timestamp_diff,
    when,
)

from pricelake.functions.prices import is_price
from pricelake.functions.times import DateRange, cast_to_date, floor_time
from pricelake.operators.skew import MAX_HOT_KEYS, skew_aware_join
from pricelake.operators.trading_calendar import filter_session_trades
from pricelake.operators.warehouse import current_bars, filter_new_bars
from pricelake.schemas import BAR_KEY, BAR_VALUES, LOADED_BARS, PRICES

TRADE_COLUMNS = ("trade_id", "ticker", "ts", "price", "size")
ACCEPTED_STATUSES = ("on_time", "late")
LATE_AFTER = timedelta(seconds=60)
# Above this threshold, shuffling a day's bars moves at most a tenth as many rows as its trades.
BUSY_TRADES_PER_BAR = 10


def is_delayed_beyond(delay: timedelta) -> Column:
    """Check whether a trade was first received more than `delay` after its event time."""
    return col("received_at") - col("ts") > lit(delay)


def trade_status(late_after: timedelta) -> Column:
    """Return the rejection reason for an invalid trade, otherwise `late` or `on_time`."""
    return (
        when(col("ticker").isNull(), "no_ticker")
        .when(col("ts").isNull(), "no_time")
        .when(col("price").isNull() | ~is_price("price"), "bad_price")
        .when(col("size").isNull() | (col("size") <= 0), "bad_size")
        .when(is_delayed_beyond(late_after), "late")
        .otherwise("on_time")
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have a ticker, a timestamp, a finite positive price and a positive size."""
    has_ticker_and_ts = col("ticker").isNotNull() & col("ts").isNotNull()
    return ticks.where(has_ticker_and_ts & is_price("price") & (col("size") > 0))


def get_distinct_valid_trades(
    ticks: DataFrame, *extra_columns: str, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Return the valid trades, deduplicated.

    Redeliveries are exact duplicates, so `distinct` removes them. The shuffle key includes the
    trade ID, which distributes even the hottest ticker evenly.

    With `grouped_by`, trades are partitioned and sorted by those columns instead, so a downstream
    aggregation on them needs no further shuffle or sort. Each group is processed by one task, so it
    should cover only a short time range.
    """
    trades_df = filter_valid_ticks(ticks).select(*TRADE_COLUMNS, *extra_columns)
    if not grouped_by:
        return trades_df.distinct()
    dedup_window = Window.partitionBy(*grouped_by).orderBy(
        *trades_df.drop(*grouped_by).columns
    )
    # Duplicates share a rank, and only the first has a row number equal to that rank.
    is_first = row_number().over(dedup_window) == rank().over(dedup_window)
    return trades_df.withColumn("_first", is_first).where("_first").drop("_first")


def _filter_to_tick_date_range(warehouse: DataFrame, ticks: DataFrame) -> DataFrame:
    """Filter the warehouse to the date range of the valid ticks, allowing predicate pushdown."""
    min_date, max_date = (
        filter_valid_ticks(ticks)
        .agg(F.min(cast_to_date("ts")), F.max(cast_to_date("ts")))
        .first()
    )
    return warehouse.where(
        DateRange(min_date, max_date).covers("date") if min_date else lit(False)
    )


def trade_time_price_struct() -> Column:
    """Return a struct that holds the price and sorts by timestamp, breaking ties by trade ID."""
    return struct("ts", "trade_id", "price")


def to_partial_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial bar for `merge_bar_parts` to aggregate."""
    return trades.withColumns(
        {
            "symbol": col("ticker"),
            "high": col("price"),
            "low": col("price"),
            "volume": col("size"),
            "trades": lit(1).cast("long"),
            "first_trade": trade_time_price_struct(),
            "last_trade": trade_time_price_struct(),
        }
    )


def merge_bar_parts(
    parts: DataFrame, keys: Sequence[Column | str] = BAR_KEY, *more: Column
) -> DataFrame:
    """Merge partial bars built from disjoint sets of trades. The result can be merged again."""
    merged_df = parts.groupBy(*keys).agg(
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *more,
    )
    open_close_cols = {
        "open": col("first_trade.price"),
        "close": col("last_trade.price"),
    }
    return merged_df.withColumns(open_close_cols)


def _with_null_adj_close(bars: DataFrame) -> DataFrame:
    # The adjusted close depends on later splits and dividends, which trade data does not include.
    return bars.withColumn("adj_close", lit(None).cast("double"))


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and day, including trades outside session hours."""
    partial_bars_df = to_partial_bars(
        get_distinct_valid_trades(ticks).withColumn("date", cast_to_date("ts"))
    )
    return _with_null_adj_close(merge_bar_parts(partial_bars_df)).select(
        *BAR_KEY, *BAR_VALUES, "trades"
    )


def build_missing_session_bars(
    ticks: DataFrame, calendar: DataFrame, symbols: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Build bars from session trades for the days of `symbols` that are missing from `warehouse`.

    The missing keys are found first so that only their trades are shuffled. The output follows the
    `LOADED_BARS` schema, with the latest arrival time of a bar's trades as its `load_timestamp`.
    """
    session_ticks_df = filter_session_trades(
        filter_valid_ticks(ticks), calendar
    ).withColumn("symbol", col("ticker"))
    traded_keys_df = session_ticks_df.select(*BAR_KEY).distinct()
    requested_keys_df = traded_keys_df.join(
        symbols.toDF("symbol"), "symbol", "left_semi"
    )
    missing_keys_df = filter_new_bars(
        requested_keys_df, _filter_to_tick_date_range(warehouse, ticks)
    )
    backfill_ticks_df = skew_aware_join(
        session_ticks_df, missing_keys_df, BAR_KEY, "left_semi"
    )
    partial_bars_df = to_partial_bars(
        get_distinct_valid_trades(backfill_ticks_df, "date", "received_at")
    )
    bars_df = merge_bar_parts(
        partial_bars_df, BAR_KEY, F.max("received_at").alias("load_timestamp")
    )
    return (
        _with_null_adj_close(bars_df)
        .withColumn("ticker", col("symbol"))
        .select(*LOADED_BARS.names)
    )


def intraday_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Build `minutes`-minute bars with per-bar VWAP and cumulative daily VWAP.

    A thinly traded day has nearly as many bars as trades, so its trades are partitioned by ticker
    and date to avoid a second shuffle. A hot ticker-day is distributed across tasks by interval
    instead, and only its aggregated bars, far fewer than its trades, are shuffled to one task.
    """
    trade_date = cast_to_date("ts")
    join_keys = ["ticker", "date"]
    valid_df = filter_valid_ticks(ticks).withColumn("date", trade_date)
    hot_keys_df = broadcast(_find_hot_ticker_days(valid_df, minutes))
    cold_df = (
        valid_df.join(hot_keys_df, join_keys, "left_anti")
        .select(*TRADE_COLUMNS)
        .repartition("ticker", trade_date)
    )
    hot_df = valid_df.join(hot_keys_df, join_keys, "left_semi")
    return _aggregate_interval_bars(cold_df, minutes).unionByName(
        _aggregate_interval_bars(hot_df, minutes)
    )


def _find_hot_ticker_days(ticks: DataFrame, minutes: int) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` (`ticker`, `date`) pairs with many trades per bar."""
    intervals_per_day = timedelta(days=1) / timedelta(minutes=minutes)
    counts_df = ticks.groupBy("ticker", "date").count()
    hot_keys_df = counts_df.where(
        col("count") > BUSY_TRADES_PER_BAR * intervals_per_day
    )
    return (
        hot_keys_df.orderBy(desc("count"), "ticker", "date")
        .limit(MAX_HOT_KEYS)
        .drop("count")
    )


def _aggregate_interval_bars(ticks: DataFrame, minutes: int) -> DataFrame:
    # Every key includes the date, so input already partitioned by ticker and date is not reshuffled.
    bucketed_df = ticks.withColumns(
        {"date": cast_to_date("ts"), "bar_start": floor_time("ts", minutes)}
    )
    trades_df = get_distinct_valid_trades(
        bucketed_df, "date", "bar_start", grouped_by=["ticker", "date", "bar_start"]
    )
    bars_df = merge_bar_parts(
        to_partial_bars(trades_df),
        [*BAR_KEY, "bar_start"],
        F.sum(col("price") * col("size")).alias("value"),
    )
    cumulative_window = Window.partitionBy(*BAR_KEY).orderBy("bar_start")
    return bars_df.select(
        *("symbol", "bar_start", *PRICES, "volume", "trades"),
        (col("value") / col("volume")).alias("vwap"),
        (
            F.sum("value").over(cumulative_window)
            / F.sum("volume").over(cumulative_window)
        ).alias("day_vwap"),
    )


def reconcile_closes(
    ticks: DataFrame, calendar: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Reconcile each stored bar's close and high-low range against its session's trades."""
    bars_df = current_bars(
        _filter_to_tick_date_range(warehouse, ticks), "low", "high", "close"
    ).where(is_price("low") & is_price("high") & is_price("close"))
    session_ticks_df = filter_session_trades(ticks, calendar)
    trades_df = get_distinct_valid_trades(session_ticks_df, "date").withColumnRenamed(
        "ticker", "symbol"
    )
    valid_ticks_df = filter_valid_ticks(session_ticks_df).withColumnRenamed(
        "ticker", "symbol"
    )
    is_out_of_range = (col("price") < col("low")) | (col("price") > col("high"))
    reconciled_df = (
        skew_aware_join(trades_df, bars_df, BAR_KEY, "inner", counted=valid_ticks_df)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("close").alias("bar_close"),
            F.max(trade_time_price_struct())["price"].alias("tick_close"),
            count("*").alias("trades"),
            count_if(is_out_of_range).alias("outside_range"),
        )
    )
    close_ratio = (col("tick_close") / col("bar_close")).alias("close_ratio")
    return reconciled_df.select(
        *BAR_KEY, "bar_close", "tick_close", close_ratio, "trades", "outside_range"
    )


def with_prior_close(ticks: DataFrame, warehouse: DataFrame) -> DataFrame:
    """As-of join each trade to its symbol's last valid close before that day, however old.

    The as-of lookup runs once per ticker and day, in a window bounded by the number of dates. The
    trades then need only an equi-join, with skew handled by `skew_aware_join`.
    """
    trade_date = cast_to_date("ts").alias("date")
    tick_keys_df = filter_valid_ticks(ticks).select("ticker", trade_date)
    lookup_keys_df = tick_keys_df.withColumnRenamed("ticker", "symbol").distinct()
    closes_df = (
        current_bars(warehouse, "close")
        .where(is_price("close"))
        .select(*BAR_KEY, struct("date", "close").alias("bar"))
    )
    # Lookup rows sort before the bar for the same date, so they only match earlier bars.
    as_of_window = Window.partitionBy("symbol").orderBy("date", col("bar").isNotNull())
    prior_closes_df = (
        closes_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn("prior", last("bar", ignorenulls=True).over(as_of_window))
        .where(col("bar").isNull() & col("prior").isNotNull())
        .select(
            col("symbol").alias("ticker"),
            "date",
            col("prior.date").alias("prior_date"),
            col("prior.close").alias("prior_close"),
        )
    )
    trades_df = get_distinct_valid_trades(ticks).select("*", trade_date)
    return skew_aware_join(
        trades_df, prior_closes_df, ["ticker", "date"], "left", counted=tick_keys_df
    ).select(
        *("trade_id", "ticker", "ts", "price", "prior_date", "prior_close"),
        (col("price") / col("prior_close")).alias("price_ratio"),
    )


def summarize_feed_quality(
    ticks: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Summarize trade statuses, redeliveries and valid-trade latency per arrival date and venue."""
    delay_seconds = timestamp_diff("MICROSECOND", col("ts"), col("received_at")) / 1e6
    status = trade_status(late_after)
    trades_df = ticks.groupBy(
        "trade_id",
        cast_to_date("received_at").alias("day"),
        "venue",
        status.alias("status"),
        when(status.isin(*ACCEPTED_STATUSES), delay_seconds).alias("delay"),
    ).count()
    return trades_df.groupBy("day", "venue").agg(
        count("*").alias("trades"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(~col("status").isin(*ACCEPTED_STATUSES)).alias("unusable"),
        count_if(col("status") == "late").alias("late"),
        avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def estimate_busiest_tickers(ticks: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate which tickers account for at least `min_share` of messages on each arrival date.

    Each task emits one frequent-items sketch per day instead of a count per ticker. The sketch
    overestimates a share by less than a quarter of `min_share`, so the threshold is approximate.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    daily_df = (
        ticks.where(col("ticker").isNotNull())
        .groupBy(cast_to_date("received_at").alias("day"))
        .agg(
            expr(f"approx_top_k(ticker, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("day_messages"),
        )
    )
    return daily_df.select(
        "day", inline("top").alias("ticker", "messages"), "day_messages"
    ).where(col("messages") >= min_share * col("day_messages"))
