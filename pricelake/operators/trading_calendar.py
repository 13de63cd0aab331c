"""Joins and lookups against the exchange's trading calendar.

The calendar has one row per trading day, so at most 366 rows a year regardless of data volume. That
makes it safe to broadcast, number in a single partition and collect. A shuffle join on the date
would cause severe skew, because a whole day of trades would land in one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from pricelake.functions.times import DateRange, date_literal, cast_to_date


def join_calendar(
    df: DataFrame, calendar: DataFrame, date_col: Column, how: str = "inner"
) -> DataFrame:
    """Broadcast-join the calendar to `df` where `date_col` equals `trade_date`."""
    return df.join(broadcast(calendar), date_col == col("trade_date"), how)


def filter_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    return join_calendar(bars, calendar, col("date"), "left_semi")


def filter_session_trades(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep trades from session open (inclusive) to close (exclusive), adding the session `date`."""
    ts = col("ts")
    return (
        join_calendar(trades, calendar, cast_to_date("ts"))
        .where((ts >= col("opens_at")) & (ts < col("closes_at")))
        .select(*trades.columns, col("trade_date").alias("date"))
    )


def number_trading_days(calendar: DataFrame) -> DataFrame:
    """Return each `trade_date` with its `day_number` and its previous and next trading days."""
    date_window = Window.orderBy("trade_date")
    return calendar.select(
        "trade_date",
        row_number().over(date_window).alias("day_number"),
        lag("trade_date").over(date_window).alias("previous_day"),
        lead("trade_date").over(date_window).alias("next_day"),
    )


def list_trading_days(calendar: DataFrame, date_range: DateRange) -> list[date]:
    """Collect the trading days in `date_range` as a sorted list."""
    rows = (
        calendar.where(date_range.covers("trade_date")).select("trade_date").collect()
    )
    return sorted(row.trade_date for row in rows)


def with_days_behind(
    df: DataFrame, calendar: DataFrame, col_name: str, as_of: date
) -> DataFrame:
    """Add `days_behind`: the number of trading days after `col_name`, through `as_of` inclusive."""
    as_of_lit = date_literal(as_of)
    past_days = calendar.where(col("trade_date") <= as_of_lit)
    total_days = lit(past_days.count()).cast("long")
    fill_end = coalesce(date_sub("next_day", 1), as_of_lit)
    date_spine = number_trading_days(past_days).select(
        explode(sequence("trade_date", fill_end)).alias("trade_date"), "day_number"
    )
    lag_days = when(
        col(col_name).isNotNull(), total_days - coalesce("day_number", lit(0))
    )
    joined = join_calendar(df, date_spine, col(col_name), "left")
    return joined.select(*df.columns, lag_days.alias("days_behind"))
