"""Batch queries over the trade feed."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import ticks
from pricelake.sources.datasets import Dataset


def ticks_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one OHLCV bar per symbol and trading day."""
    return ticks.build_daily_bars(Dataset(spark, data_dir).ticks)


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars with per-bar and cumulative daily volume-weighted average prices."""
    return ticks.intraday_bars(Dataset(spark, data_dir).ticks)


def tick_close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored bar's close and daily range against its session's trades."""
    dataset = Dataset(spark, data_dir)
    return ticks.reconcile_closes(dataset.ticks, dataset.calendar, dataset.warehouse)


def trades_vs_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its symbol's latest daily close before the trade date."""
    dataset = Dataset(spark, data_dir)
    return ticks.with_prior_close(dataset.ticks, dataset.warehouse)


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tickers in each day's feed, with approximate message counts."""
    return ticks.estimate_busiest_tickers(Dataset(spark, data_dir).ticks)


def trade_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redelivered, invalid and late trades and feed latency per day and venue."""
    return ticks.summarize_feed_quality(Dataset(spark, data_dir).ticks)
