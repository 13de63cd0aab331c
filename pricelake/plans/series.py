"""Per-symbol time series queries."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import corporate_actions, series
from pricelake.plans.parameters import FRESHNESS_AS_OF, PERFORMANCE_AS_OF
from pricelake.sources.datasets import Dataset


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and cumulative growth of one unit from each symbol's first day."""
    return series.daily_returns(Dataset(spark, data_dir).warehouse)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-day moving averages of the adjusted close."""
    return series.moving_averages(Dataset(spark, data_dir).warehouse)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility for each day over rolling one-month and one-year windows."""
    return series.rolling_volatility(Dataset(spark, data_dir).warehouse)


def fifty_two_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low, and flag the days that set a new high or low."""
    return series.fifty_two_week_range(Dataset(spark, data_dir).warehouse)


def trailing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-month, year-to-date, and one-, three- and five-year returns."""
    return series.trailing_performance(
        Dataset(spark, data_dir).warehouse, PERFORMANCE_AS_OF
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return series.max_drawdown(Dataset(spark, data_dir).warehouse)


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 99% value at risk from the trailing year, and how often it was breached."""
    return series.value_at_risk(Dataset(spark, data_dir).warehouse)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's volume exceeded three times its baseline."""
    return series.volume_spikes(Dataset(spark, data_dir).warehouse)


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-day exponential moving averages and the 14-day relative strength index."""
    return series.smoothed_indicators(Dataset(spark, data_dir).warehouse)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly, monthly and quarterly bars."""
    return series.resample(Dataset(spark, data_dir).warehouse)


def calendar_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every trading day in each symbol's history, forward-filling gaps."""
    dataset = Dataset(spark, data_dir)
    return series.forward_fill(dataset.warehouse, dataset.calendar)


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust prices and volumes for subsequent stock splits."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.adjust_for_splits(dataset.warehouse, dataset.actions)


def resolve_ticker_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former ticker to its current ticker, following rename chains of any length."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.resolve_renames(dataset.actions, dataset.warehouse)


def stitched_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one history per company by merging bars of former tickers under the current ticker."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.stitch_histories(dataset.warehouse, dataset.actions)


def rebuilt_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute adjusted closes from splits and dividends, alongside the provider's values."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.rebuild_adjusted_closes(
        dataset.warehouse, dataset.actions, FRESHNESS_AS_OF
    )
