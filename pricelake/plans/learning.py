"""Queries that fit models to the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.models import (
    first_prints,
    forecasts,
    misprints,
    portfolio,
    segments,
    trend_rules,
)
from pricelake.operators.similarity import build_return_vectors
from pricelake.plans.parameters import PORTFOLIO_DAYS, REPORT_YEAR, TEST_FROM
from pricelake.sources.datasets import Dataset


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and realized next-week volatility for the test period."""
    return forecasts.forecast_volatility(Dataset(spark, data_dir).warehouse, TEST_FROM)


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a next-day gain and the actual outcome for the test period."""
    return forecasts.forecast_direction(Dataset(spark, data_dir).warehouse, TEST_FROM)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into eight clusters by volatility, liquidity and price."""
    return segments.cluster_symbols(Dataset(spark, data_dir).warehouse, REPORT_YEAR)


def bad_bar_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the warehouse bars that pass rule-based validation by anomaly score."""
    dataset = Dataset(spark, data_dir)
    return misprints.rank_misprints(dataset.warehouse, dataset.actions)


def first_print_misprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank first-published bars by error likelihood and compare them with later corrections."""
    dataset = Dataset(spark, data_dir)
    scored = first_prints.score_first_prints(
        dataset.read("first_prints"), dataset.actions
    )
    return first_prints.rank_against_corrections(scored, dataset.read("provider_bars"))


def crossover_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search crossover rules per symbol on the training period and test them out of sample."""
    return trend_rules.select_crossover_rules(
        Dataset(spark, data_dir).warehouse, TEST_FROM
    )


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only portfolio weights that minimize the variance of daily returns."""
    dataset = Dataset(spark, data_dir)
    vectors = build_return_vectors(
        dataset.warehouse, dataset.calendar, PORTFOLIO_DAYS, min_returns=200
    )
    return portfolio.optimize_minimum_variance(vectors)
