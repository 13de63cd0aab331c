"""Cross-sectional queries that compare symbols across the market."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.jobs import publish
from pricelake.operators import market, neighbors, similarity
from pricelake.plans.parameters import BENCHMARK, CORRELATION_DAYS, REPORT_YEAR
from pricelake.sources.datasets import Dataset, Sandbox
from pricelake.sources.layouts import TRADED_VALUE


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.top_movers(Dataset(spark, data_dir).warehouse)


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day, and compute an equal-weight index."""
    dataset = Dataset(spark, data_dir)
    return market.market_breadth(dataset.warehouse, dataset.calendar)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the benchmark for each year."""
    return market.market_beta(Dataset(spark, data_dir).warehouse, BENCHMARK)


def liquid_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations among the year's 100 most traded symbols."""
    return market.liquid_correlations(Dataset(spark, data_dir).warehouse, REPORT_YEAR)


def traded_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a rollup of bar and symbol counts, volume and traded value by month and year."""
    sandbox = Sandbox(spark, data_dir)
    report = sandbox.new_table("traded_value", TRADED_VALUE)
    publish.publish_traded_value(sandbox.warehouse_table(), report)
    return report.read()


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form monthly quintiles by six-month return, and measure their next-month returns."""
    return market.momentum_backtest(Dataset(spark, data_dir).warehouse)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily returns across all symbols for each year."""
    return market.return_quantiles(Dataset(spark, data_dir).warehouse)


def _load_return_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return similarity.build_return_vectors(
        dataset.warehouse, dataset.calendar, CORRELATION_DAYS
    )


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of highly correlated symbols, such as share classes and secondary listings."""
    return similarity.find_correlated_groups(_load_return_vectors(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of returns."""
    return similarity.compute_first_factor_loadings(
        _load_return_vectors(spark, data_dir)
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by returns; a few may be missed."""
    return neighbors.find_nearest_neighbors(_load_return_vectors(spark, data_dir))
