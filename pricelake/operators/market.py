"""Market-wide analytics: movers, breadth, beta, correlations, rollups and a momentum backtest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    desc,
    exp,
    expr,
    first,
    inline,
    lit,
    max_by,
    month,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    var_pop,
    when,
)

from pricelake.functions.prices import safe_corr, is_price, has_multiple_values
from pricelake.functions.times import DateRange
from pricelake.operators.series import compute_returns, compute_returns_in_range
from pricelake.operators.skew import rank_in_large_groups
from pricelake.operators.totals import roll_up
from pricelake.operators.trading_calendar import filter_trading_days
from pricelake.operators.warehouse import current_bars, get_priced_bars

MIN_PAIRED_DAYS = 20
# The matrix grows quadratically with the symbol count; use `similarity` for larger requests.
MAX_MATRIX_SYMBOLS = 1000
QUANTILE_ACCURACY = 10_000


def top_movers(warehouse: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` gainers and losers for each day.

    Spark also applies the rank limit before the shuffle, so no task receives all rows for a day.
    """
    ratio = col("ratio")
    rank_window = Window.partitionBy("date", "side").orderBy("_order", "symbol")
    return (
        compute_returns(warehouse)
        .where(ratio != 1)
        .withColumns(
            {
                "side": when(ratio > 1, "gainer").otherwise("loser"),
                "_order": when(ratio > 1, -ratio).otherwise(ratio),
            }
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= count)
        .select("date", "side", "rank", "symbol", (ratio - 1).alias("simple_return"))
    )


def market_breadth(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute advance/decline counts, the A/D line and an equal-weight index per trading day.

    The unpartitioned window for the running totals has only one row per day.
    """
    ratio = col("ratio")
    daily = (
        compute_returns(filter_trading_days(warehouse, calendar))
        .groupBy("date")
        .agg(
            count_if(ratio > 1).alias("advancers"),
            count_if(ratio < 1).alias("decliners"),
            count_if(ratio == 1).alias("unchanged"),
            avg("log_return").alias("mean_return"),
        )
    )
    running_window = Window.orderBy("date")
    return daily.select(
        *("date", "advancers", "decliners", "unchanged"),
        F.sum(col("advancers") - col("decliners"))
        .over(running_window)
        .alias("ad_line"),
        (100 * exp(F.sum("mean_return").over(running_window))).alias("index_level"),
    )


def market_beta(warehouse: DataFrame, benchmark: str) -> DataFrame:
    """Compute the beta and correlation of returns against `benchmark`, per symbol and year.

    Returns are paired only if their start and end dates match. The benchmark has at most one
    return per calendar day, so it is broadcast.
    """
    join_keys = ["date", "previous_date"]
    benchmark_returns = compute_returns(
        warehouse.where(col("symbol") == benchmark)
    ).select(*join_keys, col("log_return").alias("market"))
    beta = try_divide(covar_pop("log_return", "market"), var_pop("market"))
    return (
        compute_returns(warehouse)
        .join(broadcast(benchmark_returns), join_keys)
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("pairs"),
            when(has_multiple_values("market"), beta).alias("beta"),
            safe_corr("log_return", "market").alias("correlation"),
        )
        .where(col("pairs") >= MIN_PAIRED_DAYS)
    )


def liquid_correlations(
    warehouse: DataFrame, year: int, num_symbols: int = 100
) -> DataFrame:
    """Compute pairwise return correlations for the year's top `num_symbols` symbols by volume.

    Only the selected symbols are re-read and self-joined, so each side of the join has at most
    `num_symbols` * 366 rows, regardless of warehouse size.
    """
    if num_symbols > MAX_MATRIX_SYMBOLS:
        raise ValueError(
            f"a correlation matrix takes at most {MAX_MATRIX_SYMBOLS} symbols"
        )
    date_range = DateRange.year(year)
    most_traded = (
        get_priced_bars(warehouse.where(date_range.covers("date")), "volume")
        .groupBy("symbol")
        .agg(F.sum("volume").alias("volume"))
        .orderBy(desc("volume"), "symbol")
        .limit(num_symbols)
    )
    is_selected = col("symbol").isin([row.symbol for row in most_traded.collect()])
    returns = compute_returns_in_range(warehouse.where(is_selected), date_range)
    left, right = (
        returns.select("date", "symbol", "log_return").toDF(
            "date", f"symbol_{side}", side
        )
        for side in "ab"
    )
    return (
        left.join(broadcast(right), "date")
        .where(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("days"), safe_corr("a", "b").alias("correlation"))
        .where(col("days") >= MIN_PAIRED_DAYS)
    )


def traded_value_rollup(warehouse: DataFrame) -> DataFrame:
    """Roll up bars, distinct symbols, volume and traded value by month, by year and overall."""
    per_symbol = (
        current_bars(warehouse, "close", "volume")
        .where(is_price("close") & (col("volume") >= 0))
        .groupBy("symbol", F.year("date").alias("year"), month("date").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.sum("volume").alias("volume"),
            F.sum(col("close") * col("volume")).alias("traded_value"),
        )
    )
    levels = {"year": "year", "month": "month"}
    totals = roll_up(per_symbol, levels, ["bars", "volume", "traded_value"])
    return totals.select(
        "level", "year", "month", "bars", "symbols", "volume", "traded_value"
    )


def momentum_backtest(warehouse: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Rank symbols into monthly quintiles by trailing return and average their next-month growth.

    Each month contains every symbol, so ranking is distributed across tasks instead of using a
    single window partition.
    """
    month_number = F.year("month") * 12 + month("month")
    month_window = Window.partitionBy("symbol").orderBy(month_number)
    price = col("price")
    past_price = first(price).over(
        month_window.rangeBetween(-lookback_months, -lookback_months)
    )
    next_price = first(price).over(month_window.rangeBetween(1, 1))
    candidates = (
        get_priced_bars(warehouse)
        .repartition("symbol")
        .groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(max_by("adj_close", "date").alias("price"))
        .withColumns({"past": price / past_price, "next": next_price / price})
        .where(col("past").isNotNull())
    )
    quintile = expr("1 + (5 * rank) DIV group_size").cast("int")
    return (
        rank_in_large_groups(candidates, ["month"], ["past", "symbol"])
        .groupBy("month", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("symbols"),
            F.count("next").alias("followed"),
            avg("next").alias("next_growth"),
        )
    )


def return_quantiles(
    warehouse: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of all log returns per year, with a rank error of at most 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly = (
        compute_returns(warehouse)
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.count("*").alias("return_count"),
            percentile_approx("log_return", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    exploded = yearly.select(
        "year", "return_count", inline(arrays_zip("percent", "estimate"))
    )
    return exploded.select("year", "percent", "return_count", "estimate")
