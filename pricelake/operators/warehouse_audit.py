"""Warehouse data quality checks: duplicates, invalid prices, gaps, freshness and reconciliation."""

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
    year,
)

from pricelake.functions.prices import is_finite, nan_as_null, has_multiple_values
from pricelake.operators.curation import one_bar_per_day, extract_valid_bars
from pricelake.operators.trading_calendar import (
    join_calendar,
    number_trading_days,
    with_days_behind,
)
from pricelake.operators.warehouse import current_bars, get_high_watermarks
from pricelake.schemas import BAR_KEY, BAR_VALUES, PRICES


def audit_duplicates(warehouse: DataFrame) -> DataFrame:
    """Count rows, dates and runs per symbol, plus the dates with conflicting or stale duplicates.

    A date is stale if its most recent insert came from an older load than one already stored.
    """
    partly_null = count("adj_close").between(1, count("*") - 1)
    per_date = warehouse.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        reduce(
            or_, [has_multiple_values(name) for name in BAR_VALUES], partly_null
        ).alias("conflicting"),
        (max_by("load_timestamp", "inserted_at") < F.max("load_timestamp")).alias(
            "stale"
        ),
    )
    per_symbol = per_date.groupBy("symbol").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("dates"),
        F.max("copies").alias("max_copies"),
        count_if("conflicting").alias("conflicting_dates"),
        count_if("stale").alias("stale_dates"),
    )
    run_counts = warehouse.groupBy("symbol").agg(
        count_distinct("inserted_at").alias("runs")
    )
    return per_symbol.join(run_counts, "symbol").select(
        "symbol",
        "stored_rows",
        "dates",
        "runs",
        "max_copies",
        "conflicting_dates",
        "stale_dates",
    )


def reconcile(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare the latest raw bars with the warehouse, counting dates per symbol and outcome."""

    def select_comparison_cols(bars: DataFrame, name: str) -> DataFrame:
        ohlcv = struct(*PRICES, "volume").alias(name)
        return bars.select(
            *BAR_KEY, ohlcv, nan_as_null("adj_close").alias(f"{name}_adj")
        )

    raw_bars = select_comparison_cols(one_bar_per_day(extract_valid_bars(raw)), "raw")
    warehouse_bars = select_comparison_cols(
        current_bars(warehouse, *BAR_VALUES), "stored"
    )
    outcome = (
        when(col("stored").isNull(), "raw_only")
        .when(col("raw").isNull(), "warehouse_only")
        .when(col("raw") != col("stored"), "bar_differs")
        .when(~col("raw_adj").eqNullSafe(col("stored_adj")), "adj_differs")
        .otherwise("agreeing")
    )
    outcomes = ("raw_only", "warehouse_only", "bar_differs", "adj_differs", "agreeing")
    return (
        raw_bars.join(warehouse_bars, list(BAR_KEY), "full")
        .groupBy("symbol")
        .agg(*[count_if(outcome == name).alias(name) for name in outcomes])
    )


def build_validation_rules() -> dict[str, Column]:
    """Map rule names to violation conditions. Non-finite bars skip the other price rules."""
    high, low = col("high"), col("low")
    all_finite = reduce(and_, [is_finite(name) for name in PRICES])
    has_valid_range = all_finite & (high >= low)
    return {
        "not_finite": ~all_finite,
        "not_positive": all_finite & (least(*PRICES) <= 0),
        "high_below_low": all_finite & (high < low),
        "open_outside_range": has_valid_range & ~col("open").between(low, high),
        "close_outside_range": has_valid_range & ~col("close").between(low, high),
        "negative_volume": col("volume") < 0,
    }


def find_rule_violations(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per current bar and violated `rule`, including bars on non-trading days."""
    rules = {**build_validation_rules(), "closed_day": col("trade_date").isNull()}
    bars = current_bars(warehouse, *PRICES, "volume", "load_timestamp")
    violations = array(*[when(condition, name) for name, condition in rules.items()])
    return (
        join_calendar(bars, calendar, col("date"), "left")
        .select(*BAR_KEY, explode(violations).alias("rule"), "load_timestamp")
        .where(col("rule").isNotNull())
    )


def find_date_gaps(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each range of missing trading days between two of a symbol's stored dates."""
    bar_keys = warehouse.select(*BAR_KEY).distinct()
    symbol_window = Window.partitionBy("symbol").orderBy("day_number")
    gap_length = col("day_number") - lag("day_number").over(symbol_window) - 1
    return (
        join_calendar(bar_keys, number_trading_days(calendar), col("date"))
        .select(
            "symbol",
            lag("next_day").over(symbol_window).alias("gap_start"),
            col("previous_day").alias("gap_end"),
            gap_length.cast("long").alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )


def check_freshness(
    symbols: DataFrame, warehouse: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Count the trading days each symbol lags `as_of`, and label it fresh, stale or absent."""
    lag_days = col("days_behind")
    status = (
        when(lag_days.isNull(), "absent")
        .when(lag_days == 0, "fresh")
        .otherwise("stale")
    )
    watermarks = symbols.join(get_high_watermarks(warehouse, as_of), "ticker", "left")
    return with_days_behind(watermarks, calendar, "last_date", as_of).withColumn(
        "status", status
    )


def stratified_sample(
    warehouse: DataFrame, per_year: int = 3, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `per_year` current bars for each symbol and year.

    Bars are ordered by a seeded hash of their key, so the sample is deterministic and duplicates
    do not increase a bar's selection probability.
    """
    stratum = Window.partitionBy("symbol", "year")
    hash_window = stratum.orderBy(xxhash64(lit(seed), *BAR_KEY), "date")
    return (
        current_bars(warehouse, "close", "volume")
        .withColumn("year", year("date"))
        .withColumns(
            {
                "stratum_size": count("*").over(stratum),
                "_draw": row_number().over(hash_window),
            }
        )
        .where(col("_draw") <= per_year)
        .select("symbol", "year", "date", "close", "volume", "stratum_size")
    )
