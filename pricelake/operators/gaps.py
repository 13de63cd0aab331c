"""Detect gaps in stored histories, derive backfill request ranges and select bars to fill them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    row_number,
    sequence,
    when,
)

from pricelake.functions.times import cast_to_date
from pricelake.operators.curation import drop_incomplete
from pricelake.operators.series import symbol_date_window
from pricelake.operators.trading_calendar import join_calendar, number_trading_days
from pricelake.schemas import BAR_KEY, BAR_VALUES

REQUEST_KEY = ["symbol", "first_day", "last_day"]


def find_missing_bars(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each trading `date` missing for a `symbol` between two of its stored dates.

    Stored dates on non-trading days also count as boundaries. `first_day` and `last_day` are the
    bounds of each run of consecutive missing trading days.
    """
    stored_keys = warehouse.select(*BAR_KEY).distinct()
    date_pairs = stored_keys.withColumn("next", lead("date").over(symbol_date_window()))
    gap_dates = explode(sequence(date_add("date", 1), date_sub("next", 1))).alias(
        "date"
    )
    missing_calendar_days = date_pairs.where(datediff("next", "date") > 1).select(
        "symbol", gap_dates
    )
    missing_trading_days = join_calendar(
        missing_calendar_days, number_trading_days(calendar), col("date")
    )
    gaps = missing_trading_days.withColumn(
        "stretch", col("day_number") - row_number().over(symbol_date_window())
    )
    gap_window = Window.partitionBy("symbol", "stretch")
    return gaps.select(
        *BAR_KEY,
        F.min("date").over(gap_window).alias("first_day"),
        F.max("date").over(gap_window).alias("last_day"),
    )


def select_gap_fill_bars(responses: DataFrame, missing: DataFrame) -> DataFrame:
    """Select one valid bar from the provider's responses for each `missing` day, where available.

    The earliest bar of the day is kept because later rows are snapshots. Ties go to the greatest
    bar values.
    """
    bars = responses.withColumns(
        {"symbol": col("ticker"), "date": cast_to_date("bar_ts")}
    )
    dedup_window = Window.partitionBy(*BAR_KEY).orderBy(
        "bar_ts", *map(desc, BAR_VALUES)
    )
    ranked = drop_incomplete(bars).withColumn("_place", row_number().over(dedup_window))
    deduped = ranked.where(col("_place") == 1).select(*BAR_KEY, *BAR_VALUES, "ticker")
    return deduped.join(missing, list(BAR_KEY), "left_semi")


def classify_repair_outcomes(
    missing: DataFrame, responses: DataFrame, filled: DataFrame
) -> DataFrame:
    """Return each missing day's `outcome` (failed, unavailable or filled) and any filled values."""
    errors = responses.where(col("error").isNotNull()).withColumnRenamed(
        "ticker", "symbol"
    )
    joined = missing.join(
        errors.select(*REQUEST_KEY, "error"), REQUEST_KEY, "left"
    ).join(filled.select(*BAR_KEY, *BAR_VALUES), list(BAR_KEY), "left")
    outcome = (
        when(col("error").isNotNull(), "failed")
        .when(col("close").isNotNull(), "filled")
        .otherwise("unavailable")
    )
    return joined.select(*BAR_KEY, outcome.alias("outcome"), *BAR_VALUES)
