"""Rank first-published bars by anomaly score and compare them with later provider corrections.

A genuine price move persists, whereas a bad print reverts as abruptly as it appeared. The price
path runs from the previous close through the open and close to the next open. Each type of bad
print is a deviation from that path: of the whole bar, its open or close, or its high or low. The
model estimates the typical size of these returns from each symbol's own history.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    struct,
    when,
)

from pricelake.functions.prices import is_price
from pricelake.functions.times import cast_to_date
from pricelake.operators.corporate_actions import with_split_factor
from pricelake.operators.series import symbol_date_window
from pricelake.operators.skew import rank_in_large_groups
from pricelake.schemas import BAR_KEY, PRICES
from pricelake.session import checkpoint

# Floor and cap for estimating a symbol's typical absolute return. The floor dampens scores for flat
# or rounded prices, and the cap stops a bad print from inflating its own baseline.
TYPICAL_RETURN_BOUNDS = (0.002, 0.06)
# Repeating an earlier day's OHLC is rarely a coincidence, so a smaller deviation is enough to flag it.
REPEAT_FACTOR = 3.0
# A symbol's first and last bars have one neighbour, so a genuine move looks like a bad print there.
ONE_SIDED_FACTOR = 0.3
TOLERANCE = 0.01


def has_valid_ohlc() -> Column:
    """Check that a bar's prices are finite and positive, with open and close within [low, high]."""
    range_checks = [
        col(name).between(col("low"), col("high")) for name in ("open", "close")
    ]
    return reduce(and_, [*map(is_price, PRICES), *range_checks])


def score_first_prints(prints_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return distinct valid bars with `score`, the largest deviation relative to typical returns."""
    valid_df = prints_df.where(has_valid_ohlc()).select(*BAR_KEY, *PRICES)
    bars_df = with_split_factor(valid_df.distinct(), actions_df)
    log_open, log_high, log_low, log_close = (log(name) for name in PRICES)
    raw_gap = log_open - lag(log_close).over(symbol_date_window())
    adjusted_gap = raw_gap + log(
        lag("factor").over(symbol_date_window()) / col("factor")
    )
    same_ohlc_window = Window.partitionBy("symbol", *PRICES).orderBy("date")
    returns_df = bars_df.withColumns(
        {
            # Use the smaller gap, so neither a split nor a misdated split record looks like a jump.
            "gap": when(F.abs(adjusted_gap) < F.abs(raw_gap), adjusted_gap).otherwise(
                raw_gap
            ),
            "body": log_close - log_open,
            "wick": greatest(
                log_high - greatest(log_open, log_close),
                least(log_open, log_close) - log_low,
            ),
            "repeated": row_number().over(same_ohlc_window) > 1,
        }
    ).withColumn("next_gap", lead("gap").over(symbol_date_window()))

    gap = col("gap")
    body = col("body")
    next_gap = col("next_gap")
    one_sided_gap = when(
        gap.isNull() | next_gap.isNull(), F.abs(coalesce(gap, next_gap))
    )
    bar_deviation = coalesce(
        one_sided_gap * ONE_SIDED_FACTOR, _reversal_magnitude(gap, next_gap)
    )
    open_close_deviations = [
        when(
            col(name).isin(col("low"), col("high")),
            _reversal_magnitude(body, adjacent_gap),
        )
        for name, adjacent_gap in (("open", gap), ("close", next_gap))
    ]
    repeat_factor = when(col("repeated"), REPEAT_FACTOR).otherwise(1.0)
    score = greatest(
        greatest(bar_deviation * repeat_factor, *open_close_deviations)
        / _typical_abs_return("gap"),
        col("wick") / _typical_abs_return("wick"),
    )
    return returns_df.select(*BAR_KEY, *PRICES, score.alias("score"))


def rank_against_corrections(
    scored_df: DataFrame, provider_bars: DataFrame
) -> DataFrame:
    """Add a 1-based `rank` by score and a `corrected` flag for bars the provider has since revised.

    A bar is corrected if every valid provider version timestamped at midnight on that date differs
    in at least one price by more than the relative `TOLERANCE`. The flag is null if there is no
    such version.
    """
    scored_df = checkpoint(scored_df)
    current_df = provider_bars.where(
        has_valid_ohlc() & (col("bar_ts") == cast_to_date("bar_ts"))
    ).select(
        col("ticker").alias("symbol"),
        cast_to_date("bar_ts").alias("date"),
        struct(*PRICES).alias("now"),
    )
    current_prices = col("now")
    differs = reduce(
        or_,
        [
            F.abs(col(p) - current_prices[p]) > TOLERANCE * current_prices[p]
            for p in PRICES
        ],
    )
    flagged_df = (
        scored_df.join(current_df.distinct(), list(BAR_KEY), "left")
        .groupBy(*BAR_KEY, "score")
        .agg(bool_and(differs).alias("corrected"))
    )
    ranked_df = rank_in_large_groups(
        checkpoint(flagged_df), [], [desc("score"), *BAR_KEY]
    )
    return ranked_df.select(
        *BAR_KEY, "score", (col("rank") + 1).alias("rank"), "corrected"
    )


def _reversal_magnitude(return_a: Column, return_b: Column) -> Column:
    """Return the smaller absolute return if the two have opposite signs, otherwise 0."""
    return when(
        return_a * return_b < 0, least(F.abs(return_a), F.abs(return_b))
    ).otherwise(0.0)


def _typical_abs_return(column: str) -> Column:
    floor, cap = TYPICAL_RETURN_BOUNDS
    clipped_return = when(F.abs(column) > cap, cap).otherwise(F.abs(column))
    return floor + coalesce(
        avg(clipped_return).over(Window.partitionBy("symbol")), lit(0.0)
    )
