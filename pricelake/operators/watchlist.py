"""Plan how much history to fetch for each symbol, and validate watchlist entries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    trim,
    upper,
    when,
)

from pricelake.functions.times import date_literal, cast_to_date, get_period_base_date
from pricelake.operators.corporate_actions import (
    get_splits_and_dividends,
    resolve_rename_chains,
)
from pricelake.operators.landing import DEFAULT_PERIOD
from pricelake.operators.warehouse import filter_through_date, get_high_watermarks

# Request periods available for an incremental fetch, shortest first.
INCREMENTAL_PERIODS = ("5d", "1mo", "3mo", "1y")


def build_fetch_plan(
    symbols: DataFrame,
    warehouse: DataFrame,
    actions: DataFrame,
    as_of: date,
    periods: Sequence[str] = INCREMENTAL_PERIODS,
) -> DataFrame:
    """Return the shortest `period` that updates each symbol through `as_of`, and the `reason`.

    An incremental fetch (`top_up`) overlaps the last stored day, whose bar may since have been
    corrected. A full refresh is needed if the symbol is `new`, `far_behind` or `restated`, meaning
    that a split or dividend since its last load has changed all its adjusted closes.
    """
    latest_actions = (
        filter_through_date(get_splits_and_dividends(actions), as_of)
        .groupBy(col("symbol").alias("ticker"))
        .agg(F.max("date").alias("last_notice"))
    )
    candidate_periods = [
        when(
            col("last_date") > date_literal(get_period_base_date(period, as_of)), period
        )
        for period in periods
    ]
    shortest_period = coalesce(*candidate_periods)
    reason = (
        when(col("last_date").isNull(), "new")
        .when(col("last_notice") >= cast_to_date("last_load"), "restated")
        .when(shortest_period.isNull(), "far_behind")
        .otherwise("top_up")
    )
    period = when(reason == "top_up", shortest_period).otherwise(DEFAULT_PERIOD)
    return (
        symbols.join(get_high_watermarks(warehouse, as_of), "ticker", "left")
        .join(latest_actions, "ticker", "left")
        .select("ticker", "last_date", reason.alias("reason"), period.alias("period"))
    )


def audit_watchlist(
    watchlist: DataFrame, provider_bars: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return suspect tickers, each with its first matching `finding` and an optional `suggestion`.

    A ticker is `renamed` if a rename chain resolves it to another ticker. If the provider has no
    bars for it, it is `misspelt` when its trimmed, uppercased form has bars, and `unknown`
    otherwise. Any other ticker is `repeated` if it is listed more than once.
    """
    ticker_counts = watchlist.where(col("ticker").isNotNull()).groupBy("ticker").count()
    provider_tickers = provider_bars.select(
        "ticker", lit(True).alias("served")
    ).distinct()
    renames = resolve_rename_chains(actions).select(col("node").alias("ticker"), "end")
    spellings = ticker_counts.select(
        "ticker",
        "count",
        explode(array("ticker", upper(trim("ticker")))).alias("spelling"),
    ).join(provider_tickers.withColumnRenamed("ticker", "spelling"), "spelling", "left")
    matched = when(col("served"), col("spelling"))
    ticker_status = (
        spellings.groupBy("ticker", col("count").alias("entries"))
        .agg(
            bool_or(matched == col("ticker")).alias("served"),
            F.max(matched).alias("spelling"),
        )
        .join(renames, "ticker", "left")
    )
    finding = (
        when(col("end").isNotNull(), "renamed")
        .when(col("served").isNull(), "unknown")
        .when(~col("served"), "misspelt")
        .when(col("entries") > 1, "repeated")
    )
    suggestion = coalesce("end", when(~col("served"), col("spelling")))
    return ticker_status.select(
        "ticker", "entries", finding.alias("finding"), suggestion.alias("suggestion")
    ).where(col("finding").isNotNull())
