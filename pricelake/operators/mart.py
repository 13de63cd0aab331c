"""Star schema for dashboards: symbol and date dimensions, and one fact row per current bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dayofmonth, lit, month, quarter, year

from pricelake.operators.skew import rank_in_large_groups
from pricelake.operators.universe import get_watchlist_symbols
from pricelake.operators.warehouse import current_bars
from pricelake.schemas import BAR_VALUES


def date_key() -> Column:
    return year("date") * 10_000 + month("date") * 100 + dayofmonth("date")


def build_symbol_dimension(
    warehouse: DataFrame, watchlist: DataFrame, existing_dim: DataFrame
) -> DataFrame:
    """Build one row per symbol in the warehouse, the watchlist or `existing_dim`.

    Surrogate keys are stable, and new symbols get the next keys in alphabetical order. A symbol
    that is no longer in the sources keeps its row, so its key is never reused.
    """
    date_bounds = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    watched = (
        get_watchlist_symbols(watchlist).toDF("symbol").withColumn("watched", lit(True))
    )
    symbols = (
        warehouse.groupBy("symbol")
        .agg(*date_bounds)
        .join(watched, "symbol", "full")
        .join(existing_dim.select("symbol", "symbol_key"), "symbol", "full")
        .fillna({"watched": False})
    )
    max_key = existing_dim.agg(F.max("symbol_key")).first()[0] or 0
    is_new = col("symbol_key").isNull()
    ranked = rank_in_large_groups(symbols.where(is_new), [], ["symbol"])
    new_symbols = ranked.withColumn("symbol_key", col("rank") + max_key + 1)
    return symbols.where(~is_new).unionByName(new_symbols.select(*symbols.columns))


def build_date_dimension(warehouse: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one row per date in the warehouse or the trading calendar."""
    warehouse_dates = warehouse.select("date", lit(False).alias("trading_day"))
    by_date = warehouse_dates.union(calendar.select("trade_date", lit(True))).groupBy(
        "date"
    )
    return by_date.agg(F.max("trading_day").alias("trading_day")).withColumns(
        {"date_key": date_key(), "year": year("date"), "quarter": quarter("date")}
    )


def build_bar_facts(warehouse: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build the fact table of current bars, keyed by `symbol_key` and `date_key`.

    Bars are already deduplicated to one row per symbol and date, so the join is not skewed.
    """
    joined = current_bars(warehouse, *BAR_VALUES).join(symbols, "symbol", "left")
    return joined.select("symbol_key", date_key().alias("date_key"), *BAR_VALUES)


def join_star_schema(
    facts: DataFrame, symbols: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join facts to both dimensions. `dates` has at most one row per day, so it is broadcast."""
    return (
        facts.join(symbols, "symbol_key")
        .join(broadcast(dates), "date_key")
        .select(
            *["symbol", "date", "symbol_key", "watched", "first_date", "last_date"],
            *["date_key", "year", "quarter", "trading_day", *BAR_VALUES],
        )
    )
