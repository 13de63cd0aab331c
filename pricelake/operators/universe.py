"""Select and filter by the symbol universe, the set of symbols that a job processes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.operators.skew import skew_aware_join

MAX_LISTED_SYMBOLS = 1000


class EmptyInputError(ValueError):
    """Raised when a job's input is empty, which usually indicates an upstream error."""


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers, without normalizing case or whitespace."""
    return watchlist.select("ticker").dropna().distinct()


def require_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's distinct tickers, raising `EmptyInputError` if there are none."""
    if watchlist.select("ticker").dropna().isEmpty():
        raise EmptyInputError("the watchlist names no ticker")
    return get_watchlist_symbols(watchlist)


def filter_universe(
    df: DataFrame, symbols: DataFrame, column: str = "ticker"
) -> DataFrame:
    """Keep the rows whose `column` matches one of the distinct tickers in `symbols`.

    A short list becomes an `isin` filter, which can be pushed down to skip most of the table.
    A long list uses a semi join.
    """
    universe = symbols.select(col("ticker").alias(column))
    tickers = [ticker for (ticker,) in universe.limit(MAX_LISTED_SYMBOLS + 1).collect()]
    if len(tickers) <= MAX_LISTED_SYMBOLS:
        return df.where(col(column).isin(tickers))
    return skew_aware_join(df, universe, [column], "left_semi").select(*df.columns)
