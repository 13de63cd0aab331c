"""Feature engineering helpers shared by the models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lag,
    least,
    lit,
    log1p,
    row_number,
)

from pricelake.operators.series import symbol_date_window


def log_volume() -> Column:
    return log1p(greatest("volume", lit(0)))


def with_trailing_means(
    df: DataFrame, mean_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add `history` (the row number per symbol) and a trailing mean for each of `mean_specs`.

    `mean_specs` maps each output name to (source column, window size in rows). Means are computed
    as differences of cumulative sums, so the cost is independent of the window size. This is only
    precise enough for values of limited magnitude, such as clipped returns and logarithms.
    """
    totals = {
        f"_total_{column}": F.sum(column).over(symbol_date_window())
        for column, _ in mean_specs.values()
    }
    cumulative_df = df.withColumns(
        {**totals, "history": row_number().over(symbol_date_window())}
    )

    def trailing_mean(column: str, window_size: int) -> Column:
        total = col(f"_total_{column}")
        lagged_total = lag(total, window_size, 0.0).over(symbol_date_window())
        return (total - lagged_total) / least("history", lit(window_size))

    return cumulative_df.withColumns(
        {name: trailing_mean(*spec) for name, spec in mean_specs.items()}
    ).drop(*totals)


def feature_vector(columns: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*columns)).alias("features")


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Build a linear model as a native column expression, so it runs in whole-stage codegen."""
    terms = (
        col(name) * float(weight) for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
