"""Predicates and basic statistics for price columns.

Spark orders NaN above infinity, so a plain `price > 0` filter would accept both.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    get,
    isnan,
    lit,
    nanvl,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(name) < math.inf


def is_price(name: str) -> Column:
    """Check that a value is finite and positive. Both bounds support Parquet predicate pushdown."""
    return (col(name) > 0) & (col(name) < math.inf)


def is_missing(name: str) -> Column:
    """Check whether a floating-point value is null or NaN."""
    return col(name).isNull() | isnan(name)


def nan_as_null(name: str) -> Column:
    return nanvl(name, lit(None).cast("double"))


def clip(value: Column, limit: float) -> Column:
    """Clamp `value` to the range [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values."""
    return F.min(name) < F.max(name)


def safe_corr(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant.

    Spark's built-in `corr` fails on a constant column in ANSI mode.
    """
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), stddev_product),
    )


def sorted_array_median(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty array."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1)).cast("double")
    upper = get(values, shiftright(size, 1)).cast("double")
    return (lower + upper) / 2
