"""Return similarity between symbols: correlated groups and first principal component loadings.

Each symbol's returns over a date range form a mean-centred unit vector, so the dot product of two
vectors is their correlation. Identical series are deduplicated first. The similarity search then
runs in tiles (see `tiles`), each of which emits only a few rows per symbol.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    any_value,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sha2,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from pricelake.functions.prices import clip
from pricelake.functions.times import DateRange
from pricelake.operators.graphs import connected_components
from pricelake.operators.series import clipped_return, compute_returns_in_range
from pricelake.operators.skew import skew_aware_join
from pricelake.operators.tiles import (
    compare_within_distance,
    dot,
    stack_vectors,
    sum_over_batches,
    total,
)
from pricelake.operators.trading_calendar import list_trading_days, filter_trading_days
from pricelake.session import checkpoint

ROUNDING_MARGIN = 1e-6

_ROW_BATCH_SIZE = 1024


def build_return_vectors(
    warehouse: DataFrame,
    calendar: DataFrame,
    date_range: DateRange,
    min_returns: int = 40,
) -> DataFrame:
    """Build a unit `vector` of clipped, centred returns per symbol; `length` is its original norm.

    Vectors have one element per trading day, and missing returns are filled with zero. Symbols with
    fewer than `min_returns` returns, or with a constant series, are dropped.
    """
    dates = [day.isoformat() for day in list_trading_days(calendar, date_range)]
    returns_df = filter_trading_days(
        compute_returns_in_range(warehouse, date_range), calendar
    )
    map_entry = struct("date", clipped_return())
    date_array = lit(dates).cast("array<date>")
    dense_returns = transform(
        date_array, lambda day: coalesce(try_element_at("by_day", day), lit(0.0))
    )
    return (
        returns_df.groupBy("symbol")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
        .where(size("by_day") >= min_returns)
        .select("symbol", dense_returns.alias("series"))
        .where(array_min("series") < array_max("series"))
        .withColumn("mean", total(col("series")) / size("series"))
        .withColumn("centred", transform("series", lambda x: x - col("mean")))
        .withColumn("length", sqrt(dot(col("centred"), col("centred"))))
        .withColumn("vector", transform("centred", lambda x: x / col("length")))
        .select("symbol", "vector", "length")
    )


def compute_first_factor_loadings(vectors_df: DataFrame) -> DataFrame:
    """Compute each symbol's first principal component `loading` and `explained` variance ratio.

    The component's sign is chosen so that the loadings have a positive sum.
    """
    return _with_first_component_alignment(checkpoint(vectors_df)).select(
        "symbol",
        (col("alignment") * col("length")).alias("loading"),
        (col("alignment") ** 2).alias("explained"),
    )


def _with_first_component_alignment(vectors_df: DataFrame) -> DataFrame:
    """Add `alignment`, each vector's correlation with the first principal component.

    Tasks accumulate a days-by-days Gram matrix, whose size is independent of the number of symbols.
    """

    def compute_moments(batch: pd.DataFrame) -> np.ndarray:
        centred = stack_vectors(batch) * batch["length"].to_numpy()[:, None]
        # Append a row of per-day sums, used to choose the sign of the component.
        return np.vstack([centred.T @ centred, centred.sum(axis=0)])

    flat_moments = sum_over_batches(vectors_df, compute_moments)
    component = []
    if flat_moments.size:
        moments = flat_moments.reshape(-1, math.isqrt(flat_moments.size))
        top_eigenvector = np.linalg.eigh(moments[:-1]).eigenvectors[:, -1]
        component = (
            top_eigenvector if top_eigenvector @ moments[-1] >= 0 else -top_eigenvector
        ).tolist()
    alignment = dot(col("vector"), lit(component).cast("array<double>"))
    return vectors_df.withColumn("alignment", alignment)


def _spanning_edges(
    symbols: np.ndarray,
    matrix: np.ndarray,
    others: np.ndarray,
    theirs: np.ndarray,
    threshold: float,
) -> pd.DataFrame:
    """Run union-find on a tile and return an edge from each non-root symbol to its root.

    The root is the smallest symbol in a connected component. `matrix` holds the vectors for
    `symbols`, and `theirs` holds the vectors for `others`.
    """
    codes, unique_symbols = pd.factorize(np.concatenate([symbols, others]), sort=True)
    root = np.arange(len(unique_symbols))
    for start in range(0, len(matrix), _ROW_BATCH_SIZE):
        row_idx, col_idx = np.nonzero(
            matrix[start : start + _ROW_BATCH_SIZE] @ theirs.T >= threshold
        )
        left = codes[start + row_idx]
        right = codes[len(symbols) + col_idx]
        while (needs_union := root[left] != root[right]).any():
            left = root[left[needs_union]]
            right = root[right[needs_union]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    is_non_root = root != np.arange(len(unique_symbols))
    return pd.DataFrame(
        {"a": unique_symbols[is_non_root], "b": unique_symbols[root[is_non_root]]}
    )


def _build_correlation_edges(vectors_df: DataFrame, threshold: float) -> DataFrame:
    """Build edges `a`-`b` that span the connected components of correlations >= `threshold`.

    Candidate pairs are pruned by their angle to the market factor. The pruning is lossless: by the
    triangle inequality, those angles differ by no more than the angle between the two vectors. It
    prunes little when returns are noise, in which case the cost is quadratic in the symbol count.
    """
    angle = acos(clip(col("alignment"), 1.0)).alias("position")
    angles_df = _with_first_component_alignment(vectors_df).select(
        "symbol", "vector", angle
    )
    kernel = partial(_spanning_edges, threshold=threshold)
    max_angle = math.acos(threshold) + ROUNDING_MARGIN
    return compare_within_distance(angles_df, max_angle, kernel, "a string, b string")


def find_correlated_groups(vectors_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= `threshold`.

    Each symbol is labelled with its group's smallest symbol and size. Identical series are
    deduplicated before the search and represented by their smallest symbol.
    """
    vectors_df = checkpoint(
        vectors_df.withColumn("digest", sha2(col("vector").cast("string"), 256))
    )
    deduped_df = vectors_df.groupBy("digest").agg(
        F.min("symbol").alias("symbol"),
        any_value("vector").alias("vector"),
        count("*").alias("copies"),
    )
    deduped_df = checkpoint(deduped_df.withColumn("length", lit(1.0)))
    components_df = connected_components(
        _build_correlation_edges(deduped_df, threshold)
    ).toDF("symbol", "root")
    groups_df = deduped_df.join(components_df, "symbol", "left").select(
        "digest", "copies", coalesce("root", "symbol").alias("group_symbol")
    )
    sizes_df = groups_df.groupBy("group_symbol").agg(
        F.sum("copies").alias("group_size")
    )
    groups_with_size_df = skew_aware_join(
        groups_df, sizes_df, ["group_symbol"], "inner"
    )
    return skew_aware_join(vectors_df, groups_with_size_df, ["digest"], "inner").select(
        "symbol", "group_symbol", "group_size"
    )
