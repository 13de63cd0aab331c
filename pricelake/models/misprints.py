"""Rank stored bars by anomaly score to detect misprints that the validation rules miss.

A bar printed ten times too high is internally consistent. It is detectable because it deviates
from the bars on both sides, whereas a real price move or a split persists. Each bar's features are
therefore its deviations from a centred rolling median. The model estimates their typical scale
per symbol and their covariance across the market.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    when,
)

from pricelake.functions.prices import is_price
from pricelake.models.features import log_volume, weighted_sum
from pricelake.operators.corporate_actions import with_split_factor
from pricelake.operators.series import symbol_date_window
from pricelake.operators.skew import rank_in_large_groups
from pricelake.operators.warehouse import current_bars
from pricelake.operators.warehouse_audit import build_validation_rules
from pricelake.schemas import BAR_KEY, BAR_VALUES, PRICES
from pricelake.session import checkpoint

# Per-feature (floor, cap) for estimating a symbol's typical deviation. The floor stabilizes symbols
# with flat or rounded prices, and the cap stops a misprint from inflating its own scale.
# Volume has wider bounds because most of its spikes are real.
TYPICAL_DEVIATION_BOUNDS = {
    "close": (0.005, 0.1),
    "open": (0.005, 0.1),
    "range": (0.005, 0.1),
    "adjustment": (0.01, 0.1),
    "volume": (0.5, 2.0),
}
# Bars with a normalized deviation above this threshold are excluded from the covariance estimate.
INLIER_THRESHOLD = 8.0
# Added to each variance to keep the covariance invertible and stop a sparse feature from dominating.
SHRINKAGE = 0.5


def _deviation_from_median(col_name: str) -> Column:
    """Subtract the centred five-bar rolling median, mirroring the window at the series boundaries."""
    value = col(col_name)
    neighbours = [
        coalesce(
            lag(value, offset).over(symbol_date_window()),
            lag(value, -offset).over(symbol_date_window()),
            value,
        )
        for offset in (-2, -1, 1, 2)
    ]
    return coalesce(value - sort_array(array(value, *neighbours))[2], lit(0.0))


def _min_by_abs(first: Column, second: Column) -> Column:
    return when(F.abs(first) <= F.abs(second), first).otherwise(second)


def compute_bar_deviations(warehouse: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute feature deviations, normalized per symbol, for current bars with valid OHLC prices.

    Deviations are computed on both unadjusted and split-adjusted prices, and the one with the
    smaller magnitude is used. This avoids false positives from a split on the latest bar or a
    corporate action with the wrong date.
    """
    bars = current_bars(warehouse, *BAR_VALUES).where(
        reduce(and_, map(is_price, PRICES))
    )
    # A flat bar with zero volume is a day without trades, not a misprinted volume.
    has_trades = (col("volume") != 0) | (col("high") != col("low"))
    log_split_factor = log("factor")
    raw_features = {
        "close": log("close"),
        "open": log("open"),
        "range": log("high") - log("low"),
        "adjustment": when(is_price("adj_close"), log("adj_close") - log("close")),
        "volume": when(has_trades, log_volume()),
    }
    split_offsets = {
        "close": -log_split_factor,
        "open": -log_split_factor,
        "adjustment": log_split_factor,
    }
    features_df = with_split_factor(bars, actions).select(
        *BAR_KEY,
        coalesce(reduce(or_, build_validation_rules().values()), lit(False)).alias(
            "breaks_rule"
        ),
        *[value.alias(name) for name, value in raw_features.items()],
        *[
            (raw_features[name] + offset).alias(f"restated_{name}")
            for name, offset in split_offsets.items()
        ],
    )
    deviations = {name: _deviation_from_median(name) for name in raw_features}
    for name in split_offsets:
        deviations[name] = _min_by_abs(
            deviations[name], _deviation_from_median(f"restated_{name}")
        )
    deviations_df = features_df.withColumns(deviations).select(
        *BAR_KEY, "breaks_rule", *deviations
    )
    scales = {
        name: floor
        + avg(least(F.abs(name), lit(cap))).over(Window.partitionBy("symbol"))
        for name, (floor, cap) in TYPICAL_DEVIATION_BOUNDS.items()
    }
    return deviations_df.withColumns(
        {name: col(name) / scale for name, scale in scales.items()}
    )


def _fit_whitening_matrix(deviations_df: DataFrame) -> np.ndarray:
    """Fit the matrix that decorrelates the inliers' deviations and equalizes their variances."""
    feature_cols = list(TYPICAL_DEVIATION_BOUNDS)
    inliers = deviations_df.where(
        reduce(and_, [F.abs(name) <= INLIER_THRESHOLD for name in feature_cols])
    )
    index_pairs = list(combinations_with_replacement(range(len(feature_cols)), 2))
    moments = inliers.agg(
        *[avg(col(feature_cols[i]) * col(feature_cols[j])) for i, j in index_pairs]
    ).first()
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return np.linalg.inv(
        np.linalg.cholesky(covariance + SHRINKAGE * np.eye(len(feature_cols)))
    )


def rank_misprints(warehouse: DataFrame, actions: DataFrame) -> DataFrame:
    """Return an anomaly `score`, 1-based `rank` and `suspect` for each bar with valid OHLC prices.

    The score is the Mahalanobis distance from the inliers, and `suspect` is the feature with the
    largest absolute deviation. Bars flagged with `breaks_rule` are scored but not ranked, since the
    validation rules already report them. The ranking targets misprints only the model can detect.
    """
    deviations_df = checkpoint(compute_bar_deviations(warehouse, actions))
    feature_cols = list(TYPICAL_DEVIATION_BOUNDS)
    squared_terms = [
        weighted_sum(feature_cols, row) ** 2
        for row in _fit_whitening_matrix(deviations_df)
    ]
    max_deviation = greatest(
        *[
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in feature_cols
        ]
    )
    scored = deviations_df.select(
        *BAR_KEY,
        sqrt(reduce(add, squared_terms)).alias("score"),
        max_deviation["name"].alias("suspect"),
        "breaks_rule",
    )
    ranked = rank_in_large_groups(scored, ["breaks_rule"], [desc("score"), *BAR_KEY])
    rank = when(~col("breaks_rule"), col("rank") + 1)
    return ranked.withColumn("rank", rank).drop("group_size")
