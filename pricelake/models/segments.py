"""Cluster symbols by volatility, liquidity and price."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from pricelake.functions.prices import has_multiple_values
from pricelake.functions.times import DateRange
from pricelake.models.features import feature_vector
from pricelake.operators.series import clipped_return, compute_returns_in_range
from pricelake.session import checkpoint

CLUSTER_FEATURES = ("move", "log_volume", "log_price")
MIN_RETURNS = 20


def compute_symbol_features(warehouse: DataFrame, year: int) -> DataFrame:
    """Compute the mean absolute return, log mean volume and log mean price per symbol.

    Symbols with fewer than `MIN_RETURNS` returns in `year` are excluded.
    """
    return (
        compute_returns_in_range(warehouse, DateRange.year(year), "volume")
        .groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            avg(F.abs(clipped_return())).alias("move"),
            log1p(avg(greatest("volume", lit(0)))).alias("log_volume"),
            log(avg("adj_close")).alias("log_price"),
        )
        .where(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def cluster_symbols(
    warehouse: DataFrame, year: int, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a k-means `cluster` to the output of `compute_symbol_features`.

    Features are scaled to unit variance so that they carry equal weight.
    """
    features_df = checkpoint(compute_symbol_features(warehouse, year))
    scales = features_df.agg(
        *[
            when(has_multiple_values(name), stddev_pop(name))
            for name in CLUSTER_FEATURES
        ]
    ).first()
    if not any(scales):
        return features_df.withColumn("cluster", lit(0))
    scaled_cols = [
        col(name) / (scale or 1.0)
        for name, scale in zip(CLUSTER_FEATURES, scales, strict=True)
    ]
    vectors_df = features_df.select("*", feature_vector(scaled_cols))
    model = KMeans(
        k=num_clusters, maxIter=20, tol=0.01, seed=seed, predictionCol="cluster"
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")
