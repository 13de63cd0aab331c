"""Pairwise comparison of unit vectors without materializing a row per pair.

The work is split into tiles of bounded size, each computed as a matrix product. Input rows have
`symbol` and `vector` columns.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from pricelake.operators.skew import skew_aware_join, rank_in_large_groups
from pricelake.session import checkpoint

TILE_MEMBERS = 2048
TILE_VISITORS = 4096
BLOCK_SYMBOLS = 4096

_BLOCK_SCHEMA = (
    "block long, low double, high double, symbols array<string>, matrix binary"
)

Kernel = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
BlockKernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(zip_with(left, right, lambda x, y: x * y))


def stack_vectors(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy())


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Return the flattened element-wise sum of `batch_fn(batch)` over all batches of `rows`.

    `batch_fn` must return an array of the same size for every batch.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = sum(batch_fn(batch).ravel() for batch in batches)
        if np.ndim(partial_sum):
            yield pd.DataFrame(
                {"entry": np.arange(partial_sum.size), "value": partial_sum}
            )

    sums_df = (
        rows.mapInPandas(sum_partition, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    return sums_df.toArrow().sort_by("entry")["sum(value)"].to_numpy()


def compare_within_distance(
    vectors_df: DataFrame, max_distance: float, kernel: BlockKernel, schema: str
) -> DataFrame:
    """Apply `kernel` to block pairs covering all vectors within `max_distance` by `position`.

    Vectors are sorted by position and packed into blocks, each shuffled as a single row. The kernel
    receives the symbols and matrix of each block in a pair; blocks are also paired with themselves.
    """

    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        block_metadata = [
            rows["block"].iloc[0],
            rows["position"].min(),
            rows["position"].max(),
        ]
        return pd.DataFrame(
            [[*block_metadata, rows["symbol"].tolist(), stack_vectors(rows).tobytes()]]
        )

    def compare_blocks(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        kernel_args = []
        for symbols, matrix in zip(
            pair_pdf["symbols"].iloc[[0, -1]], pair_pdf["matrix"].iloc[[0, -1]]
        ):
            kernel_args += [
                np.array(symbols),
                np.frombuffer(matrix).reshape(len(symbols), -1),
            ]
        return kernel(*kernel_args)

    ranked_df = rank_in_large_groups(vectors_df, [], ["position", "symbol"])
    bucketed_df = ranked_df.withColumn("block", floor(col("rank") / BLOCK_SYMBOLS))
    blocks_df = checkpoint(
        bucketed_df.groupBy("block").applyInPandas(pack_block, _BLOCK_SCHEMA)
    )
    second_block = explode(sequence("block", lit(blocks_df.count() - 1))).alias(
        "second"
    )
    pairs_df = (
        blocks_df.select(col("block").alias("first"), "high", second_block)
        .join(blocks_df.select(col("block").alias("second"), "low"), "second")
        .where(col("low") - col("high") <= max_distance)
        .select("first", "second", explode(array_distinct(array("first", "second"))))
    )
    paired_blocks_df = pairs_df.toDF("first", "second", "block").join(
        blocks_df, "block"
    )
    return paired_blocks_df.groupBy("first", "second").applyInPandas(
        compare_blocks, schema
    )


def compare_in_tiles(
    members_df: DataFrame, queries_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel(members, queries)` per tile, comparing each query to each cell member once.

    Both sides of a cell are hash-partitioned into blocks, and every block is paired with every
    block on the other side. A skewed cell produces more tiles rather than larger ones.
    """

    def count_blocks(rows: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(count("*") / block_size).cast("int").alias(output_col)
        )

    row_counts_df = count_blocks(members_df, TILE_MEMBERS, "rows")
    column_counts_df = count_blocks(queries_df, TILE_VISITORS, "columns")
    grid_shape_df = checkpoint(row_counts_df.join(column_counts_df, "cell"))

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        # Both sides may share a source DataFrame; re-alias to avoid ambiguous columns in the cogroup.
        return skew_aware_join(rows, grid_shape_df, ["cell"], "inner").select(
            *[col(name).alias(name) for name in ("symbol", "vector", "cell")],
            pmod(xxhash64("symbol"), col(hash_axis)).cast("int").alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        )

    def compare_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if left.empty or right.empty else kernel(left, right)

    tile_key = ("cell", "rows", "columns")
    return (
        assign_tiles(members_df, "rows", "columns")
        .groupBy(*tile_key)
        .cogroup(assign_tiles(queries_df, "columns", "rows").groupBy(*tile_key))
        .applyInPandas(compare_tile, schema)
    )
