"""Rollup aggregation with subtotals and a grand total."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, grouping, lit, when


def roll_up(
    per_symbol_df: DataFrame, levels: Mapping[str, str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum `sum_cols` and count distinct `symbols` at each rollup `level`, including level `all`.

    `levels` maps each grouping column, from coarsest to finest, to the name of the level at which
    it is the finest key. The grand total row is returned even for empty input.
    """
    group_cols = list(levels)
    zero_row_df = per_symbol_df.sparkSession.range(1).select(
        *[lit(0).alias(name) for name in sum_cols]
    )
    level = coalesce(
        *[when(grouping(key) == 0, levels[key]) for key in reversed(group_cols)],
        lit("all"),
    )
    return (
        per_symbol_df.unionByName(zero_row_df, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            count_distinct("symbol").alias("symbols"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .where((col("level") == "all") | (col("symbols") > 0))
    )
