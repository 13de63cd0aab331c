"""Skew-resistant joins, window scans and ranking that stay parallel on hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from pricelake.session import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 50_000
MAX_SALTS = 4096
# Any key outside the top 1,000 holds at most 0.1% of the rows.
MAX_HOT_KEYS = 1000


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `lookup` with a broadcast join if the lookup is small, else a salted join.

    The lookup should have one or a few rows per join key, with string, numeric or numeric array
    columns. It is checkpointed first to estimate its size. Broadcasting avoids shuffling the facts.
    `how` is inner, left, left_semi or left_anti. See `salted_join` for `counted`.
    """
    lookup = checkpoint(lookup)
    if _size_in_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, counted)


def find_hot_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` keys with too many rows for one task, with their `count`."""
    counts_df = rows.groupBy(*keys).count().where(col("count") > ROWS_PER_SALT)
    return counts_df.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counted: DataFrame | None = None,
    always_shuffle: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys in `facts` and replicates their `lookup` rows.

    The salt is derived from the input partition ID. This distributes even identical rows and does
    not depend on row order, so it is deterministic across task retries.

    Detecting hot keys evaluates `facts` a second time. If that is expensive, pass `counted`, a
    cheaper DataFrame with similar counts per key. It affects only the salting, never the result.

    Spark may still broadcast a side that it estimates to be small, unless `always_shuffle` is set.
    """
    keys = list(keys)
    counted = facts if counted is None else counted
    salts_needed = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        find_hot_keys(counted, *keys).select(*keys, salts_needed.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1)).cast("int")
    partition_id = spark_partition_id()
    has_null_key = reduce(or_, [col(key).isNull() for key in keys])
    salt = when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    salted_df = facts.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if always_shuffle:
        replicated_df = replicated_df.hint("merge")
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _size_in_bytes(rows: DataFrame) -> int:
    string_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, StringType | BinaryType)
    ]
    byte_lengths = [coalesce(octet_length(name), lit(0)) for name in string_cols]
    array_cols = [f.name for f in rows.schema if isinstance(f.dataType, ArrayType)]
    byte_lengths += [8 * coalesce(array_size(name), lit(0)) for name in array_cols]
    row_bytes = reduce(add, byte_lengths, lit(16 + 8 * len(rows.columns)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def with_range_slice(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `slice`.

    Slices are roughly equal in size regardless of the data distribution. A window partitioned by
    key and slice stays small, and a key has at most one slice per shuffle partition.
    """
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_next_time(
    events: DataFrame,
    key: str,
    time_col: str,
    name: str,
    condition: Column,
    backwards: bool = False,
) -> DataFrame:
    """Add column `name` with the key's next `time_col` value where `condition` holds, or null.

    With `backwards`, use the previous value instead. Times must be unique per key.

    A plain window would sort all events for a hot key in one task. Instead, each slice is scanned
    independently, and only one aggregated row per key and slice is compared across slices.
    """
    nearest_agg, sort_order = (F.max, asc) if backwards else (F.min, desc)
    candidate_time = when(condition, col(time_col))
    sliced_df = with_range_slice(events, key, time_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    within_slice_window = (
        Window.partitionBy(key, "slice")
        .orderBy(sort_order(time_col))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("slice"))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_df = (
        sliced_df.groupBy(key, "slice")
        .agg(nearest_agg(candidate_time).alias("_first"))
        .select(
            key, "slice", nearest_agg("_first").over(cross_slice_window).alias(name)
        )
    )
    nearest_time = coalesce(nearest_agg(candidate_time).over(within_slice_window), name)
    return (
        sliced_df.join(cross_slice_df, [key, "slice"])
        .withColumn(name, nearest_time)
        .drop("slice")
    )


def rank_in_large_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `rank` and `group_size` for a few groups that are too large for one task.

    Rows are range-partitioned, so a rank is the row's index within its partition plus the group's
    row count in earlier partitions. `order_by` must define a total order. The broadcast offsets
    have at most one row per partition plus one per group, so `group_by` must have bounded
    cardinality (for example, calendar months).
    """
    sorted_df = checkpoint(
        rows.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_by)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_part")) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(*group_by, "_part")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *group_by,
            "_part",
            (preceding_count - col("_first")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(broadcast(offsets_df), [*group_by, "_part"]).select(
        *rows.columns, (col("_place") + col("_offset")).alias("rank"), "group_size"
    )
