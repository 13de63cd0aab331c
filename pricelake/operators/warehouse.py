"""Deduplicate the append-only warehouse to one bar per symbol and date, and merge bars into it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, year

from pricelake.functions.payloads import collect_bars
from pricelake.functions.prices import is_price
from pricelake.functions.times import DateRange, date_literal
from pricelake.operators.curation import dedup_latest, explode_bars, flatten_bars
from pricelake.operators.skew import skew_aware_join
from pricelake.schemas import BAR_KEY, BAR_VALUES

# Order by load time first, so the latest load is current even if a later run appended an older one.
STORED_ORDER = ("load_timestamp", "inserted_at")


def filter_through_date(df: DataFrame, end_date: date) -> DataFrame:
    return df.where(col("date") <= date_literal(end_date))


def get_high_watermarks(warehouse: DataFrame, as_of: date) -> DataFrame:
    """Return `last_date` and `last_load` per `ticker`, over bars dated on or before `as_of`."""
    return (
        filter_through_date(warehouse, as_of)
        .groupBy(col("symbol").alias("ticker"))
        .agg(
            F.max("date").alias("last_date"), F.max("load_timestamp").alias("last_load")
        )
    )


def current_bars(warehouse: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each bar: its key and `columns`, or all columns by default.

    The result has at most one row per symbol and calendar day, however many duplicates were
    appended. This bounds partition size, so the package's per-symbol windows are safe for hot keys.
    """
    output_cols = [*BAR_KEY, *columns] if columns else warehouse.columns
    input_cols = [
        *output_cols,
        *[name for name in STORED_ORDER if name not in output_cols],
    ]
    return dedup_latest(warehouse.select(*input_cols), BAR_KEY, STORED_ORDER).select(
        *output_cols
    )


def get_priced_bars(warehouse: DataFrame, *columns: str) -> DataFrame:
    """Return current bars with a finite, positive `adj_close`, with no fallback to older ones."""
    return current_bars(warehouse, "adj_close", *columns).where(is_price("adj_close"))


def compact_bars(warehouse: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each bar, adding `year` and its row count, `copies`.

    A single range repartition on year, symbol and date both co-locates duplicates and clusters
    the output files. Including the date lets a heavily skewed symbol span several partitions.
    """
    value_cols = [
        name for name in warehouse.columns if name not in (*BAR_KEY, *STORED_ORDER)
    ]
    range_cols = ("year", *BAR_KEY)
    return (
        warehouse.withColumn("year", year("date"))
        .repartitionByRange(*range_cols)
        .groupBy(*range_cols)
        .agg(
            F.max(struct(*STORED_ORDER, *value_cols)).alias("_row"),
            count("*").alias("copies"),
        )
        .select(*range_cols, "_row.*", "copies")
    )


def filter_new_bars(bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the bars whose symbol and date are not in `existing`. `bars` must be unique by key."""
    return bars.join(existing.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_anti")


def exclude_matching_keys(existing: DataFrame, bars: DataFrame) -> DataFrame:
    """Anti-join `existing` to `bars` on symbol and date, without a shuffle if `bars` is small."""
    return skew_aware_join(existing, bars.select(*BAR_KEY), BAR_KEY, "left_anti")


def select_bars_to_upsert(bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Return bars with a new key or a newer load, with an `action` of inserted or updated."""
    latest_loads = existing.groupBy(*BAR_KEY).agg(
        F.max("load_timestamp").alias("_earlier")
    )
    action = when(col("_earlier").isNull(), "inserted").when(
        col("load_timestamp") > col("_earlier"), "updated"
    )
    joined = bars.join(latest_loads, list(BAR_KEY), "left")
    return joined.select(*bars.columns, action.alias("action")).dropna(subset="action")


def replace_range(
    existing: DataFrame, bars: DataFrame, date_range: DateRange
) -> DataFrame:
    """Replace the existing rows in `date_range` with `bars`, only for the symbols in `bars`."""
    in_range = date_range.covers("date")
    symbols = bars.select("symbol").distinct()
    other_symbol_rows = skew_aware_join(
        existing.where(in_range), symbols, ["symbol"], "left_anti"
    )
    return existing.where(~in_range).unionByName(other_symbol_rows).unionByName(bars)


def compute_removal_impact(warehouse: DataFrame, is_removed: Column) -> DataFrame:
    """Classify each bar with rows matching `is_removed` as lost, reverted or unchanged.

    Includes the bar's current close and load timestamp before and after the removal.
    """
    version = struct(*STORED_ORDER, "close")
    bars = warehouse.groupBy(*BAR_KEY).agg(
        count_if(is_removed).alias("rows_removed"),
        count_if(~is_removed).alias("rows_left"),
        F.max(version).alias("before"),
        F.max(when(~is_removed, version)).alias("after"),
    )
    before, after = col("before"), col("after")
    effect = (
        when(after.isNull(), "lost")
        .when(after < before, "reverted")
        .otherwise("unchanged")
    )
    return bars.where(col("rows_removed") > 0).select(
        *BAR_KEY,
        "rows_removed",
        "rows_left",
        effect.alias("effect"),
        before["close"].alias("close_before"),
        after["close"].alias("close_after"),
        before["load_timestamp"].alias("load_before"),
        after["load_timestamp"].alias("load_after"),
    )


def to_symbol_documents(warehouse: DataFrame) -> DataFrame:
    """Collect each symbol's current bars into a date-sorted `bars` array in the payload format."""
    current = current_bars(warehouse, *BAR_VALUES)
    return current.groupBy("symbol").agg(collect_bars(col("date")).alias("bars"))


def explode_symbol_documents(documents: DataFrame) -> DataFrame:
    """Invert `to_symbol_documents`, returning one row per bar with its array `position`."""
    return flatten_bars(explode_bars(documents)).select(
        *BAR_KEY, "position", *BAR_VALUES
    )
