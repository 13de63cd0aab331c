"""Table maintenance jobs: compact the warehouse, prune the raw table and purge symbols.

Each job publishes a new table version. `expire_versions` reclaims the old version's storage if this
run wrote it; otherwise it is reclaimed when the table's owner deletes its `unused_folders`.

Archived rows are written to the archive exactly once, before they are deleted from the source. If a
job is interrupted between the two steps, its next run completes the recorded change, regardless of
any appends in the meantime.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    size,
    when,
    year,
)

from pricelake.functions.times import DateRange
from pricelake.jobs.reporting import log, logged
from pricelake.operators.revisions import (
    evaluate_payload_retention,
    filter_payloads_by_retention,
)
from pricelake.operators.universe import filter_universe, require_symbols
from pricelake.operators.warehouse import compact_bars, compute_removal_impact
from pricelake.session import checkpoint
from pricelake.sources.layouts import COMPACTED_WAREHOUSE, COMPACTED_WITH_YEAR
from pricelake.sources.tables import FolderTable, Receipt, Table


class DataLossError(RuntimeError):
    """Raised when a rewritten table is missing expected rows. The new version is not published."""


def _collect_dates_by_year(bars: DataFrame, alias: str) -> DataFrame:
    by_year = bars.groupBy("symbol", year("date").alias("year"))
    return by_year.agg(collect_set("date").alias(alias))


def _validate_keys_preserved(old_df: DataFrame, new_df: DataFrame) -> None:
    """Raise if any key was lost. Keys are compared per symbol and year, at most 366 dates a row."""
    joined_df = _collect_dates_by_year(old_df, "old").join(
        _collect_dates_by_year(new_df, "new"), ["symbol", "year"], "left"
    )
    missing_count = size(array_except("old", coalesce("new", array())))
    # collect_set drops nulls, so count a symbol's null-date rows as one unmatched key.
    lost_key_count = joined_df.agg(
        F.sum(when(col("year").isNull(), 1).otherwise(missing_count))
    ).first()[0]
    if lost_key_count:
        raise DataLossError(
            f"the compacted table lacks {lost_key_count} of the old table's keys"
        )


def compact_warehouse(warehouse: FolderTable) -> DataFrame:
    """Deduplicate the warehouse to the current record of each bar and return it with `copies`.

    Each file holds a contiguous range of symbols within a year. The old version stays active until
    the new files are fully written and verified to contain every key.
    """
    with logged("compact"):
        version = warehouse.version()
        old_df = warehouse.read()
        compacted_df = compact_bars(old_df)
        table = FolderTable(warehouse.spark, warehouse.path, COMPACTED_WITH_YEAR)
        table.replace(
            compacted_df,
            based_on=version,
            verify=lambda new_df: _validate_keys_preserved(old_df, new_df),
        )
        return FolderTable(warehouse.spark, warehouse.path, COMPACTED_WAREHOUSE).read()


def _create_move_receipt(source: FolderTable) -> Receipt:
    return Receipt(f"move from {source.address}", uuid.uuid4().hex)


def prune_raw(raw: FolderTable, archive: Table, keep_from: date) -> DataFrame:
    """Move payloads fully superseded by later loads to `archive`; return all retention decisions.

    Only the load-date partitions that lose rows are reread and rewritten.
    """
    with logged("prune"):
        before_df = raw.read()
        raw.settle(archive)
        version = raw.version()
        retention_df = checkpoint(evaluate_payload_retention(before_df, keep_from))
        changed_df = retention_df.where(~col("retained") | (col("copies") > 1))
        if partitions := raw.partitions_of(changed_df):
            archived_df, retained_df = (
                filter_payloads_by_retention(raw.read(partitions), changed_df, retain)
                for retain in (False, True)
            )
            raw.change_with(
                archive,
                archived_df,
                _create_move_receipt(raw),
                retained_df,
                partitions,
                version,
            )
        log.info("rewrote %d load days of %s", len(partitions), raw)
        return retention_df


def rollback_runs(
    warehouse: FolderTable, archive: Table, date_range: DateRange
) -> DataFrame:
    """Move rows inserted within `date_range` to `archive` and return the impact on each bar."""
    with logged(f"undo the runs of {date_range.first} to {date_range.last}"):
        before_df = warehouse.read()
        is_rolled_back = date_range.covers("inserted_at")
        warehouse.settle(archive)
        version = warehouse.version()
        if partitions := warehouse.partitions_of(
            warehouse.read().where(is_rolled_back)
        ):
            affected_df = warehouse.read(partitions)
            archived_df = affected_df.where(is_rolled_back)
            retained_df = affected_df.where(~is_rolled_back)
            warehouse.change_with(
                archive,
                archived_df,
                _create_move_receipt(warehouse),
                retained_df,
                partitions,
                version,
            )
        return compute_removal_impact(before_df, is_rolled_back)


def expire_versions(table: FolderTable, retention: timedelta) -> tuple[int, int]:
    """Delete this run's files in `table` unused for `retention`; return the file and byte counts.

    Folders left by other runs are only counted. `unused_folders` lists them for the table's owner.
    """
    with logged("expire"):
        file_count, freed_bytes = table.expire(retention)
        log.info("freed %d files with %d bytes of %s", file_count, freed_bytes, table)
        log.info("%d unused folders are left", len(table.unused_folders()))
        return file_count, freed_bytes


def purge_unwatched(
    watchlist: DataFrame, raw: FolderTable, warehouse: FolderTable
) -> DataFrame:
    """Delete unwatched symbols from both tables; return removed and remaining counts per symbol."""
    with logged("purge"):
        symbols = require_symbols(watchlist)
        counts_df = _purge_table(raw, "ticker", symbols, "raw").join(
            _purge_table(warehouse, "symbol", symbols, "warehouse"), "symbol", "full"
        )
        watched_df = symbols.select(
            col("ticker").alias("symbol"), lit(True).alias("watched")
        )
        return (
            counts_df.fillna(0)
            .join(watched_df, "symbol", "left")
            .fillna({"watched": False})
            .select("symbol", "watched", *counts_df.columns[1:])
        )


def _purge_table(
    table: FolderTable, symbol_column: str, symbols: DataFrame, prefix: str
) -> DataFrame:
    before_df = table.read().select(
        col(symbol_column).alias("symbol"), lit(False).alias("after")
    )
    table.update(lambda df: filter_universe(df, symbols, symbol_column))
    after_df = table.read().select(
        col(symbol_column).alias("symbol"), lit(True).alias("after")
    )
    remaining_count = count_if("after")
    return (
        before_df.unionByName(after_df)
        .groupBy("symbol")
        .agg(
            (count_if(~col("after")) - remaining_count).alias(f"{prefix}_removed"),
            remaining_count.alias(f"{prefix}_left"),
        )
    )
