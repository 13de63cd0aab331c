"""Queries that load and maintain the warehouse and the raw table."""

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, year

from pricelake.functions.times import timestamp_literal
from pricelake.jobs import load, maintenance, publish
from pricelake.operators.mart import join_star_schema
from pricelake.operators.warehouse import current_bars, explode_symbol_documents
from pricelake.plans.parameters import (
    BACKFILL_DAYS,
    INSERTED_AT,
    KEEP_PAYLOADS_FROM,
    LATER_RUNS_FROM,
    ROLLBACK_DAYS,
)
from pricelake.schemas import BAR_KEY, PRICE_WAREHOUSE, RAW_PAYLOADS
from pricelake.session import checkpoint
from pricelake.sources import layouts
from pricelake.sources.catalog import CatalogTable
from pricelake.sources.datasets import Dataset, Sandbox
from pricelake.sources.jdbc import Database, JdbcTable, embedded_database


def curate_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one arbitrary valid version of each raw bar, even if the warehouse already has it."""
    sandbox = Sandbox(spark, data_dir)
    return load.curate_and_append(
        sandbox.raw_table(), sandbox.warehouse_table(), INSERTED_AT, keep="any"
    )


def curate_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean daily history from overlapping loads, keeping each bar's latest version."""
    sandbox = Sandbox(spark, data_dir)
    curated = sandbox.new_table("curated", layouts.WAREHOUSE)
    load.rebuild_from_raw(sandbox.raw_table(), curated, INSERTED_AT)
    return curated.read()


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only bars whose symbol and date are not in the warehouse, so reruns are idempotent."""
    sandbox = Sandbox(spark, data_dir)
    return load.append_new_bars(
        sandbox.raw_table(), sandbox.warehouse_table(), INSERTED_AT
    )


def upsert_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw loads into the current bars, and report the action taken for each row."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.new_table("current", layouts.WAREHOUSE)
    target.append(current_bars(sandbox.warehouse))
    return load.upsert_latest_bars(sandbox.raw_table(), target, INSERTED_AT)


def sql_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate payloads from a JDBC table into a JDBC table of bars in another schema.

    Both tables are newly created in the databases given by `PRICELAKE_LAKE_URL` and
    `PRICELAKE_DWH_URL`. The fallback is an embedded database, which requires Spark local mode.
    """
    payloads = Dataset(spark, data_dir).payloads
    if "PRICELAKE_LAKE_URL" in os.environ:
        databases = map(Database.from_environment, ("pricelake_lake", "pricelake_dwh"))
        return _load_sql_warehouse(payloads, *databases)
    with embedded_database(spark) as database:
        return checkpoint(_load_sql_warehouse(payloads, database, database))


def _load_sql_warehouse(
    payloads: DataFrame, lake_db: Database, dwh_db: Database
) -> DataFrame:
    spark = payloads.sparkSession
    run_id = uuid.uuid4().hex[:12]
    raw = JdbcTable(spark, lake_db, f"lake.raw_payloads_{run_id}", RAW_PAYLOADS)
    warehouse = JdbcTable(spark, dwh_db, f"dwh.prices_{run_id}", PRICE_WAREHOUSE)
    raw.append(payloads)
    load.curate_and_append(raw, warehouse, INSERTED_AT)
    return warehouse.read()


def serve_catalog_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse as a catalog table, and read its current bars through a named view.

    The view is created between two appends and reflects the second without being redefined.
    """
    sandbox = Sandbox(spark, data_dir)
    schema = f"pricelake_{uuid.uuid4().hex[:12]}"
    # Bucket by the full key so that a skewed symbol's rows are spread across buckets.
    table = CatalogTable(
        spark,
        f"{schema}.stock_prices_dwh",
        layouts.WAREHOUSE,
        sandbox.scratch,
        bucket_by=BAR_KEY,
    )
    is_later_run = col("inserted_at") >= timestamp_literal(LATER_RUNS_FROM)
    table.append(sandbox.warehouse.where(~is_later_run))
    view = publish.create_current_bars_view(table, "current_prices")
    table.append(sandbox.warehouse.where(is_later_run))
    return spark.table(view)


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six months of the warehouse from the raw loads, and return the whole table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_table()
    load.backfill(sandbox.raw_table(), warehouse, BACKFILL_DAYS, INSERTED_AT)
    return warehouse.read()


def quarantine_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all bars into clean and quarantine tables, and return the quarantined rows."""
    sandbox = Sandbox(spark, data_dir)
    clean = sandbox.new_table("clean", layouts.CLEAN_BARS)
    quarantine = sandbox.new_table("quarantine", layouts.QUARANTINE)
    load.curate_with_quarantine(sandbox.raw_table(), clean, quarantine)
    return quarantine.read()


def fill_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily bars aggregated from ticks for the dates that watchlist symbols are missing."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_table()
    return load.fill_from_ticks(
        sandbox.ticks, sandbox.watchlist, sandbox.calendar, warehouse, INSERTED_AT
    )


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse by year, deduplicated to one row per symbol and date."""
    compacted = maintenance.compact_warehouse(
        Sandbox(spark, data_dir).warehouse_table()
    )
    return compacted.select(
        *PRICE_WAREHOUSE.names, year("date").alias("year"), "copies"
    )


def prune_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old payloads fully superseded by later loads, and return each retention decision."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.new_table("archive", layouts.RAW)
    return maintenance.prune_raw(
        sandbox.raw_table(), archive, KEEP_PAYLOADS_FROM
    ).select(
        "ticker", "request_period", "load_timestamp", "copies", "live_dates", "retained"
    )


def purge_unwatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete symbols that are no longer on the watchlist from the raw table and the warehouse."""
    sandbox = Sandbox(spark, data_dir)
    return maintenance.purge_unwatched(
        sandbox.watchlist, sandbox.raw_table(), sandbox.warehouse_table()
    )


def undo_warehouse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back and archive one day's runs, and report which bars are reverted or lost."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.new_table("archive", layouts.WAREHOUSE)
    return maintenance.rollback_runs(sandbox.warehouse_table(), archive, ROLLBACK_DAYS)


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the warehouse, vacuum the old files, and count rows on disk per year."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.new_table("bars", layouts.WAREHOUSE)

    def count_by_year(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(year("date").alias("year")).agg(count("*").alias(count_col))

    counts_before = checkpoint(
        count_by_year(table.append(sandbox.warehouse), "rows_before")
    )
    table.update(current_bars)
    maintenance.expire_versions(table, timedelta(0))
    reader = spark.read.schema(PRICE_WAREHOUSE).options(recursiveFileLookup=True)
    on_disk = reader.parquet(table.path, pathGlobFilter="*.parquet")
    counts = counts_before.join(
        count_by_year(table.read(), "rows_live"), "year", "left"
    )
    return counts.join(count_by_year(on_disk, "rows_on_disk"), "year", "left")


def publish_reporting_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the symbol and date dimensions and the fact table, and return them joined."""
    sandbox = Sandbox(spark, data_dir)
    tables = {
        name: sandbox.new_table(name, layout) for name, layout in layouts.MART.items()
    }
    publish.publish_mart(
        sandbox.warehouse_table(), sandbox.watchlist, sandbox.calendar, **tables
    )
    return join_star_schema(**{name: table.read() for name, table in tables.items()})


def export_symbol_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's current history as JSON, and read the bars back from the files."""
    sandbox = Sandbox(spark, data_dir)
    documents = sandbox.new_table("documents", layouts.SYMBOL_DOCUMENTS)
    publish.export_documents(sandbox.warehouse_table(), documents)
    return explode_symbol_documents(documents.read())
