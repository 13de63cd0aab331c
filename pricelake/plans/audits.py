"""Audit and data quality queries for the raw loads and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.jobs import publish
from pricelake.operators import (
    corporate_actions,
    curation,
    load_audit,
    revisions,
    warehouse_audit,
)
from pricelake.operators.universe import get_watchlist_symbols
from pricelake.plans.parameters import (
    FRESHNESS_AS_OF,
    PREVIEW_ORDER,
    POINT_IN_TIME_DAYS,
)
from pricelake.schemas import BAR_VALUES
from pricelake.sources import layouts
from pricelake.sources.datasets import Dataset, Sandbox


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads, symbols and bars per symbol and load day, with daily and grand totals."""
    return load_audit.count_fetches(Dataset(spark, data_dir).payloads)


def preview_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows in full, by ticker and load time, with the total row count."""
    raw = Dataset(spark, data_dir).read("raw_payloads")
    return curation.numbered_preview(raw, 5, PREVIEW_ORDER)


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payload as ok, a source error, malformed or empty."""
    return curation.classify_payloads(Dataset(spark, data_dir).payloads).select(
        "ticker", "request_period", "load_timestamp", "status", "bar_count", "error"
    )


def decode_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payloads into one typed row per bar, before any cleaning."""
    return curation.decode_bars(Dataset(spark, data_dir).payloads).select(
        "symbol", "load_timestamp", "position", "date", *BAR_VALUES
    )


def payload_variant_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payloads as VARIANT values, then read them back and summarize each one."""
    sandbox = Sandbox(spark, data_dir)
    variants = sandbox.new_table("variants", layouts.VARIANT_PAYLOADS)
    publish.write_payload_variants(sandbox.raw_table(), variants)
    return load_audit.summarize_variants(variants.read())


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads and bars rejected during curation, by ticker and reason."""
    return load_audit.reject_report(Dataset(spark, data_dir).payloads)


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, superseded and kept bars for each load day."""
    return load_audit.load_accounting(Dataset(spark, data_dir).payloads)


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive failed loads and when they ended."""
    return load_audit.find_failure_streaks(Dataset(spark, data_dir).payloads)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in the provider's payloads."""
    return load_audit.profile_payload_schema(Dataset(spark, data_dir).payloads)


def approx_load_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and bars per load day, and cumulative distinct bars."""
    return load_audit.estimate_load_cardinality(Dataset(spark, data_dir).payloads)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2)."""
    sandbox = Sandbox(spark, data_dir)
    history = sandbox.new_table("versions", layouts.BAR_VERSIONS)
    publish.publish_bar_versions(sandbox.raw_table(), history)
    return history.read()


def load_to_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full loads to report added, dropped and restated dates."""
    return revisions.diff_consecutive_loads(Dataset(spark, data_dir).payloads)


def point_in_time_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest known close as of each market open."""
    dataset = Dataset(spark, data_dir)
    return revisions.closes_known_at_open(
        dataset.payloads, dataset.calendar, POINT_IN_TIME_DAYS
    )


def warehouse_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, conflicting and stale bars per symbol."""
    return warehouse_audit.audit_duplicates(Dataset(spark, data_dir).warehouse)


def raw_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing and unmatched dates per symbol between raw loads and warehouse."""
    dataset = Dataset(spark, data_dir)
    return warehouse_audit.reconcile(dataset.payloads, dataset.warehouse)


def price_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid warehouse bars, with one row per violated rule."""
    dataset = Dataset(spark, data_dir)
    return warehouse_audit.find_rule_violations(dataset.warehouse, dataset.calendar)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each symbol's history."""
    dataset = Dataset(spark, data_dir)
    return warehouse_audit.find_date_gaps(dataset.warehouse, dataset.calendar)


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trading days each watchlist symbol lags behind the as-of date."""
    dataset = Dataset(spark, data_dir)
    symbols = get_watchlist_symbols(dataset.watchlist)
    return warehouse_audit.check_freshness(
        symbols, dataset.warehouse, dataset.calendar, FRESHNESS_AS_OF
    )


def adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price adjustments with no matching corporate action, and actions never applied."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.find_adjustment_mismatches(
        dataset.warehouse, dataset.actions
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample three bars per symbol and year for manual review."""
    return warehouse_audit.stratified_sample(Dataset(spark, data_dir).warehouse)
