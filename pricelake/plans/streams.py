"""Queries that replay a table as a stream of micro-batches and return the final stored result."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.datasets import Sandbox
from pricelake.sources.layouts import LIVE_BARS
from pricelake.streaming import payloads, trades


def stream_curate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert payloads into the curated table without rereading earlier loads."""
    sandbox = Sandbox(spark, data_dir)
    curated_table = sandbox.new_table("curated", LIVE_BARS)
    payloads.curate_incremental(sandbox.replay("raw_payloads"), curated_table)
    return curated_table.read()


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads by outcome, along with bars and symbols, for each load hour."""
    sandbox = Sandbox(spark, data_dir)
    hourly_counts_table = sandbox.new_table(
        "ticker_hours", payloads.TICKER_HOURLY_COUNTS
    )
    health_table = sandbox.new_table("health", payloads.LOAD_HEALTH)
    payloads.track_load_health(
        sandbox.replay("raw_payloads"), hourly_counts_table, health_table
    )
    return health_table.read()


def stream_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose adjusted close has changed since the provider first sent them."""
    sandbox = Sandbox(spark, data_dir)
    observations_table = sandbox.new_table("sightings", payloads.BAR_OBSERVATIONS)
    restated_table = sandbox.new_table("restated", payloads.RESTATED_BARS)
    payloads.track_restatements(
        sandbox.replay("raw_payloads"), observations_table, restated_table
    )
    return restated_table.read()


def stream_tick_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trade exactly once and return both accepted and quarantined trades."""
    sandbox = Sandbox(spark, data_dir)
    accepted_table = sandbox.new_table("accepted", trades.LANDED_TRADES)
    quarantine_table = sandbox.new_table("quarantine", trades.LANDED_TRADES)
    trades.land_trades(sandbox.replay("trade_ticks"), accepted_table, quarantine_table)
    return (
        accepted_table.read()
        .unionByName(quarantine_table.read())
        .drop("venue", "received_at")
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session bars for each symbol, updating them when late trades arrive."""
    sandbox = Sandbox(spark, data_dir)
    counted_table = sandbox.new_table("counted", trades.COUNTED_TRADES)
    bars_table = sandbox.new_table("bars", trades.SESSION_BARS)
    trades.track_session_bars(
        sandbox.replay("trade_ticks"), sandbox.calendar, counted_table, bars_table
    )
    return bars_table.read().drop("first_trade", "last_trade")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest trade and its last price from the previous day."""
    sandbox = Sandbox(spark, data_dir)
    quotes_table = sandbox.new_table("board", trades.LATEST_QUOTES)
    trades.track_latest_prices(sandbox.replay("trade_ticks"), quotes_table)
    return quotes_table.read().drop("previous")


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price over 30-minute windows sliding every 10 minutes."""
    sandbox = Sandbox(spark, data_dir)
    counted_table = sandbox.new_table("counted", trades.COUNTED_TRADES)
    vwap_table = sandbox.new_table("periods", trades.VWAP_PERIODS)
    trades.track_sliding_vwap(sandbox.replay("trade_ticks"), counted_table, vwap_table)
    return vwap_table.read().drop("value")
