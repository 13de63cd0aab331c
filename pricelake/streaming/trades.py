"""Streaming jobs over the trade feed: exactly-once landing, daily bars, quotes and sliding VWAP.

A redelivered trade is an exact duplicate, so it has the arrival time of the original. Stored trades
are partitioned and sorted by arrival time, and deduplication scans only the time ranges that a
batch covers. This detects a duplicate however late it arrives, without rescanning the whole day.

Bars, periods and quotes are stored as deltas. Each batch appends aggregates of its own new trades,
so the amount it writes does not grow over the course of the day.
"""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lead, lit, window

from pricelake.functions.times import cast_to_date, floor_time, timestamp_literal
from pricelake.operators.ticks import (
    ACCEPTED_STATUSES,
    LATE_AFTER,
    is_delayed_beyond,
    to_partial_bars,
    merge_bar_parts,
    trade_time_price_struct,
    trade_status,
    filter_valid_ticks,
)
from pricelake.operators.trading_calendar import filter_session_trades
from pricelake.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PRICE_TYPES,
    STRING,
    TIMESTAMP,
    TRADE_TICKS,
    extend_schema,
    make_schema,
)
from pricelake.sources.layouts import partition_by_day
from pricelake.sources.tables import FolderTable, Layout, Receipt
from pricelake.streaming.feeds import FileFeed

_MAX_TIME_FILTERS = 32
_TRADE_POINT_SCHEMA = make_schema(ts=TIMESTAMP, trade_id=LONG, price=DOUBLE)
_BY_ARRIVAL_DAY = partition_by_day("received_at")

LANDED_TRADES = Layout(
    extend_schema(TRADE_TICKS, status=STRING), _BY_ARRIVAL_DAY, ("received_at",)
)
COUNTED_TRADES = Layout(TRADE_TICKS, _BY_ARRIVAL_DAY, ("received_at",))


def _merge_periods(parts: DataFrame) -> DataFrame:
    """Sum each period's partial aggregates, which must cover disjoint sets of trades."""
    totals = [F.sum(name).alias(name) for name in ("trades", "volume", "value")]
    merged = parts.groupBy("ticker", "period_start").agg(*totals)
    return merged.withColumn("vwap", col("value") / col("volume"))


def _merge_quotes(quotes: DataFrame) -> DataFrame:
    """Reduce each ticker's quotes to its latest trade and its previous trading day's last trade."""
    points = quotes.select(
        "ticker", explode(array(trade_time_price_struct(), "previous")).alias("point")
    )
    daily_last_trades = (
        points.where(col("point").isNotNull())
        .groupBy("ticker", cast_to_date("point.ts").alias("day"))
        .agg(F.max("point").alias("last"))
    )
    recency_window = Window.partitionBy("ticker").orderBy(desc("day"))
    return (
        daily_last_trades.withColumn("previous", lead("last").over(recency_window))
        .withColumn("_place", F.row_number().over(recency_window))
        .where(col("_place") == 1)
        .select(
            "ticker",
            "last.*",
            cast_to_date("previous.ts").alias("previous_date"),
            col("previous.price").alias("previous_price"),
            "previous",
        )
    )


# The trailing columns of these three layouts hold the state needed to merge rows with the same key.
SESSION_BARS = Layout(
    make_schema(
        symbol=STRING,
        date=DATE,
        **PRICE_TYPES,
        volume=LONG,
        trades=LONG,
        first_trade=_TRADE_POINT_SCHEMA,
        last_trade=_TRADE_POINT_SCHEMA,
    ),
    partition_by_day("date"),
    ("symbol",),
    combine=merge_bar_parts,
)
VWAP_PERIODS = Layout(
    make_schema(
        ticker=STRING,
        period_start=TIMESTAMP,
        trades=LONG,
        volume=LONG,
        vwap=DOUBLE,
        value=DOUBLE,
    ),
    partition_by_day("period_start"),
    ("ticker", "period_start"),
    combine=_merge_periods,
)
LATEST_QUOTES = Layout(
    make_schema(
        ticker=STRING,
        trade_id=LONG,
        ts=TIMESTAMP,
        price=DOUBLE,
        previous_date=DATE,
        previous_price=DOUBLE,
        previous=_TRADE_POINT_SCHEMA,
    ),
    combine=_merge_quotes,
)


def read_overlapping_trades(table: FolderTable, trades: DataFrame) -> DataFrame:
    """Return a superset of the stored trades that share an arrival time with any of `trades`.

    Arrival times are reduced to a min/max range per ten-minute bucket, and the ranges are merged
    across all but the widest gaps. The few remaining ranges are pushed down to the scan, which
    skips the files and pages outside them.
    """
    buckets = trades.groupBy(floor_time("received_at", 10).alias("slot"))
    bucket_bounds = buckets.agg(F.min("received_at"), F.max("received_at")).drop("slot")
    spans = sorted(bucket_bounds.collect())
    if not spans:
        return table.read().limit(0)
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_points = [0, *sorted(widest_gaps[: _MAX_TIME_FILTERS - 1]), len(spans)]
    ranges = [
        map(timestamp_literal, (spans[a][0], spans[b - 1][1]))
        for a, b in pairwise(split_points)
    ]
    days = {str(start.date()) for start, _ in spans}
    return table.read(days).where(
        reduce(or_, [col("received_at").between(*r) for r in ranges])
    )


def _append_new_trades(
    table: FolderTable, trades: DataFrame, receipt: Receipt
) -> DataFrame:
    """Deduplicate `trades`, then append and return those not yet in `table`.

    Replaying a batch returns the same rows.
    """
    table.merge_small_appends()
    existing_ids = read_overlapping_trades(table, trades).select("trade_id")
    # With string columns, dropDuplicates would run as a much slower sort aggregate.
    row_number = F.row_number().over(Window.partitionBy("trade_id").orderBy("trade_id"))
    deduplicated = trades.withColumn("_copy", row_number).where(col("_copy") == 1)
    return table.append(
        deduplicated.join(existing_ids, "trade_id", "left_anti"), receipt
    )


def land_trades(
    feed: FileFeed,
    accepted: FolderTable,
    quarantine: FolderTable,
    late_after: timedelta = LATE_AFTER,
) -> None:
    """Write each trade exactly once, with its `status`, to one of two `LANDED_TRADES` tables."""

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        classified = batch.withColumn("status", trade_status(late_after))
        is_accepted = col("status").isin(*ACCEPTED_STATUSES)
        _append_new_trades(accepted, classified.where(is_accepted), receipt)
        _append_new_trades(quarantine, classified.where(~is_accepted), receipt)

    feed.follow(TRADE_TICKS, process_batch)


def track_session_bars(
    feed: FileFeed, calendar: DataFrame, counted: FolderTable, bars: FolderTable
) -> None:
    """Maintain one bar per symbol and session in `bars`; `counted` holds the aggregated trades."""

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        new_trades = _append_new_trades(
            counted, filter_session_trades(filter_valid_ticks(batch), calendar), receipt
        )
        bars.append(
            to_partial_bars(new_trades.withColumn("date", cast_to_date("ts"))), receipt
        )
        feed.tidy(bars)

    feed.follow(TRADE_TICKS, process_batch)


def track_sliding_vwap(
    feed: FileFeed,
    counted: FolderTable,
    periods: FolderTable,
    length: str = "30 minutes",
    step: str = "10 minutes",
    max_delay: timedelta = timedelta(minutes=10),
) -> None:
    """Maintain each ticker's volume-weighted average price over sliding windows in `periods`.

    Late trades are dropped based on their own delay, so results do not depend on batch boundaries.
    """

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        on_time_trades = filter_valid_ticks(batch).where(~is_delayed_beyond(max_delay))
        partial_aggregates = _append_new_trades(
            counted, on_time_trades, receipt
        ).select(
            "ticker",
            window("ts", length, step)["start"].alias("period_start"),
            lit(1).alias("trades"),
            col("size").alias("volume"),
            (col("price") * col("size")).alias("value"),
        )
        periods.append(partial_aggregates, receipt)
        feed.tidy(periods)

    feed.follow(TRADE_TICKS, process_batch)


def track_latest_prices(feed: FileFeed, board: FolderTable) -> None:
    """Maintain each ticker's latest trade and its previous day's last price in `board`.

    Each batch appends two trades per ticker, which are merged with the stored ones on read.
    Taking a maximum is idempotent, so redelivered trades need no deduplication state.
    """

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        board.append(
            filter_valid_ticks(batch).withColumn(
                "previous", lit(None).cast(_TRADE_POINT_SCHEMA)
            ),
            receipt,
        )
        feed.tidy(board)

    feed.follow(TRADE_TICKS, process_batch)
