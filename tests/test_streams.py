"""Streaming jobs must produce the same tables regardless of file arrival pattern or restarts."""

import random
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pricelake.sources.datasets import Sandbox
from pricelake.sources.layouts import LIVE_BARS, RAW
from pricelake.streaming import payloads, trades
from pricelake.streaming.feeds import FileFeed
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_payload_row,
    collect_sorted_rows,
    stop,
    write_rows,
)

# Stream name -> (source, job, tables, number of trailing tables that make up the result).
STREAMS = {
    "stream_curate_upsert": (
        "raw_payloads",
        payloads.curate_incremental,
        [LIVE_BARS],
        1,
    ),
    "stream_load_health": (
        "raw_payloads",
        payloads.track_load_health,
        [payloads.TICKER_HOURLY_COUNTS, payloads.LOAD_HEALTH],
        1,
    ),
    "stream_restatements": (
        "raw_payloads",
        payloads.track_restatements,
        [payloads.BAR_OBSERVATIONS, payloads.RESTATED_BARS],
        1,
    ),
    "stream_tick_landing": (
        "trade_ticks",
        trades.land_trades,
        [trades.LANDED_TRADES] * 2,
        2,
    ),
    "stream_daily_bars": (
        "trade_ticks",
        trades.track_session_bars,
        [trades.COUNTED_TRADES, trades.SESSION_BARS],
        1,
    ),
    "stream_latest_price": (
        "trade_ticks",
        trades.track_latest_prices,
        [trades.LATEST_QUOTES],
        1,
    ),
    "stream_sliding_vwap": (
        "trade_ticks",
        trades.track_sliding_vwap,
        [trades.COUNTED_TRADES, trades.VWAP_PERIODS],
        1,
    ),
}

ROLLUPS = [
    "stream_load_health",
    "stream_daily_bars",
    "stream_latest_price",
    "stream_sliding_vwap",
]


class CrashingFeed(FileFeed):
    """A feed that fails after writing a micro-batch, so Spark replays that batch on restart."""

    def follow(self, schema, batch_handler):
        super().follow(
            schema,
            lambda batch_df, batch_token: stop(batch_handler(batch_df, batch_token)),
        )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_each_row_exactly_once_in_three_batches(spark, tmp_path, files):
    rows = [make_payload_row(str(i), "[]") for i in range(14)]
    for i in range(files):
        file_path = tmp_path / "raw_payloads.parquet" / f"{i}.parquet"
        write_rows(file_path, rows[i::files], RAW.schema)
    batches = []

    feed = Sandbox(spark, tmp_path).replay("raw_payloads")
    feed.follow(
        RAW.schema, lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )

    assert len(batches) == 3
    assert_same_rows([row for batch in batches for row in batch], rows)
