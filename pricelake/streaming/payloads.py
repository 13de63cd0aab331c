"""Streaming jobs over the raw table: curated bars, hourly load health, and price restatements."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
)

from pricelake.functions.prices import is_finite
from pricelake.functions.times import DateRange, cast_to_date, floor_time
from pricelake.operators.curation import (
    classify_payloads,
    repartition_payloads,
    extract_valid_bars,
)
from pricelake.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    RAW_PAYLOADS,
    STRING,
    TIMESTAMP,
    make_schema,
)
from pricelake.session import checkpoint
from pricelake.sources.layouts import BY_YEAR, partition_by_day
from pricelake.sources.lookups import possibly_among, stored_near
from pricelake.sources.tables import FolderTable, Layout, Receipt
from pricelake.streaming.feeds import FileFeed

STATUSES = ("ok", "source_error", "malformed", "empty")

_TICKER_HOUR_KEY = ["hour_start", "ticker"]
_COUNT_TYPES = dict.fromkeys([*STATUSES, "bars", "symbols"], LONG)


def _aggregate_hourly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in _COUNT_TYPES]
    )


# `symbols` is 1 in the first row for a ticker and hour, and 0 in rows from later batches.
TICKER_HOURLY_COUNTS = Layout(
    make_schema(hour_start=TIMESTAMP, ticker=STRING, **_COUNT_TYPES),
    partition_by_day("hour_start"),
)
LOAD_HEALTH = Layout(
    make_schema(hour_start=TIMESTAMP, **_COUNT_TYPES),
    partition_by_day("hour_start"),
    combine=_aggregate_hourly_totals,
)


def _merge_observations(sightings: DataFrame) -> DataFrame:
    """Merge each bar's observations. Ties on load time go to the highest adjusted close."""
    earliest = F.min(struct("first_load", (-col("first_adj_close")).alias("negated")))
    latest = F.max(struct("last_load", "last_adj_close"))
    return sightings.groupBy(*BAR_KEY).agg(
        earliest["first_load"].alias("first_load"),
        latest["last_load"].alias("last_load"),
        (-earliest["negated"]).alias("first_adj_close"),
        latest["last_adj_close"].alias("last_adj_close"),
    )


BAR_OBSERVATIONS = Layout(
    make_schema(
        symbol=STRING,
        date=DATE,
        first_load=TIMESTAMP,
        last_load=TIMESTAMP,
        first_adj_close=DOUBLE,
        last_adj_close=DOUBLE,
    ),
    BY_YEAR,
    BAR_KEY,
    combine=_merge_observations,
)
RESTATED_BARS = replace(BAR_OBSERVATIONS, shown="first_adj_close != last_adj_close")


def curate_incremental(feed: FileFeed, curated: FolderTable) -> None:
    """Maintain the latest valid bar per symbol and date in `curated` (layout `LIVE_BARS`).

    Each batch appends its own latest bars as a delta, without reading stored data.
    """

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        curated.append(extract_valid_bars(repartition_payloads(batch)), receipt)
        feed.tidy(curated)

    feed.follow(RAW_PAYLOADS, process_batch)


def _flag_new_symbols(counts: DataFrame, ticker_hours: FolderTable) -> DataFrame:
    """Add a `symbols` column to `counts`: 1 if the ticker and hour is not yet stored, else 0."""
    day = cast_to_date("hour_start")
    min_date, max_date, key_count = counts.agg(
        F.min(day), F.max(day), count("*")
    ).first()
    if key_count == 0:
        return counts.withColumn("symbols", lit(0))
    stored_keys = ticker_hours.scan("hour_start", DateRange(min_date, max_date)).select(
        _TICKER_HOUR_KEY
    )
    existing_keys = possibly_among(
        stored_keys, counts, _TICKER_HOUR_KEY, key_count
    ).distinct()
    joined = counts.join(
        existing_keys.withColumn("symbols", lit(0)), _TICKER_HOUR_KEY, "left"
    )
    return joined.withColumn(
        "symbols", coalesce("symbols", isnotnull("ticker").cast("int"))
    )


def track_load_health(
    feed: FileFeed, ticker_hours: FolderTable, health: FolderTable
) -> None:
    """Maintain hourly counts of payloads by status, bars and distinct symbols in `health`.

    Distinct counts are not additive across batches, but first occurrences are. `ticker_hours`
    records the tickers seen in each hour, so a batch appends one delta to `health` without
    recomputing any totals.
    """

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        counts = (
            classify_payloads(repartition_payloads(batch))
            .groupBy(floor_time("load_timestamp", 60).alias("hour_start"), "ticker")
            .agg(
                *[
                    count_if(col("status") == status).alias(status)
                    for status in STATUSES
                ],
                F.sum("bar_count").alias("bars"),
            )
        )
        ticker_hours.merge_small_appends()
        appended = ticker_hours.append(
            _flag_new_symbols(checkpoint(counts), ticker_hours), receipt
        )
        health.append(appended, receipt)
        feed.tidy(health)

    feed.follow(RAW_PAYLOADS, process_batch)


def track_restatements(
    feed: FileFeed, sightings: FolderTable, restated: FolderTable
) -> None:
    """Maintain in `restated` the bars whose latest adjusted close differs from their first.

    `sightings` stores both values for every bar, since any bar may be restated later. The tables
    use the layouts `BAR_OBSERVATIONS` and `RESTATED_BARS`, and each gets one delta per batch. A bar
    that reverts to its first value is written to `restated` again, which excludes it from reads.
    """

    def process_batch(batch: DataFrame, receipt: Receipt) -> None:
        observations = (
            extract_valid_bars(repartition_payloads(batch))
            .where(is_finite("adj_close"))
            .select(
                *BAR_KEY, "load_timestamp", "load_timestamp", "adj_close", "adj_close"
            )
            .toDF(*BAR_OBSERVATIONS.schema.names)
        )
        appended = sightings.append(observations, receipt)
        bars = _merge_observations(stored_near(sightings, appended))
        restated_keys = stored_near(restated, appended).select(
            *BAR_KEY, lit(True).alias("listed")
        )
        joined = bars.join(restated_keys.distinct(), list(BAR_KEY), "left")
        restated.append(
            joined.where(expr(RESTATED_BARS.shown) | col("listed")), receipt
        )
        feed.tidy(sightings, restated)

    feed.follow(RAW_PAYLOADS, process_batch)
