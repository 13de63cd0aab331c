"""Bar revisions across loads: version history, diffs, point-in-time closes and retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricelake.functions.prices import nan_as_null
from pricelake.functions.times import DateRange, date_literal, cast_to_date
from pricelake.operators.curation import LOAD_ORDER, dedup_latest, extract_valid_bars
from pricelake.operators.landing import DEFAULT_PERIOD
from pricelake.operators.skew import (
    find_hot_keys,
    with_range_slice,
    skew_aware_join,
    with_next_time,
)
from pricelake.operators.trading_calendar import join_calendar
from pricelake.schemas import BAR_KEY, BAR_VALUES, RAW_PAYLOADS
from pricelake.session import checkpoint

_PAYLOAD_KEY = ["ticker", "load_timestamp", "digest"]


def _extract_normalized_bars(raw: DataFrame) -> DataFrame:
    """Extract valid bars, normalizing NaN adjusted closes to null."""
    bars = extract_valid_bars(raw).withColumn("adj_close", nan_as_null("adj_close"))
    return bars.select(*BAR_KEY, *LOAD_ORDER)


def _deduplicate_per_load(raw: DataFrame) -> DataFrame:
    return dedup_latest(
        _extract_normalized_bars(raw), (*BAR_KEY, "load_timestamp"), BAR_VALUES
    )


def _number_versions(bars: DataFrame, *partition_cols: str) -> DataFrame:
    """Drop unchanged reloads and number the versions of each bar within `partition_cols`."""
    load_window = Window.partitionBy(*BAR_KEY, *partition_cols).orderBy(
        "load_timestamp"
    )
    values = struct(*BAR_VALUES)
    return (
        bars.withColumn("repeats", values.eqNullSafe(lag(values).over(load_window)))
        .where(~col("repeats"))
        .select(
            *BAR_KEY,
            row_number().over(load_window).alias("version"),
            *BAR_VALUES,
            col("load_timestamp").alias("valid_from"),
            lead("load_timestamp").over(load_window).alias("valid_to"),
            *partition_cols,
        )
    )


def _merge_sliced_versions(versions: DataFrame) -> DataFrame:
    """Renumber versions consecutively across slices, windowing over one summary row per slice."""
    slice_summaries = versions.groupBy(*BAR_KEY, "slice").agg(
        count("*").alias("count"),
        min_by(struct(*BAR_VALUES), "version").alias("first"),
        max_by(struct(*BAR_VALUES), "version").alias("last"),
        F.min("valid_from").alias("first_from"),
        F.min("valid_to").alias("second_from"),
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    slice_window = bar_window.orderBy("slice")
    later_window = bar_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A slice whose first values equal the previous slice's last values continues that version.
    is_continuation = col("continues")
    first_change = when(is_continuation, col("second_from")).otherwise(
        col("first_from")
    )
    running_count = F.sum(col("count") - is_continuation.cast("int")).over(slice_window)
    slice_offsets = slice_summaries.withColumn(
        "continues", col("first").eqNullSafe(lag("last").over(slice_window))
    ).select(
        *BAR_KEY,
        "slice",
        is_continuation,
        (running_count - col("count")).cast("int").alias("offset"),
        F.min(first_change).over(later_window).alias("next_change"),
    )
    return (
        versions.join(slice_offsets, [*BAR_KEY, "slice"])
        .where(~is_continuation | (col("version") > 1))
        .withColumn("version", col("version") + col("offset"))
        .withColumn("valid_to", coalesce("valid_to", "next_change"))
        .select(*versions.columns)
    )


def build_bar_versions(raw: DataFrame) -> DataFrame:
    """Build each bar's version history (SCD Type 2), with validity intervals in load time.

    A frequently polled symbol can have too many versions of one bar for a single task to sort.
    Loads for these hot keys are processed in range slices, which are then merged.
    """
    hot_tickers = [row.ticker for row in find_hot_keys(raw, "ticker").collect()]
    is_hot = col("ticker").isin(hot_tickers)
    versions = _number_versions(_deduplicate_per_load(raw.where(~is_hot)))
    if not hot_tickers:
        return versions
    sliced = with_range_slice(
        _deduplicate_per_load(raw.where(is_hot)), *BAR_KEY, "load_timestamp"
    )
    return versions.unionByName(
        _merge_sliced_versions(_number_versions(sliced, "slice")).drop("slice")
    )


def diff_consecutive_loads(raw: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Count added, dropped, restated and unchanged dates between a ticker's consecutive full loads.

    Each bar is emitted twice, keyed by its own load and by the next one. The diff then needs only
    aggregations, so no task has to hold an entire load.
    """
    load_key = ["symbol", "load_timestamp"]
    bars = checkpoint(
        _extract_normalized_bars(raw.where(col("request_period") == period))
    )
    loads = with_next_time(
        bars.select(*load_key).distinct(), *load_key, "next_load", lit(True)
    )
    load_assignments = array(
        struct(
            "load_timestamp", lit(None).cast("timestamp_ntz").alias("previous_load")
        ),
        struct(
            col("next_load").alias("load_timestamp"),
            col("load_timestamp").alias("previous_load"),
        ),
    )
    exploded = (
        skew_aware_join(bars, loads, load_key, "inner")
        .select(*BAR_KEY, *BAR_VALUES, inline(load_assignments))
        .where(col("load_timestamp").isNotNull())
    )
    in_current = col("now")
    in_previous = col("previous_load").isNotNull()
    previous_load = F.max("previous_load").alias("previous_load")
    return (
        exploded.groupBy(*load_key, "date", *BAR_VALUES)
        .agg(bool_or(~in_previous).alias("now"), previous_load)
        .groupBy(*load_key, "date")
        .agg(
            bool_or(in_current).alias("now"),
            bool_and(in_current & in_previous).alias("same"),
            previous_load,
        )
        .groupBy(*load_key)
        .agg(
            previous_load,
            count_if(in_current & ~in_previous).alias("added"),
            count_if(~in_current).alias("dropped"),
            count_if(in_current & in_previous & ~col("same")).alias("restated"),
            count_if("same").alias("unchanged"),
        )
        .withColumnRenamed("symbol", "ticker")
    )


def closes_known_at_open(
    raw: DataFrame, calendar: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each symbol's latest close as of market open for each trading day in `date_range`.

    Each bar is assigned to the first day it was available. This leaves at most one row per symbol
    and day to forward-fill, avoiding a range join between bars and days.
    """
    start_date = date_literal(date_range.first)
    end_date = date_literal(date_range.last)
    load_date = cast_to_date("load_timestamp")
    loads = join_calendar(raw.where(load_date <= end_date), calendar, load_date, "left")
    loaded_by_open = col("load_timestamp") <= col("opens_at")
    available_loads = loads.select(
        *raw.columns,
        when(loaded_by_open, load_date)
        .otherwise(date_add(load_date, 1))
        .alias("usable"),
    )
    latest_bars = (
        extract_valid_bars(available_loads)
        .withColumn("known_from", greatest("usable", date_add("date", 1), start_date))
        .where(col("known_from") <= end_date)
        .groupBy("symbol", "known_from")
        .agg(F.max(struct("date", "load_timestamp", "close")).alias("bar"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("known_from")
    known_until = coalesce(
        date_sub(lead("known_from").over(symbol_window), 1), end_date
    )
    daily = latest_bars.select(
        "symbol",
        "known_from",
        known_until.alias("until"),
        F.max("bar").over(symbol_window).alias("bar"),
    ).withColumn("day", explode(sequence("known_from", "until")))
    return join_calendar(daily, calendar, col("day")).select(
        "trade_date",
        "symbol",
        col("bar.date").alias("bar_date"),
        "bar.load_timestamp",
        "bar.close",
    )


def evaluate_payload_retention(raw: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute `copies`, `live_dates` and the `retained` flag for each distinct raw row.

    A date is live in a payload if no later load has a valid bar for it. A payload is retained if
    it has a live date or was loaded on or after `cutoff_date`. Payloads are identified by a hash,
    `digest`, so their text is never shuffled.
    """
    payloads = _with_digest(raw)
    # Spark also applies the rank limit before the shuffle, so each task sends only its latest rows.
    recency_window = Window.partitionBy(*BAR_KEY).orderBy(desc("load_timestamp"))
    live_date_counts = (
        extract_valid_bars(payloads)
        .select(*BAR_KEY, "load_timestamp", "digest")
        .withColumn("_rank", rank().over(recency_window))
        .where(col("_rank") == 1)
        .groupBy(col("symbol").alias("ticker"), "load_timestamp", "digest")
        .agg(count_distinct("date").alias("live_dates"))
    )
    is_recent = cast_to_date("load_timestamp") >= date_literal(cutoff_date)
    return (
        payloads.groupBy(*_PAYLOAD_KEY, "request_period")
        .agg(count("*").alias("copies"))
        .join(live_date_counts, _PAYLOAD_KEY, "left")
        .fillna({"live_dates": 0})
        .withColumn("retained", (col("live_dates") > 0) | is_recent)
    )


def filter_payloads_by_retention(
    raw: DataFrame, retention: DataFrame, retained: bool
) -> DataFrame:
    """Return the deduplicated raw rows whose retention flag equals `retained`.

    Rows missing from `retention` are treated as retained.
    """
    retention_flags = retention.select(*_PAYLOAD_KEY, "copies", "retained")
    flagged = skew_aware_join(_with_digest(raw), retention_flags, _PAYLOAD_KEY, "left")
    selected = flagged.where(coalesce("retained", lit(True)) == retained)
    has_duplicates = coalesce("copies", lit(1)) > 1
    deduplicated = selected.where(has_duplicates).dropDuplicates(_PAYLOAD_KEY)
    return (
        selected.where(~has_duplicates)
        .unionByName(deduplicated)
        .select(*RAW_PAYLOADS.names)
    )


def _with_digest(raw: DataFrame) -> DataFrame:
    """Add a `digest` hash, which only needs to be unique within a ticker and load timestamp."""
    request_json = to_json(struct("request_period", "request_interval"))
    return raw.withColumn(
        "digest", xxhash64(request_json, col("data").isNull(), "data")
    )
