"""Raw load audits: ingestion volumes, records dropped during curation, and provider failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from pricelake.functions.payloads import (
    json_type,
    mark_strings,
    parse_payload_variant,
    unframe,
    strip_string_marker,
    get_variant_string,
)
from pricelake.functions.times import cast_to_date
from pricelake.operators.curation import (
    classify_payloads,
    decode_bars,
    with_non_inlined_column,
    is_valid_bar,
    lacks,
    extract_valid_bars,
    with_parsed_elements,
)
from pricelake.operators.skew import skew_aware_join, with_next_time
from pricelake.operators.totals import roll_up
from pricelake.schemas import BAR_KEY, PAYLOAD_KEYS, REQUIRED_FIELDS, STRING
from pricelake.session import checkpoint

# 2^14 hashes per sketch give a standard error of 0.8%, and smaller sets are counted exactly.
SKETCH_PRECISION = 14


def count_fetches(raw: DataFrame) -> DataFrame:
    """Count payloads, symbols and bars per symbol and load date, per load date, and overall."""
    per_symbol = (
        classify_payloads(raw)
        .groupBy(cast_to_date("load_timestamp").alias("load_date"), "ticker")
        .agg(count("*").alias("payloads"), F.sum("bar_count").alias("bars"))
        .withColumn("symbol", col("ticker"))
    )
    totals = roll_up(
        per_symbol, {"load_date": "day", "ticker": "symbol"}, ["payloads", "bars"]
    )
    return totals.select("level", "load_date", "ticker", "payloads", "symbols", "bars")


def _extract_rejects(raw: DataFrame) -> DataFrame:
    """Return one row per unusable payload and one per invalid bar in a usable payload."""
    return decode_bars(raw, keep_barless=True).where(~is_valid_bar())


def reject_report(raw: DataFrame) -> DataFrame:
    """Count rejected records by ticker and by payload status or first invalid field."""
    reason = when(col("status") != "ok", col("status"))
    for field in REQUIRED_FIELDS:
        reason = reason.when(
            lacks(field), "bad_date" if field == "date" else f"missing_{field}"
        )
    by_reason = _extract_rejects(raw).groupBy("ticker", reason.alias("reason"))
    return by_reason.agg(count("*").alias("rejected"))


def build_reject_report(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """List rejects with all invalid fields, flagged `recovered` if `curated` has the bar key."""
    is_usable = col("status") == "ok"
    invalid_fields = concat_ws(
        ",", *[when(lacks(field), field) for field in REQUIRED_FIELDS]
    )
    rejects = checkpoint(
        _extract_rejects(raw).select(
            *BAR_KEY,
            "load_timestamp",
            when(is_usable, col("position")).alias("position"),
            when(is_usable, invalid_fields).otherwise(col("status")).alias("reason"),
        )
    )
    recovered_keys = (
        curated.select(*BAR_KEY)
        .distinct()
        .join(rejects.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi")
        .withColumn("recovered", lit(True))
    )
    flagged = skew_aware_join(rejects, recovered_keys, BAR_KEY, "left")
    return flagged.fillna({"recovered": False}).withColumnRenamed("symbol", "ticker")


def load_accounting(raw: DataFrame) -> DataFrame:
    """Count invalid, superseded and kept bars per load date, parsing the payloads only once.

    `first_seen` counts the curated bars that were first loaded on that date.
    """
    # Invalid bars are grouped under a null date. Each key then has at most one row per load date.
    per_key = (
        decode_bars(raw, keep_barless=True)
        .groupBy(
            "symbol",
            when(is_valid_bar(), col("date")).alias("date"),
            cast_to_date("load_timestamp").alias("load_date"),
        )
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("payloads"),
            count("position").alias("bars"),
        )
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    is_valid = col("date").isNotNull()
    load_date = col("load_date")
    totals = (
        per_key.withColumns(
            {
                "first": F.min(load_date).over(bar_window),
                "last": F.max(load_date).over(bar_window),
            }
        )
        .groupBy("load_date")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.sum("bars").alias("bars"),
            F.sum(when(is_valid, 0).otherwise(col("bars"))).alias("invalid"),
            count_if(is_valid & (load_date == col("last"))).alias("kept"),
            count_if(is_valid & (load_date == col("first"))).alias("first_seen"),
        )
    )
    superseded = (col("bars") - col("invalid") - col("kept")).alias("superseded")
    return totals.select(
        "load_date", "payloads", "bars", "invalid", superseded, "kept", "first_seen"
    )


def find_failure_streaks(raw: DataFrame) -> DataFrame:
    """Find each ticker's streaks of consecutive loads with no valid bar, and when it recovered."""
    loads = (
        decode_bars(raw, keep_barless=True)
        .groupBy("ticker", "load_timestamp")
        .agg(bool_or(is_valid_bar()).alias("succeeded"))
    )
    # Failures belong to the same streak if and only if they share the next successful load.
    return (
        with_next_time(
            loads, "ticker", "load_timestamp", "recovered_at", col("succeeded")
        )
        .where(~col("succeeded"))
        .groupBy("ticker", "recovered_at")
        .agg(
            F.min("load_timestamp").alias("first_failure"),
            F.max("load_timestamp").alias("last_failure"),
            count("*").alias("failed_loads"),
        )
        .select(
            "ticker", "first_failure", "last_failure", "failed_loads", "recovered_at"
        )
    )


def profile_payload_schema(raw: DataFrame) -> DataFrame:
    """Profile each key and JSON type in bar or error objects, with counts and first/last load."""
    entries = (
        with_parsed_elements(raw, MapType(STRING, STRING), mark_strings(col("data")))
        .select("ticker", "load_timestamp", explode("elements").alias("element"))
        .select("ticker", "load_timestamp", explode("element"))
    )
    per_ticker = entries.groupBy(
        "key", json_type(col("value")).alias("json_type"), "ticker"
    ).agg(
        count("*").alias("occurrences"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )
    return (
        per_ticker.groupBy(strip_string_marker(col("key")).alias("field"), "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("tickers"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .withColumn("expected", col("field").isin(*PAYLOAD_KEYS.values()))
    )


def estimate_load_cardinality(raw: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per load date, and cumulative distinct bars.

    Only sketches are shuffled. A theta sketch retains the smallest hashes, so its estimate is
    independent of row order and duplicates. The unpartitioned window has only one row per day.
    """
    daily = (
        extract_valid_bars(raw)
        .groupBy(cast_to_date("load_timestamp").alias("load_date"))
        .agg(
            count("*").alias("valid_bars"),
            theta_sketch_agg(xxhash64("symbol"), SKETCH_PRECISION).alias("symbols"),
            theta_sketch_agg(xxhash64(*BAR_KEY), SKETCH_PRECISION).alias("bars"),
        )
    )
    running_sketch = theta_union_agg("bars", SKETCH_PRECISION).over(
        Window.orderBy("load_date")
    )
    return daily.select(
        "load_date",
        "valid_bars",
        theta_sketch_estimate("symbols").alias("symbols"),
        theta_sketch_estimate("bars").alias("distinct_bars"),
        theta_sketch_estimate(running_sketch).alias("distinct_bars_so_far"),
    )


def parse_variants(raw: DataFrame) -> DataFrame:
    """Replace `data` with a variant `payload` column, preserving invalid JSON in `unparsed`."""
    return (
        with_non_inlined_column(raw, "_framed", parse_payload_variant(col("data")))
        .withColumn("payload", unframe(col("_framed")))
        .withColumn("unparsed", when(col("payload").isNull(), col("data")))
        .drop("_framed", "data")
    )


def summarize_variants(variants: DataFrame) -> DataFrame:
    """Extract each variant's kind, array length, first and last date strings, and error message."""
    payload = col("payload")
    elements = col("elements")
    kind = (
        when(payload.isNull(), "unparsed")
        .when(elements.isNotNull(), "array")
        .when(payload.try_cast("map<string, variant>").isNotNull(), "object")
        .otherwise("scalar")
    )
    date_path = f"$.{PAYLOAD_KEYS['date']}"
    return variants.withColumn("elements", payload.try_cast("array<variant>")).select(
        "ticker",
        "load_timestamp",
        kind.alias("kind"),
        array_size(elements).cast("long").alias("elements"),
        get_variant_string(try_element_at(elements, lit(1)), date_path).alias(
            "first_date_text"
        ),
        get_variant_string(try_element_at(elements, lit(-1)), date_path).alias(
            "last_date_text"
        ),
        get_variant_string(payload, "$.error").alias("error"),
    )
