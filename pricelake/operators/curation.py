"""Transform raw payloads into clean bars: decode, flatten, drop incomplete bars and deduplicate."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from pricelake.functions.payloads import (
    decode_payload,
    is_json_object,
    parse_date,
    unframe,
)
from pricelake.functions.prices import is_missing
from pricelake.functions.times import timestamp_literal
from pricelake.schemas import (
    BAR_KEY,
    BAR_VALUES,
    LOADED_BARS,
    PAYLOAD_BAR,
    PAYLOAD_KEYS,
    PRICE_WAREHOUSE,
    PRICES,
    REQUIRED_FIELDS,
    STRING,
    extend_schema,
)

DedupStrategy = Literal["latest", "any"]

# Prefer the latest load. Bar values break ties so that the result is independent of row order.
LOAD_ORDER = ("load_timestamp", *BAR_VALUES)


def repartition_payloads(raw: DataFrame) -> DataFrame:
    """Repartition a freshly read raw table if it has fewer partitions than there are cores.

    Payloads compress tenfold and are slow to parse, so a file assigned to a single task can take
    minutes. A large table already has enough input splits and is returned without a shuffle.
    """
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    return (
        raw.repartition(parallelism)
        if raw.rdd.getNumPartitions() < parallelism
        else raw
    )


def with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that the optimizer cannot inline it.

    As a plain projection, a JSON parse would be duplicated in every filter that reads its result.
    """
    return rows.withColumn(name, F.explode(array(value)))


def with_parsed_elements(
    raw: DataFrame, element_type: DataType, payload: Column
) -> DataFrame:
    """Add `elements`: `payload` parsed as an array of `element_type`, or null if it is malformed."""
    elements = unframe(col("_framed"))
    is_well_formed = ~col("lone_object") | (size(elements) == 1)
    parsed = with_non_inlined_column(
        raw.withColumn("lone_object", is_json_object(payload)),
        "_framed",
        decode_payload(payload, element_type),
    )
    return parsed.withColumn("elements", when(is_well_formed, elements)).drop("_framed")


def parse_payloads(raw: DataFrame, bar_schema: StructType = PAYLOAD_BAR) -> DataFrame:
    """Add each payload's `status`, `error`, `bar_count` and `bars`.

    The status is source_error, malformed, empty or ok, and `bar_count` is zero unless it is ok.
    An error object is parsed as a single null bar. A narrower `bar_schema` parses faster.
    """
    element_schema = extend_schema(bar_schema, error=STRING)
    elements = col("elements")
    error = when(col("lone_object"), get(elements, 0)["error"])
    status = (
        when(error.isNotNull(), "source_error")
        .when(elements.isNull(), "malformed")
        .when(size(elements) == 0, "empty")
        .otherwise("ok")
    )
    null_bar_array = array(lit(None).cast(element_schema))
    return with_parsed_elements(raw, element_schema, col("data")).select(
        *raw.columns,
        status.alias("status"),
        error.alias("error"),
        when(status == "ok", size(elements))
        .otherwise(0)
        .cast("long")
        .alias("bar_count"),
        when(error.isNull(), elements).otherwise(null_bar_array).alias("bars"),
    )


def classify_payloads(raw: DataFrame) -> DataFrame:
    """Add `status`, `error` and `bar_count` without parsing the bar values."""
    return parse_payloads(raw, StructType()).drop("bars")


def explode_bars(payloads: DataFrame, keep_barless: bool = False) -> DataFrame:
    """Explode `bars` into one row per `bar` with its `position`.

    With `keep_barless`, a payload without bars produces one row with a null bar.
    """
    explode = posexplode_outer if keep_barless else posexplode
    return payloads.select("*", explode("bars").alias("position", "bar")).drop("bars")


def flatten_bars(exploded: DataFrame) -> DataFrame:
    """Flatten the `bar` struct into typed columns."""
    fields = {name: col("bar")[key] for name, key in PAYLOAD_KEYS.items()}
    return exploded.withColumns({**fields, "date": parse_date(fields["date"])}).drop(
        "bar"
    )


def decode_bars(raw: DataFrame, keep_barless: bool = False) -> DataFrame:
    """Decode all bars without validation, keeping raw metadata and copying `ticker` to `symbol`."""
    payloads = parse_payloads(raw).drop("data").withColumn("symbol", col("ticker"))
    return flatten_bars(explode_bars(payloads, keep_barless))


def lacks(field: str) -> Column:
    """Return whether `field` is missing from a decoded bar."""
    return is_missing(field) if field in PRICES else col(field).isNull()


def is_valid_bar() -> Column:
    return ~reduce(or_, [lacks(field) for field in REQUIRED_FIELDS])


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Keep bars that have all required fields. Values are not checked for plausibility."""
    return bars.where(is_valid_bar())


def extract_valid_bars(raw: DataFrame) -> DataFrame:
    """Return the valid bars from all loads, including duplicates."""
    return drop_incomplete(decode_bars(raw))


def dedup_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping an arbitrary row to avoid a sort."""
    return bars.dropDuplicates(list(BAR_KEY))


def dedup_latest(
    rows: DataFrame, keys: Sequence[str] = BAR_KEY, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Deduplicate by `keys`, keeping the greatest row by `order` (null lowest, NaN highest).

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)


def one_bar_per_day(bars: DataFrame, keep: DedupStrategy = "latest") -> DataFrame:
    """Deduplicate bars by symbol and date and select the `LOADED_BARS` columns."""
    dedup = {"latest": dedup_latest, "any": dedup_bars}[keep]
    # `ticker` duplicates `symbol`, so add it afterwards to keep it out of the shuffle.
    deduped = dedup(bars.select(*BAR_KEY, *LOAD_ORDER))
    return deduped.withColumn("ticker", col("symbol")).select(*LOADED_BARS.names)


def with_inserted_at(bars: DataFrame, inserted_at: datetime) -> DataFrame:
    return bars.withColumn("inserted_at", timestamp_literal(inserted_at)).select(
        *PRICE_WAREHOUSE.names
    )


def curate(
    raw: DataFrame,
    inserted_at: datetime,
    keep: DedupStrategy = "latest",
    dedup_fn: Callable[[DataFrame, DedupStrategy], DataFrame] = one_bar_per_day,
) -> DataFrame:
    """Build warehouse rows from raw payloads with one parse and one shuffle.

    Invalid bars are dropped first, so an invalid correction never replaces a valid older version.
    Pass a custom `dedup_fn` to filter the valid bars to specific dates before the shuffle.
    """
    return with_inserted_at(dedup_fn(extract_valid_bars(raw), keep), inserted_at)


def preview(
    raw: DataFrame, rows: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `rows` rows untruncated, in arbitrary order unless `order_by` is given."""
    return (raw.orderBy(*order_by) if order_by else raw).limit(rows)


def numbered_preview(
    raw: DataFrame, rows: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the `preview` with a 1-based `position` and the table's row count as `raw_rows`."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    row_count = lit(raw.count()).cast("long").alias("raw_rows")
    return preview(raw, rows, order_by).select(position, "*", row_count)
