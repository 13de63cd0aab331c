"""Storage layouts of the tables written by the batch jobs.

Payloads are partitioned by load date and bars by year, so an incremental load or backfill rewrites
only the affected partitions. Sorting by symbol lets Parquet skip most of a file when a query
filters on one symbol.
"""

from pyspark.sql.types import ArrayType, BooleanType, IntegerType, VariantType

from pricelake.functions.payloads import WRITE_OPTIONS
from pricelake.operators.curation import one_bar_per_day
from pricelake.schemas import (
    BAR_KEY,
    BAR_VALUE_TYPES,
    DATE,
    DOUBLE,
    LOADED_BARS,
    LONG,
    PAYLOAD_BAR,
    PRICE_WAREHOUSE,
    RAW_PAYLOADS,
    STRING,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from pricelake.sources.tables import Layout, Partition

BY_YEAR = Partition("year", "year({})", follows="date")
BY_LOAD_DAY = Partition("load_date", "date({})", follows="load_timestamp")


def partition_by_day(column: str) -> Partition:
    """Return a daily partition spec on a date or timestamp `column`, for streaming sinks."""
    return Partition("day", "date({})", follows=column)


RAW = Layout(RAW_PAYLOADS, BY_LOAD_DAY)
WAREHOUSE = Layout(PRICE_WAREHOUSE, BY_YEAR, BAR_KEY)
COMPACTED_WAREHOUSE = Layout(
    extend_schema(PRICE_WAREHOUSE, copies=LONG), BY_YEAR, BAR_KEY
)
# Writes the same files from input that already has a `year` column. Presorted input skips the sort.
COMPACTED_WITH_YEAR = Layout(
    extend_schema(COMPACTED_WAREHOUSE.schema, year=IntegerType()),
    Partition("year", "year"),
    BAR_KEY,
)
CLEAN_BARS = Layout(LOADED_BARS, BY_YEAR, BAR_KEY)
LIVE_BARS = Layout(LOADED_BARS, BY_YEAR, BAR_KEY, combine=one_bar_per_day)

FETCH_LOG = Layout(
    make_schema(
        **dict.fromkeys(["ticker", "outcome", "level", "message"], STRING),
        logged_bars=LONG,
        error_type=STRING,
        trace=STRING,
        logged_at=TIMESTAMP,
    ),
    Partition("log_date", "date({})", follows="logged_at"),
)

QUARANTINE = Layout(
    make_schema(
        ticker=STRING,
        load_timestamp=TIMESTAMP,
        position=IntegerType(),
        date=DATE,
        reason=STRING,
        recovered=BooleanType(),
    )
)

BAR_VERSIONS = Layout(
    make_schema(
        symbol=STRING,
        date=DATE,
        version=IntegerType(),
        **BAR_VALUE_TYPES,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    BY_YEAR,
    (*BAR_KEY, "version"),
)

VARIANT_PAYLOADS = Layout(
    make_schema(
        payload=VariantType(),
        unparsed=STRING,
        ticker=STRING,
        request_period=STRING,
        request_interval=STRING,
        load_timestamp=TIMESTAMP,
    )
)

SYMBOL_DOCUMENTS = Layout(
    make_schema(symbol=STRING, bars=ArrayType(PAYLOAD_BAR)),
    file_format="json",
    options={**WRITE_OPTIONS, "mode": "FAILFAST"},
)

TRADED_VALUE = Layout(
    make_schema(
        level=STRING,
        year=IntegerType(),
        month=IntegerType(),
        bars=LONG,
        symbols=LONG,
        volume=LONG,
        traded_value=DOUBLE,
    )
)

# Layouts of the reporting mart, keyed by table name.
MART = {
    "symbols": Layout(
        make_schema(
            symbol=STRING,
            symbol_key=LONG,
            watched=BooleanType(),
            first_date=DATE,
            last_date=DATE,
        )
    ),
    "dates": Layout(
        make_schema(
            date=DATE,
            **dict.fromkeys(["date_key", "year", "quarter"], IntegerType()),
            trading_day=BooleanType(),
        )
    ),
    "facts": Layout(
        make_schema(symbol_key=LONG, date_key=IntegerType(), **BAR_VALUE_TYPES),
        Partition("year", "date_key div 10000"),
        ("symbol_key", "date_key"),
    ),
}
