"""Input table schemas and bar field names.

Timestamps are timezone-naive UTC values, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

BAR_KEY = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "adj_close", "volume")

# A bar is valid when all of these are present; the adjusted close is optional.
REQUIRED_FIELDS = ("date", *PRICES, "volume")

# The case-sensitive JSON key of each bar column in a payload.
PAYLOAD_KEYS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

PRICE_TYPES = dict.fromkeys(PRICES, DOUBLE)
BAR_VALUE_TYPES = {**PRICE_TYPES, "adj_close": DOUBLE, "volume": LONG}


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType([*schema.fields, *make_schema(**fields).fields])


PAYLOAD_BAR = make_schema(
    Date=STRING,
    **{PAYLOAD_KEYS[name]: data_type for name, data_type in BAR_VALUE_TYPES.items()}
)

WATCHLIST = make_schema(ticker=STRING)
PROVIDER_BARS = make_schema(ticker=STRING, bar_ts=TIMESTAMP, **BAR_VALUE_TYPES)
PROVIDER_ERRORS = make_schema(ticker=STRING, message=STRING)
PROVIDER_RESPONSES = extend_schema(
    PROVIDER_BARS, error=STRING, error_type=STRING, trace=STRING
)
RANGE_RESPONSES = extend_schema(PROVIDER_RESPONSES, first_day=DATE, last_day=DATE)

RAW_PAYLOADS = make_schema(
    data=STRING,
    ticker=STRING,
    request_period=STRING,
    request_interval=STRING,
    load_timestamp=TIMESTAMP,
)

LOADED_BARS = make_schema(
    symbol=STRING, date=DATE, **BAR_VALUE_TYPES, ticker=STRING, load_timestamp=TIMESTAMP
)
PRICE_WAREHOUSE = extend_schema(LOADED_BARS, inserted_at=TIMESTAMP)
FIRST_PRINTS = make_schema(symbol=STRING, date=DATE, **PRICE_TYPES, volume=LONG)

TRADE_TICKS = make_schema(
    trade_id=LONG,
    ticker=STRING,
    ts=TIMESTAMP,
    price=DOUBLE,
    size=LONG,
    venue=STRING,
    received_at=TIMESTAMP,
)

CORPORATE_ACTIONS = make_schema(
    action_id=LONG,
    ticker=STRING,
    ex_date=DATE,
    action_type=STRING,
    amount=DOUBLE,
    new_ticker=STRING,
)

TRADING_DAYS = make_schema(trade_date=DATE, opens_at=TIMESTAMP, closes_at=TIMESTAMP)
