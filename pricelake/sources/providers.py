"""Daily price history providers, backed by either tables or a user-supplied client."""

import logging
import traceback
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode, format_string, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.functions.times import DateRange, date_literal, cast_to_date
from pricelake.operators.skew import skew_aware_join
from pricelake.operators.universe import filter_universe
from pricelake.schemas import (
    BAR_VALUES,
    PAYLOAD_KEYS,
    PROVIDER_RESPONSES,
    PROVIDER_BARS,
    RANGE_RESPONSES,
)
from pricelake.session import checkpoint

log = logging.getLogger(__name__)

# Called with a ticker and the first and last dates to fetch, both inclusive.
Download = Callable[[str, date, date], pd.DataFrame]


class Provider(Protocol):
    """A source of daily bars."""

    def history(self, symbols_df: DataFrame, date_range: DateRange) -> DataFrame:
        """Fetch bars for the distinct tickers in `symbols_df`, in the `PROVIDER_RESPONSES` schema.

        Each ticker yields its bars within `date_range`, one row with the error message, type and
        traceback, or no rows. The result may be read more than once and must not change between
        reads.
        """

    def ranges(self, requests_df: DataFrame) -> DataFrame:
        """Like `history`, but each request has its own `ticker`, `first_day` and `last_day`.

        A ticker's ranges must not overlap. The result uses the `RANGE_RESPONSES` schema, in which
        each row includes the date range of its request.
        """


def project_bar_fields(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and cast the provider bar columns. `column_mapping` overrides their source names."""
    return df.select(
        *[
            F.col(f"`{column_mapping.get(col.name, col.name)}`")
            .cast(col.dataType)
            .alias(col.name)
            for col in PROVIDER_BARS
        ]
    )


def filter_lookback(bars_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the provider bars within `date_range`, excluding those with a null timestamp."""
    return bars_df.where(date_range.covers("bar_ts"))


@dataclass(frozen=True)
class TableProvider:
    """Serves history from a table of bars. A ticker in `errors` fails with its `message`."""

    bars: DataFrame
    errors: DataFrame
    columns: Mapping[str, str] = field(default_factory=dict)

    def history(self, symbols_df: DataFrame, date_range: DateRange) -> DataFrame:
        bars_df = filter_lookback(
            project_bar_fields(self.bars, self.columns), date_range
        )
        successful_df = symbols_df.join(self.errors, "ticker", "left_anti")
        failures_df = self._failures(_with_date_range(symbols_df, date_range)).drop(
            "first_day", "last_day"
        )
        return filter_universe(bars_df, successful_df).unionByName(
            failures_df, allowMissingColumns=True
        )

    def ranges(self, requests_df: DataFrame) -> DataFrame:
        successful_df = requests_df.join(self.errors, "ticker", "left_anti")
        request_days_df = successful_df.withColumn(
            "day", explode(sequence("first_day", "last_day"))
        )
        bars_df = project_bar_fields(self.bars, self.columns).withColumn(
            "day", cast_to_date("bar_ts")
        )
        matched_df = skew_aware_join(
            bars_df, request_days_df, ["ticker", "day"], "inner"
        )
        responses_df = matched_df.unionByName(
            self._failures(requests_df), allowMissingColumns=True
        )
        return responses_df.select(*RANGE_RESPONSES.names)

    def _failures(self, requests_df: DataFrame) -> DataFrame:
        request_cols = ["ticker", "first_day", "last_day"]
        formatted_args = concat_ws(", ", *request_cols)
        trace = format_string(
            "TableProvider.history(%s): listed as failing", formatted_args
        )
        return self.errors.join(requests_df, "ticker").select(
            *request_cols,
            F.col("message").alias("error"),
            lit("ListedFailure").alias("error_type"),
            trace.alias("trace"),
        )


@dataclass(frozen=True)
class ClientProvider:
    """Calls `download(ticker, first_day, last_day)` on the executors, once per request.

    `download` returns a pandas DataFrame with columns named after the payload keys. The date may be
    the index, and the columns may be a MultiIndex. Exceptions are logged on the executor and
    returned as an error row for that symbol. Task retries repeat the call, so `download` must be
    read-only. At most `concurrency` calls run at once.
    """

    download: Download
    concurrency: int = 16

    def history(self, symbols_df: DataFrame, date_range: DateRange) -> DataFrame:
        return self.ranges(_with_date_range(symbols_df, date_range)).select(
            *PROVIDER_RESPONSES.names
        )

    def ranges(self, requests_df: DataFrame) -> DataFrame:
        download = self.download

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                response = call_client(download, **request)
                for name in ("first_day", "last_day"):
                    response = response.append_column(
                        name, pa.repeat(request[name], len(response))
                    )
                yield response

        params_df = requests_df.select("ticker", "first_day", "last_day")
        repartitioned_df = params_df.repartition(
            self.concurrency, "ticker", "first_day"
        )
        in_range = cast_to_date("bar_ts").between(F.col("first_day"), F.col("last_day"))
        responses_df = repartitioned_df.mapInArrow(fetch_partition, RANGE_RESPONSES)
        return checkpoint(responses_df.where(in_range | F.col("error").isNotNull()))


def call_client(
    download: Download, ticker: str, first_day: date, last_day: date
) -> pa.RecordBatch:
    """Call `download` and return its bars as `PROVIDER_RESPONSES`, or one error row on failure."""
    schema = to_arrow_schema(PROVIDER_RESPONSES)
    try:
        return _to_record_batch(ticker, download(ticker, first_day, last_day), schema)
    except Exception as error:
        log.exception("the request for %s failed", ticker)
        error_row = {
            "ticker": ticker,
            "error": str(error),
            "error_type": type(error).__qualname__,
            "trace": traceback.format_exc(),
        }
        return pa.RecordBatch.from_pylist([error_row], schema)


def _with_date_range(symbols_df: DataFrame, date_range: DateRange) -> DataFrame:
    bounds = {
        "first_day": date_literal(date_range.first),
        "last_day": date_literal(date_range.last),
    }
    return symbols_df.select("ticker").withColumns(bounds)


def _to_record_batch(
    ticker: str, pdf: pd.DataFrame, schema: pa.Schema
) -> pa.RecordBatch:
    if pdf.empty:
        return pa.RecordBatch.from_pylist([], schema)
    pdf = pdf.set_axis(pdf.columns.get_level_values(0), axis="columns")
    timestamps = pd.DatetimeIndex(pdf.get(PAYLOAD_KEYS["date"], pdf.index))
    columns = {
        "ticker": [ticker] * len(pdf),
        # Exchange local time determines the trading day, so drop the time zone without converting.
        "bar_ts": timestamps.tz_localize(None),
        **dict.fromkeys(["error", "error_type", "trace"], [None] * len(pdf)),
    }
    for name in BAR_VALUES:
        values = pdf[PAYLOAD_KEYS[name]]
        data_type = schema.field(name).type
        # pandas stores missing integers as NaN, so convert those to null. Preserve NaN in prices.
        columns[name] = pa.array(
            values, data_type, from_pandas=pa.types.is_integer(data_type)
        )
    return pa.RecordBatch.from_pydict(columns, schema)
