"""A Spark data source for a market data client, with filter pushdown on `ticker` and `date`.

    prices = ProviderSource(spark, download, DateRange.trailing("10y", today))
    prices.where("ticker = 'SPY' AND date BETWEEN '2025-12-01' AND '2025-12-05'").show()

This example makes a single request for that week. Requests are planned on the driver, so jobs that
fetch arbitrarily large watchlists use `providers.ClientProvider` instead.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from pricelake.functions.times import DateRange
from pricelake.schemas import DATE, PROVIDER_RESPONSES, extend_schema
from pricelake.session import checkpoint, session_setting
from pricelake.sources.providers import Download, call_client

PROVIDER_TABLE_SCHEMA = extend_schema(PROVIDER_RESPONSES, date=DATE)


class ProviderSource:
    """A source of bars for `tickers` within `days` that fetches only what a filter requires.

    If `tickers` is omitted, any ticker can be queried, but the filter must specify which. See
    `ClientProvider` for `download` and `concurrency`.
    """

    def __init__(
        self,
        spark: SparkSession,
        download: Download,
        days: DateRange,
        tickers: Collection[str] | None = None,
        concurrency: int = 16,
    ) -> None:
        self._spark = spark
        self._format = format_name = f"provider_{uuid.uuid4().hex}"

        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> StructType:
                return PROVIDER_TABLE_SCHEMA

            def reader(self, schema: StructType) -> DataSourceReader:
                return RequestPlanner(download, days, tickers, concurrency)

        spark.dataSource.register(Source)

    def where(self, condition: Column | str) -> DataFrame:
        """Fetch the rows matching `condition` and checkpoint them to avoid repeated requests.

        A failed request produces one row with `error` set. Its `date` is the last requested date,
        so the date range in `condition` does not filter it out.
        """
        # Spark keeps one set of pushed filters per loaded source, so reusing it with a different
        # filter would lose rows. Load the source separately for each condition.
        with session_setting(
            self._spark, "spark.sql.python.filterPushdown.enabled", "true"
        ):
            return checkpoint(
                self._spark.read.format(self._format).load().where(condition)
            )


class RequestPlanner(DataSourceReader):
    """Prunes tickers and dates using pushed-down filters, then makes one request per ticker."""

    def __init__(
        self,
        download: Download,
        days: DateRange,
        tickers: Collection[str] | None,
        concurrency: int,
    ) -> None:
        self.download = download
        self.concurrency = concurrency
        self.first, self.last = days.first, days.last
        self.tickers = None if tickers is None else set(tickers)

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Narrow the requests using supported filters. Return all filters for Spark to reapply."""
        for predicate in filters:
            match predicate:
                case EqualTo(("ticker",), ticker):
                    self._only([ticker])
                case In(("ticker",), tickers):
                    self._only(tickers)
                case EqualTo(("date",), day):
                    self.first, self.last = max(self.first, day), min(self.last, day)
                case In(("date",), days) if days := set(days) - {None}:
                    self.first, self.last = max(self.first, min(days)), min(
                        self.last, max(days)
                    )
                case GreaterThanOrEqual(("date",), day):
                    self.first = max(self.first, day)
                case LessThanOrEqual(("date",), day):
                    self.last = min(self.last, day)
                case GreaterThan(("date",), day) if day < day.max:
                    self.first = max(self.first, day + timedelta(days=1))
                case LessThan(("date",), day) if day > day.min:
                    self.last = min(self.last, day - timedelta(days=1))
        return filters

    def partitions(self) -> Sequence[InputPartition]:
        if self.tickers is None:
            raise ValueError(
                "name the tickers, in a filter with = or IN, or for the whole source"
            )
        tickers = sorted(self.tickers) if self.first <= self.last else []
        num_partitions = max(1, min(self.concurrency, len(tickers)))
        return [
            InputPartition(tickers[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for ticker in partition.value:
            batch = call_client(self.download, ticker, self.first, self.last)
            dates = pc.if_else(
                batch["error"].is_valid(), self.last, batch["bar_ts"].cast(pa.date32())
            )
            in_range = pc.and_(
                pc.greater_equal(dates, self.first), pc.less_equal(dates, self.last)
            )
            yield batch.append_column("date", dates).filter(in_range)

    def _only(self, tickers: Collection[str | None]) -> None:
        requested = set(tickers) - {None}
        self.tickers = requested if self.tickers is None else self.tickers & requested
