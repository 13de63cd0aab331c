"""Daily ELT job: check the provider, fetch and land payloads, load the warehouse and report."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricelake.functions.times import DateRange, timestamp_literal, utc_now
from pricelake.jobs.ingest import fetch_and_land, land_and_log
from pricelake.jobs.load import LOAD_MODES, loader
from pricelake.jobs.reporting import log
from pricelake.operators.curation import classify_payloads
from pricelake.operators.landing import DEFAULT_PERIOD, source_available
from pricelake.operators.universe import require_symbols
from pricelake.schemas import LONG, STRING, make_schema
from pricelake.sources.lookups import stamped
from pricelake.sources.providers import Provider
from pricelake.sources.tables import FolderTable, Receipt, Table

RUN_REPORT_SCHEMA = make_schema(
    symbol=STRING,
    payloads=LONG,
    bars_fetched=LONG,
    bars_appended=LONG,
    warehouse_rows=LONG,
)


class ProviderUnavailableError(RuntimeError):
    """Raised when the provider has no bar for the canary symbol for the run date."""


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run. `stage` and `error` are set only on failure."""

    run_date: date
    stage: str | None = None
    error: Exception | None = None

    def __str__(self) -> str:
        if self.error is None:
            return f"the run of {self.run_date} succeeded"
        return f"the run of {self.run_date} failed at '{self.stage}': {self.error}"


@dataclass(frozen=True)
class RunSettings:
    """Freshness check, load and notification settings for a daily run.

    `canary` is a symbol that trades every day. The provider is considered up to date if it has a
    canary bar within `canary_period`, which must exceed one day for runs on non-trading days.
    `patience` is the timeout for that check and `poll` is the polling interval. `mode` is the load
    mode passed to `loader`. If `curate_all` is false, only payloads from the run's landing date
    are read. `notify` is a callback that receives the outcome, for example to send an email.
    """

    canary: str
    canary_period: str = "1d"
    mode: str | None = None
    curate_all: bool = True
    period: str = DEFAULT_PERIOD
    patience: timedelta = timedelta(minutes=5)
    poll: timedelta = timedelta(seconds=30)
    notify: Callable[[RunOutcome], None] | None = None

    def __post_init__(self) -> None:
        if self.mode not in (None, *LOAD_MODES):
            raise ValueError(
                f"unknown mode {self.mode!r}; choose from {', '.join(LOAD_MODES)}"
            )


def run_elt(
    run_date: date,
    watchlist: DataFrame,
    provider: Provider,
    raw: Table,
    warehouse: Table,
    settings: RunSettings,
    fetch_log: FolderTable | None = None,
) -> DataFrame:
    """Run the ELT for `run_date` and return one `RUN_REPORT_SCHEMA` row per symbol in either table.

    The raw and warehouse writes are each committed with a `Receipt` for the run date, which makes
    them idempotent. A retry resumes at the failed stage, and rerunning a completed run only repeats
    the reporting. `fetch_log` gets one entry per landed payload, from the same provider response.
    """
    writer_id = f"daily run {run_date}"

    def report_outcome(outcome: RunOutcome) -> None:
        (log.error if outcome.error else log.info)("%s", outcome)
        if settings.notify:
            settings.notify(outcome)

    @contextmanager
    def stage(name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            report_outcome(RunOutcome(run_date, name, error))
            raise

    with stage("check tables"):
        raw.check()
        warehouse.check()
        if fetch_log:
            fetch_log.settle(raw)
        landing_token, load_token = raw.last_token(writer_id), warehouse.last_token(
            writer_id
        )
    if landing_token is None:
        with stage("check watchlist"):
            require_symbols(watchlist)
        with stage("check provider"):
            wait_for_provider(watchlist.sparkSession, provider, run_date, settings)
        with stage("fetch and land"):
            now, period = utc_now(), settings.period
            landing_token = now.isoformat()
            if fetch_log:
                land_and_log(
                    watchlist,
                    provider,
                    raw,
                    fetch_log,
                    run_date,
                    now,
                    period,
                    writer_id,
                )
            else:
                receipt = Receipt(writer_id, landing_token)
                fetch_and_land(watchlist, provider, raw, run_date, now, period, receipt)
    landed_at = datetime.fromisoformat(landing_token)
    if load_token is None:
        with stage("curate and load"):
            now, load_range = utc_now(), (
                None if settings.curate_all else DateRange.day(landed_at)
            )
            load_token = now.isoformat()
            loader(warehouse, settings.mode)(
                raw, warehouse, now, Receipt(writer_id, load_token), load_range
            )
    report_outcome(RunOutcome(run_date))
    fetched_counts = _count_fetched_bars(raw, fetch_log, landed_at)
    return build_run_report(
        raw.read(), fetched_counts, warehouse.read(), datetime.fromisoformat(load_token)
    )


def wait_for_provider(
    spark: SparkSession, provider: Provider, run_date: date, settings: RunSettings
) -> None:
    """Poll until the provider has a recent canary bar, or raise on timeout."""
    canary_df = spark.range(1).select(lit(settings.canary).alias("ticker"))
    period = settings.canary_period
    poll_seconds = settings.poll.total_seconds()
    deadline = time.monotonic() + settings.patience.total_seconds()
    while (
        source_available(canary_df, provider, run_date, period, period)
        .where("available")
        .isEmpty()
    ):
        if time.monotonic() + poll_seconds > deadline:
            raise ProviderUnavailableError(
                f"the provider has no bar of {settings.canary} for {run_date}"
            )
        log.info("the provider has no bar of %s for %s yet", settings.canary, run_date)
        time.sleep(poll_seconds)


def _count_fetched_bars(
    raw: Table, fetch_log: Table | None, landed_at: datetime
) -> DataFrame:
    """Count the bars landed per symbol at `landed_at`, parsing the payloads if there is no log."""
    if fetch_log:
        counts = stamped(fetch_log, "logged_at", landed_at).select(
            "ticker", "logged_bars"
        )
    else:
        counts = classify_payloads(stamped(raw, "load_timestamp", landed_at)).select(
            "ticker", "bar_count"
        )
    return counts.toDF("symbol", "bars_fetched")


def build_run_report(
    raw: DataFrame, fetched_counts: DataFrame, warehouse: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return per-symbol row counts for both tables, plus the bars this run fetched and appended."""
    is_appended = col("inserted_at") == timestamp_literal(loaded_at)
    counts = (
        raw.select(col("ticker").alias("symbol"), lit(1).alias("payloads"))
        .unionByName(fetched_counts, allowMissingColumns=True)
        .unionByName(
            warehouse.select(
                "symbol",
                is_appended.cast("int").alias("bars_appended"),
                lit(1).alias("warehouse_rows"),
            ),
            allowMissingColumns=True,
        )
    )
    totals = [F.sum(name).alias(name) for name in RUN_REPORT_SCHEMA.names[1:]]
    return counts.groupBy("symbol").agg(*totals).fillna(0)
