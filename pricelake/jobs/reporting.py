"""Logging and metrics shared by all jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from pricelake.functions.times import DateRange
from pricelake.operators.curation import preview, repartition_payloads
from pricelake.schemas import RAW_PAYLOADS
from pricelake.sources.tables import Table

log = logging.getLogger("pricelake.jobs")


class ScanMetrics:
    """Job metrics for logging, collected through Spark observations during a write."""

    def __init__(self, counting: bool) -> None:
        self._counting = counting and log.isEnabledFor(logging.INFO)
        self._watched: list[tuple[str, Observation]] = []

    def watch(self, df: DataFrame, label: str, **aggregates: Column) -> DataFrame:
        """Return `df` with `aggregates` observed on its first action. The caller must run one."""
        if not self._counting:
            return df
        observation = Observation()
        self._watched.append((label, observation))
        return df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )

    def report(self) -> None:
        for label, observation in self._watched:
            try:
                summary = ", ".join(
                    f"{value or 0} {name}" for name, value in observation.get.items()
                )
            except Py4JJavaError:
                # Spark prunes upstream operators from the plan once it knows a result is empty.
                summary = "not counted, as nothing came of it"
            log.info("%s: %s", label, summary)


@contextmanager
def logged(job: str, counting: bool = True) -> Iterator[ScanMetrics]:
    """Log a job's start, metrics and completion. Exceptions are logged and re-raised.

    Set `counting=False` if the job's write will be skipped, as its metrics would never arrive.
    """
    log.info("%s: started", job)
    metrics = ScanMetrics(counting)
    try:
        yield metrics
    except Exception:
        log.exception("%s: failed", job)
        raise
    metrics.report()
    log.info("%s: done", job)


def scan_raw(
    raw: Table,
    metrics: ScanMetrics | None = None,
    load_dates: DateRange | None = None,
    preview_rows: int = 0,
) -> DataFrame:
    """Read payloads for parsing, optionally filtered to `load_dates` and counted in `metrics`.

    Logs `preview_rows` sample rows. This costs an extra read, so it is skipped unless INFO logging
    is enabled.
    """
    payloads = raw.scan("load_timestamp", load_dates) if load_dates else raw.read()
    payloads = payloads.select(*RAW_PAYLOADS.names)
    if preview_rows and log.isEnabledFor(logging.INFO):
        for row in preview(payloads, preview_rows).collect():
            log.info("for example %s", row.asDict())
    payloads = repartition_payloads(payloads)
    return (
        metrics.watch(payloads, f"read from {raw}", payloads=count("*"))
        if metrics
        else payloads
    )
