"""Dates and symbols used by the named queries. Timestamps are fixed for reproducible results."""

from datetime import date, datetime

from pricelake.functions.times import DateRange

# This symbol trades every day, so it is both the provider health check and the market benchmark.
BENCHMARK = "ZUMBRA"

RUN_DATE = date(2025, 12, 31)
LANDED_AT = datetime(2026, 1, 1, 0, 0)
INSERTED_AT = datetime(2026, 1, 1, 1, 0)

BACKFILL_DAYS = DateRange(date(2025, 1, 1), date(2025, 6, 30))
ROLLBACK_DAYS = DateRange(date(2025, 12, 6), date(2025, 12, 6))
LATER_RUNS_FROM = datetime(2025, 12, 1)
KEEP_PAYLOADS_FROM = date(2025, 12, 25)
POINT_IN_TIME_DAYS = DateRange(date(2025, 11, 24), date(2025, 12, 31))
FRESHNESS_AS_OF = date(2025, 12, 5)

REPORT_YEAR = 2025
PERFORMANCE_AS_OF = date(2025, 11, 28)
CORRELATION_DAYS = DateRange(date(2025, 9, 1), date(2025, 11, 28))
PORTFOLIO_DAYS = DateRange(date(2025, 1, 1), date(2025, 11, 28))
TEST_FROM = date(2025, 9, 1)

PREVIEW_ORDER = (
    "ticker",
    "load_timestamp",
    "request_period",
    "request_interval",
    "data",
)
