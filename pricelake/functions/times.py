"""Date ranges, request periods and time buckets, all independent of the session time zone."""

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, minute


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def timestamp_literal(moment: datetime) -> Column:
    """Return `moment` as a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def cast_to_date(name: str) -> Column:
    return col(name).cast("date")


def floor_time(name: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its `minutes`-long bucket, aligned to midnight."""
    minute_of_day = hour(name) * 60 + minute(name)
    midnight = cast_to_date(name).cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def subtract_months(day: date, months: int) -> date:
    """Subtract `months` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def get_period_base_date(period: str, as_of: date) -> date:
    """Return the day before the start of a trailing period such as 5d, 2wk, 1mo, 10y or ytd."""
    if period == "ytd":
        return date(as_of.year - 1, 12, 31)
    match = re.fullmatch(r"([1-9][0-9]*)(d|wk|mo|y)", period)
    if match is None:
        raise ValueError(
            f"unknown period {period!r}; write it like 5d, 2wk, 1mo, 10y or ytd"
        )
    count, unit = int(match[1]), match[2]
    if unit in ("d", "wk"):
        return as_of - timedelta(days=count * (7 if unit == "wk" else 1))
    return subtract_months(as_of, count * (12 if unit == "y" else 1))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def trailing(cls, period: str, as_of: date) -> "DateRange":
        """Return the trailing calendar period ending on `as_of`; `max` has no lower bound."""
        if period == "max":
            return cls(date.min, as_of)
        return cls(get_period_base_date(period, as_of) + timedelta(days=1), as_of)

    @classmethod
    def year(cls, year: int) -> "DateRange":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def day(cls, moment: datetime) -> "DateRange":
        return cls(moment.date(), moment.date())

    def covers(self, name: str) -> Column:
        """Check whether a date column, or a timestamp column's date, falls within the range."""
        return cast_to_date(name).between(
            date_literal(self.first), date_literal(self.last)
        )
