from datetime import date, datetime, timedelta, timezone

import pytest

from pricelake.functions.times import DateRange, floor_time, timestamp_literal
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize(
    ("period", "as_of", "first"),
    [
        ("1d", date(2025, 12, 31), date(2025, 12, 31)),
        ("2wk", date(2025, 1, 14), date(2025, 1, 1)),
        ("1mo", date(2025, 3, 31), date(2025, 3, 1)),
        ("1y", date(2024, 2, 29), date(2023, 3, 1)),
        ("10y", date(2025, 12, 31), date(2016, 1, 1)),
        ("ytd", date(2025, 6, 1), date(2025, 1, 1)),
        ("max", date(2025, 6, 1), date.min),
    ],
)
def test_trailing_periods(period, as_of, first):
    assert DateRange.trailing(period, as_of) == DateRange(first, as_of)


@pytest.mark.parametrize("period", ["", "0d", "y", "1h", "-1d"])
def test_rejects_unknown_periods(period):
    with pytest.raises(ValueError, match="unknown period"):
        DateRange.trailing(period, date(2025, 1, 1))


def test_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2025, 1, 2), date(2025, 1, 1))


def test_time_functions_ignore_session_time_zone(spark):
    # This hour falls in a daylight saving time gap in the session time zone.
    timestamp = datetime(2017, 10, 15, 2, 44, 59, 999999, timezone(timedelta(hours=2)))
    df = spark.range(1).select(timestamp_literal(timestamp).alias("ts"))

    floored_df = df.select(
        floor_time("ts", 5).alias("five"), floor_time("ts", 60).alias("hour")
    )

    assert collect_sorted_rows(floored_df) == [
        (datetime(2017, 10, 15, 0, 40), datetime(2017, 10, 15))
    ]
