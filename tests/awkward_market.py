"""Generate a small market dataset with frequent ties, duplicates, gaps and invalid values.

All tickers, messages and corrupted payloads are synthetic. Values are drawn from small sets so
that they collide often.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from pricelake.plans.parameters import BENCHMARK
from pricelake.sources.datasets import TABLE_SCHEMAS
from tests.helpers import write_rows

SYMBOLS = [
    BENCHMARK,
    "AB",
    "ab",
    "AB ",
    "Å/B",
    "^I=X",
    "𝒜.Q",
    "ｚ",
    "FLAT",
    "O'K",
    "",
    *"CDEFGHIJ",
]
BAD_PRICES = [0.0, -0.0, -3.5, math.nan, math.inf, -math.inf]
BAD_DATES = [
    "2025-02-30",
    "2025-1-5",
    "2025-03-04 00:00:00",
    " 2025-03-04",
    "0000-01-01",
    5,
    None,
]
BROKEN_PAYLOADS = [
    *[None, "", "  ", "null", "7", "NaN", '"text"', "<html>"],
    *["[]", " [ ] ", "{}", "[null]", "[[]]"],
    *[
        '[{"Date": "2025-03-04", "Open": 1',
        '[1, {"Date": "2025-03-04"}]',
        "[{}] x",
        "[{}][{}]",
    ],
    *[
        '{"error": ""}',
        '{"error": "a \\"b\\"\\n\\u00fc"}',
        '{"error": null}',
        '[{"error": "x"}]',
    ],
    "[{'Date': '2025-03-04'}]",
]


def write_edge_case_market(folder, seed=0):
    rng = random.Random(seed)
    days = _trading_days()
    tables = {
        "trading_days": [_make_session_row(day) for day in days],
        "watchlist": [
            (ticker,) for ticker in [*SYMBOLS[:-3], "AB", None, "NEW", " AB"]
        ],
        "provider_errors": [
            ("ab", ""),
            ("C", 'it said "no"\n応答なし'),
            ("J", "unwatched"),
        ],
        "provider_bars": _generate_provider_bars(rng),
        "raw_payloads": _generate_raw_payloads(rng),
        "price_warehouse": _generate_warehouse_rows(rng, days),
        "trade_ticks": _generate_ticks(rng),
        "corporate_actions": _generate_corporate_actions(rng, days),
    }
    prints_by_key = {row[:2]: (*row[:6], row[7]) for row in tables["price_warehouse"]}
    tables["first_prints"] = [
        *prints_by_key.values(),
        *list(prints_by_key.values())[::13],
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _trading_days():
    calendar_days = (date(2024, 3, 1) + timedelta(offset) for offset in range(673))
    holidays = [(1, 1), (11, 27)]
    return [
        day
        for day in calendar_days
        if day.weekday() < 5 and (day.month, day.day) not in holidays
    ]


def _make_session_row(day):
    close_time = time(18) if day == date(2025, 11, 28) else time(21)
    return day, datetime.combine(day, time(14, 30)), datetime.combine(day, close_time)


def _random_price(rng, invalid_rate=0.04):
    return rng.choice(
        BAD_PRICES if rng.random() < invalid_rate else [10.0, 10.0, 10.0, 0.1 + 0.2]
    )


def _maybe_null(rng, value, null_rate=0.04):
    return None if rng.random() < null_rate else value


def _generate_provider_bars(rng):
    timestamps = [
        *[
            datetime(2015, 12, 31, 23, 59),
            datetime(2016, 1, 1),
            datetime(2017, 10, 15),
            None,
        ],
        *[datetime(2025, 12, 30), datetime(2025, 12, 31, 23, 59), datetime(2026, 1, 1)],
    ]
    rows = [
        (BENCHMARK, datetime(2025, 12, 31), *[10.0] * 5, 1),
        ("D", timestamps[0], *[1.0] * 5, 1),
    ]
    for ticker in [symbol for symbol in SYMBOLS if symbol not in ("D", "E")]:
        for _ in range(8):
            values = [
                *(_random_price(rng, 0.1) for _ in range(5)),
                rng.choice([0, 2**40]),
            ]
            values = [_maybe_null(rng, value) for value in values]
            rows.append((ticker, rng.choice(timestamps), *values))
    return rows + rows[::9]


def _generate_payload_bar(rng):
    days = [
        "2024-12-31",
        "2025-01-01",
        "2025-06-30",
        "2025-07-01",
        "2025-11-26",
        "2025-12-01",
    ]
    bar = {
        "Date": rng.choice([*days, "2025-12-31", "2026-02-01"]),
        "Open": 10,
        "High": 10.0,
    }
    bar |= {
        "Low": 10.0,
        "Close": _random_price(rng),
        "Adj Close": _random_price(rng, 0.2),
        "Volume": 100,
    }
    if rng.random() < 0.25:
        key = rng.choice([*bar, "close", 'odd "key"'])
        edge_values = [
            None,
            "10.0",
            "NaN",
            "-Infinity",
            100.0,
            1e22,
            200,
            True,
            [1],
            {"a": "b"},
            math.nan,
        ]
        bar[key] = rng.choice(BAD_DATES if key == "Date" else edge_values)
    if rng.random() < 0.05:
        del bar[rng.choice(list(bar))]
    return _maybe_null(rng, bar, 0.02)


def _generate_raw_payloads(rng):
    days = [
        date(2025, 11, 24),
        date(2025, 11, 27),
        date(2025, 12, 1),
        date(2025, 12, 25),
    ]
    times = [time(0), time(14, 30), time(14, 30, 0, 1), time(14, 59), time(23, 59, 59)]

    def make_row(ticker, data):
        loaded_at = datetime.combine(rng.choice(days), rng.choice(times))
        return data, ticker, rng.choice(["10y", "10y", "5d"]), "1d", loaded_at

    rows = [make_row(rng.choice(SYMBOLS[:6]), data) for data in BROKEN_PAYLOADS * 3]
    for ticker in [BENCHMARK] * 40 + SYMBOLS[:-1] * 4:
        bars = [_generate_payload_bar(rng) for _ in range(rng.randint(1, 9))]
        content = bars[0] if rng.random() < 0.05 else bars
        rows.append(make_row(ticker, json.dumps(content, indent=rng.choice([None, 1]))))
    return rows + rows[::7]


def _generate_warehouse_rows(rng, days):
    load_times = [
        datetime(2025, 10, 1),
        datetime(2025, 11, 24),
        datetime(2025, 12, 1, 14, 30),
    ]
    insert_times = [datetime(2025, 12, day) for day in (2, 3, 6)]
    rows = []
    for index, symbol in enumerate(SYMBOLS[1:-1] + SYMBOLS[:1]):
        has_long_history = symbol in (BENCHMARK, "FLAT", "AB")
        start = 0 if has_long_history else rng.randrange(len(days) - 20)
        end = len(days) - (
            15 if has_long_history or index % 3 else rng.randrange(len(days) - start)
        )
        history = [day for day in days[start:end] if rng.random() > 0.06]
        price_level = 4
        for day in [*history, date(2025, 11, 27), date(2025, 6, 1), date(2024, 2, 1)]:
            price_level = (
                4
                if symbol == "FLAT"
                else max(1, price_level + rng.choice([-1, 0, 0, 1]))
            )
            for inserted_at in rng.sample(
                insert_times, 3 if symbol == BENCHMARK else rng.randint(1, 2)
            ):
                close = 20.0 + price_level
                adj_close = close * (0.5 if day.year < 2025 else 1)
                values = [close, close + 1, close - 1, close, adj_close]
                if symbol == "FLAT":
                    values[4] = close
                elif rng.random() < 0.1:
                    values[rng.randrange(5)] = rng.choice([*BAD_PRICES, 240.0])
                values[4] = _maybe_null(rng, values[4], 0.02)
                volume = rng.choice([100] * 6 + [0, -5, 150, 300, 301, 2**33])
                rows.append(
                    (
                        symbol,
                        day,
                        *values,
                        volume,
                        symbol,
                        rng.choice(load_times),
                        inserted_at,
                    )
                )
    rows.append(
        ("J", date(2024, 2, 1), *[5.0] * 5, 1, "J", load_times[0], insert_times[0])
    )
    return rows + rows[::11]


def _generate_ticks(rng):
    days = [
        date(2025, 11, 26),
        date(2025, 11, 27),
        date(2025, 11, 28),
        date(2025, 12, 30),
    ]
    times = [
        time(0),
        time(14, 29, 59, 999999),
        time(14, 30),
        time(14, 35),
        time(18),
        time(21),
    ]
    delays = [0, 0, 60, 60.000001, 600, 600.000001, 200_000]
    rows = []
    for trade_id in rng.sample(range(5000), 900):
        ts = datetime.combine(rng.choice(days), rng.choice([*times, time(23, 59, 59)]))
        price = rng.choice(
            BAD_PRICES if rng.random() < 0.06 else [22.0, 23.5, 25.0, 240.0]
        )
        ticker = rng.choice([BENCHMARK] * 9 + SYMBOLS + ["NEW"])
        size = rng.choice([1, 5, 100, 100, 2**33, 0, -1])
        fields = [ticker, ts, price, size, rng.choice("XY")]
        received_at = ts + timedelta(seconds=rng.choice(delays))
        rows.append(
            (trade_id, *[_maybe_null(rng, field) for field in fields], received_at)
        )
    return rows + rows[::5] + rows[:1] * 50


def _generate_corporate_actions(rng, days):
    events = []
    for _ in range(160):
        action_type = rng.choice(["split", "split", "dividend", "Split", "spinoff"])
        day = rng.choice([*days[::40], date(2025, 1, 2), date(2025, 6, 1)])
        amount = rng.choice([2.0, 0.5, 3.0, *BAD_PRICES[:4], math.inf])
        fields = [rng.choice(SYMBOLS[:8]), day, action_type, amount, None]
        events.append([_maybe_null(rng, field) for field in fields])
    chain = [(f"OLD{index}", f"OLD{index + 1}") for index in range(21)]
    cycles = [
        ("C", "D"),
        ("D", "E"),
        ("E", "C"),
        ("F", "C"),
        ("G", "H"),
        ("H", "G"),
        ("I", "I"),
    ]
    ties = [("AB", "OLD3"), ("AB", "ab"), ("ab", None), (None, "AB"), ("OLD21", "Å/B")]
    events += [
        [old, days[9], "rename", None, new] for old, new in chain + cycles + ties
    ]
    events.append(["OLD5", days[1], "rename", None, "EARLIER"])
    events.append(["OLD6", None, "rename", None, "NEVER"])
    return [(index, *event) for index, event in enumerate(events)]
