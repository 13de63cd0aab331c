"""Tests for payload parsing and serialization. The corrupted payloads are synthetic test data."""

import json
import math
from datetime import date, datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import to_json
from pricelake.jobs.publish import write_payload_variants
from pricelake.operators.curation import classify_payloads, decode_bars, is_valid_bar
from pricelake.operators.load_audit import (
    parse_variants,
    profile_payload_schema,
    summarize_variants,
)
from pricelake.schemas import BAR_VALUES, PROVIDER_BARS
from pricelake.sources.layouts import RAW, VARIANT_PAYLOADS
from tests.helpers import (
    assert_same_rows,
    make_bar,
    make_df,
    make_payload_row,
    make_raw_df,
    collect_sorted_rows,
)

VALID_BAR_JSON = json.dumps(make_bar("2024-01-02"))

# Each case is (payload text, expected status, decoded bar count, valid bar count).
PAYLOAD_CASES = [
    (f"[{VALID_BAR_JSON}]", "ok", 1, 1),
    (f" \n[ {VALID_BAR_JSON} ,\t{VALID_BAR_JSON} ]\r\n", "ok", 2, 2),
    (VALID_BAR_JSON, "ok", 1, 1),
    (f"[null,{VALID_BAR_JSON}]", "ok", 2, 1),
    ("{}", "ok", 1, 0),
    ('{"error": null}', "ok", 1, 0),
    ('[{"error": "inside an array"}]', "ok", 1, 0),
    ("[]", "empty", 0, 0),
    ('{"error": ""}', "source_error", 1, 0),
    ('{"error": 503}', "source_error", 1, 0),
    ('{"error": "got \\" +INF"}', "source_error", 1, 0),
    (json.dumps(make_bar("2024-01-02", error="beside a bar")), "source_error", 1, 0),
    *[
        (text, "malformed", 0, 0)
        for text in [
            *[
                None,
                "",
                " ",
                "null",
                "12",
                '"text"',
                "<html>",
                f"[1,{VALID_BAR_JSON}]",
                f'[{VALID_BAR_JSON},""]',
            ],
            *[
                f"[[{VALID_BAR_JSON}]]",
                f'[{VALID_BAR_JSON},{{"Date":',
                f"[{VALID_BAR_JSON},]",
                f"[{VALID_BAR_JSON}] trailing",
            ],
            *[
                f"[{VALID_BAR_JSON}][{VALID_BAR_JSON}]",
                f"[{VALID_BAR_JSON}],[{VALID_BAR_JSON}]",
                f"{VALID_BAR_JSON},{VALID_BAR_JSON}",
                f"[{VALID_BAR_JSON}]]",
            ],
            VALID_BAR_JSON.replace('"', "'"),
            *[
                f"[{VALID_BAR_JSON}],null] junk",
                f'[{VALID_BAR_JSON}],[{{"error":"x"}}]] junk',
                f"{VALID_BAR_JSON}],null] junk",
            ],
            *[
                f"[{VALID_BAR_JSON.replace('10.0', literal)}]"
                for literal in ("+INF", "-INF", "+Infinity")
            ],
        ]
    ],
]

# Each case replaces one field of a valid bar: (column, JSON key, JSON text, parsed value, bar is valid).
FIELD_CASES = [
    ("open", "Open", "null", None, False),
    ("open", "Open", '"10.0"', None, False),
    ("open", "Open", "[10.0]", None, False),
    ("open", "Open", "10", 10.0, True),
    ("close", "Close", "NaN", math.nan, False),
    ("close", "Close", '"NaN"', math.nan, False),
    ("high", "High", "Infinity", math.inf, True),
    ("low", "Low", '"-Infinity"', -math.inf, True),
    ("open", "Open", '"+INF"', None, False),
    ("low", "Low", ' "-INF"', None, False),
    ("adj_close", "Adj Close", '"+Infinity"', None, True),
    ("open", "Open", r'"\u002bINF"', None, False),
    ("high", "High", r'"-I\u004eF"', None, False),
    ("adj_close", "Adj Close", r'"\u002BInfinit\u0079"', None, True),
    ("open", "Open", r'null, "\u004fpen": "+INF"', None, False),
    ("high", "High", r'"\u0049nfinity"', math.inf, True),
    ("low", "Low", "-1.0", -1.0, True),
    ("adj_close", "Adj Close", "null", None, True),
    ("adj_close", "Adj Close", "NaN", math.nan, True),
    ("volume", "Volume", "0", 0, True),
    ("volume", "Volume", "5000000000", 5_000_000_000, True),
    ("volume", "Volume", "100.0", None, False),
    ("volume", "Volume", "9223372036854775808", None, False),
    ("date", "Date", '"2024-02-29"', date(2024, 2, 29), True),
    ("date", "Date", '"2025-02-29"', None, False),
    ("date", "Date", '"2024-1-5"', None, False),
    ("date", "Date", '"2024-01-05 10:00:00"', None, False),
    ("date", "Date", '"2024-01-05\\n"', None, False),
    ("date", "Date", "20240105", None, False),
]


def test_payload_status_and_bar_counts(spark):
    raw_df = make_raw_df(
        spark,
        [make_payload_row(str(i), case[0]) for i, case in enumerate(PAYLOAD_CASES)],
    )
    statuses = dict(collect_sorted_rows(classify_payloads(raw_df), "ticker", "status"))
    bars = collect_sorted_rows(decode_bars(raw_df).select("ticker", is_valid_bar()))

    for i, (text, *expected) in enumerate(PAYLOAD_CASES):
        valid_flags = [is_valid for ticker, is_valid in bars if ticker == str(i)]
        assert [statuses[str(i)], len(valid_flags), sum(valid_flags)] == expected, text


def test_invalid_field_does_not_affect_other_fields_or_bars(spark):
    texts = [
        json.dumps(
            [make_bar("2024-01-02", **{key: "?"}), make_bar("2024-01-03")]
        ).replace('"?"', text)
        for _, key, text, _, _ in FIELD_CASES
    ]
    raw_df = make_raw_df(
        spark, [make_payload_row(str(i), text) for i, text in enumerate(texts)]
    )
    decoded_rows = (
        decode_bars(raw_df).withColumn("valid", is_valid_bar()).toArrow().to_pylist()
    )
    rows_by_key = {(int(row["ticker"]), row["position"]): row for row in decoded_rows}

    for i, (column, _, text, expected_value, expected_valid) in enumerate(FIELD_CASES):
        modified_bar = rows_by_key[i, 0]
        assert_same_rows(
            [(modified_bar[column], modified_bar["valid"])],
            [(expected_value, expected_valid)],
        )
        assert all(
            modified_bar[name] is not None for name in BAR_VALUES if name != column
        ), text
        assert rows_by_key[i, 1]["valid"], text


prices = st.none() | st.floats()
bars = st.tuples(
    st.text(max_size=3),
    st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
    *[prices] * 5,
    st.none() | st.integers(-(2**63), 2**63 - 1),
)


@pytest.mark.parametrize("padding", [0, 300_000])
def test_schema_drift_reports_raw_json_types(spark, padding):
    text = (
        '[{"a": 1, "a": -0, "a": 1.0, "a": 1e2, "a": NaN, "a": "1", "a": "", "a": null, "a": false,'
        f' "a": ["x"], "a": {{"b": 1}}, "~\\"": "{"x" * padding}\\\\", "Open": 1{"0" * 40}}}]'
    )
    drift_df = profile_payload_schema(make_raw_df(spark, [make_payload_row("A", text)]))

    type_counts = dict(
        integer=2, float=3, string=2, null=1, boolean=1, array=1, object=1
    )
    expected = [
        ("a", json_type, count, False) for json_type, count in type_counts.items()
    ]
    expected += [('~"', "string", 1, False), ("Open", "integer", 1, True)]
    assert_same_rows(
        collect_sorted_rows(drift_df, "field", "json_type", "occurrences", "expected"),
        expected,
    )


def test_parse_variants_rejects_malformed_json_and_preserves_strings(spark):
    texts = [
        f"[{VALID_BAR_JSON}],null] junk",
        '1,[{"error":"x"}]] junk',
        '{"Open":+INF}',
        '{"Open":"+INF"}',
    ]
    raw_df = make_raw_df(
        spark, [make_payload_row(str(i), text) for i, text in enumerate(texts)]
    )

    parsed_df = parse_variants(raw_df).select("ticker", to_json("payload"), "unparsed")

    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == [
        *[(None, text) for text in texts[:3]],
        (texts[3], None),
    ]
