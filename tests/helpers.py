"""Test helpers for building small tables and comparing results."""

import io
import json
import math
import uuid
from contextlib import redirect_stdout
from datetime import date, datetime, time
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.schemas import (
    PAYLOAD_KEYS,
    PRICE_WAREHOUSE,
    PROVIDER_BARS,
    PROVIDER_ERRORS,
    RAW_PAYLOADS,
)
from pricelake.session import session_setting
from pricelake.sources.datasets import TABLE_SCHEMAS
from pricelake.sources.providers import TableProvider

LOAD_TIMESTAMP = datetime(2025, 12, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*arguments, **options):
    raise SimulatedCrash


def crash_before_commit(table):
    """Patch `table` so that a write crashes after writing its files but before committing them."""
    return mock.patch.object(table, "_commit", stop)


def crash_between_commits(table):
    """Patch `table` so that a two-table write crashes after the other table has committed."""
    return mock.patch.object(table, "_close_intent", stop)


def get_physical_plan(df):
    """Return the physical plan as text, with its filters untruncated."""
    long_metadata = session_setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "2000"
    )
    with long_metadata, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_recording_client(folder):
    """Return a fake client that serves one bar per weekday, and a function that lists its calls.

    Each call returns different prices. The ticker DOWN raises an error, and NONE has no bars.
    """
    Path(folder).mkdir()

    def download(ticker, start_date, end_date):
        Path(folder, uuid.uuid4().hex).write_text(f"{ticker} {start_date} {end_date}")
        if ticker == "DOWN":
            raise TimeoutError(f"made-up outage {uuid.uuid4()}")
        days = pd.bdate_range(start_date, end_date)[: 0 if ticker == "NONE" else None]
        return pd.DataFrame(
            uuid.uuid4().int % 10**9, days, list(PAYLOAD_KEYS.values())[1:]
        )

    return download, lambda: sorted(
        call_file.read_text() for call_file in Path(folder).iterdir()
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples in schema order, or from dicts that may omit fields."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_bar(day, close=10.0, **fields):
    """Build a valid payload bar."""
    prices = dict.fromkeys(["Open", "High", "Low", "Close", "Adj Close"], close)
    return {"Date": str(day), **prices, "Volume": 100, **fields}


def make_payload_row(ticker, content, loaded_at=LOAD_TIMESTAMP, period="10y"):
    """Build a raw payload row, serializing `content` to JSON unless it is a string or None."""
    data = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return (data, ticker, period, "1d", loaded_at)


def make_warehouse_row(
    symbol, day, close=10.0, loaded_at=LOAD_TIMESTAMP, inserted_at=None, volume=100
):
    """Build a warehouse row with every price set to `close`."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return (
        symbol,
        day,
        *[close] * 5,
        volume,
        symbol,
        loaded_at,
        inserted_at or loaded_at,
    )


def make_raw_df(spark, rows):
    return make_df(spark, rows, RAW_PAYLOADS)


def make_warehouse_df(spark, rows):
    return make_df(spark, rows, PRICE_WAREHOUSE)


def make_table_provider(spark, *tickers, day=date(2025, 12, 31), failing=()):
    """Build a provider with one bar per ticker."""
    bars = [
        (ticker, datetime.combine(day, time()), *[10.0] * 5, 100) for ticker in tickers
    ]
    errors = [(ticker, "made-up outage") for ticker in failing]
    return TableProvider(
        make_df(spark, bars, PROVIDER_BARS), make_df(spark, errors, PROVIDER_ERRORS)
    )


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row):
    # Sort by non-float values first, so that floating-point error cannot reorder the rows.
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that two lists of tuples match, ignoring order and treating NaNs as equal."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_sql(folder, sql):
    """Run DuckDB SQL over the tables in `folder`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def load_price_histories(folder):
    """Load the latest bars with a valid adjusted close into pandas, sorted, with `log_return`."""
    latest_bars_sql = """
        SELECT DISTINCT ON (symbol, date) symbol, date, adj_close, volume
        FROM price_warehouse ORDER BY load_timestamp DESC, inserted_at DESC
    """
    valid_bars_sql = f"FROM ({latest_bars_sql}) WHERE isfinite(adj_close) AND adj_close > 0 ORDER BY symbol, date"
    bars = run_sql(folder, valid_bars_sql).to_pandas()
    return bars.assign(
        log_return=np.log(bars.adj_close / bars.groupby("symbol").adj_close.shift())
    )
