"""Tests for table contents after load and maintenance jobs, including crashes and reruns."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import desc
from pricelake.jobs import maintenance
from pricelake.operators.curation import (
    curate,
    decode_bars,
    numbered_preview,
    extract_valid_bars,
)
from pricelake.plans import loading
from pricelake.schemas import LOADED_BARS, WATCHLIST
from pricelake.sources import layouts
from pricelake.sources.datasets import Dataset, Sandbox
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_bar,
    make_df,
    make_payload_row,
    make_raw_df,
    collect_sorted_rows,
    crash_before_commit,
    make_warehouse_row,
)

NOVEMBER = datetime(2025, 11, 1)
DECEMBER = datetime(2025, 12, 1)
NOW = datetime(2026, 1, 1)
WAREHOUSE_ROWS = [
    make_warehouse_row("A", "2024-06-03", 1.0, NOVEMBER),
    make_warehouse_row("A", "2025-06-02", 2.0, NOVEMBER),
    make_warehouse_row("B", "2025-06-02", 3.0, NOW),
    make_warehouse_row("C", "2025-06-02", 4.0, DECEMBER),
]
PAYLOADS = [
    make_payload_row("A", [make_bar("2025-06-02", 5.0)], NOVEMBER),
    make_payload_row(
        "A", [make_bar("2025-06-02", 6.0), make_bar("2025-06-03", 7.0)], DECEMBER
    ),
    make_payload_row("B", [make_bar("2025-06-02", 8.0)], DECEMBER),
    make_payload_row("C", [make_bar("2025-06-02", 9.0)], DECEMBER),
]


def read_closes(table):
    return sorted(close for (close,) in collect_sorted_rows(table.read(), "close"))


def test_deduplication_keeps_one_intact_valid_row_per_key(spark, awkward_market):
    appended_rows = collect_sorted_rows(
        loading.curate_and_append(spark, awkward_market), *LOADED_BARS.names
    )
    valid_rows = collect_sorted_rows(
        extract_valid_bars(Dataset(spark, awkward_market).payloads), *LOADED_BARS.names
    )

    assert sorted(row[:2] for row in appended_rows) == sorted(
        {row[:2] for row in valid_rows}
    )
    assert set(map(repr, appended_rows)) <= set(map(repr, valid_rows))


def test_prune_raw_keeps_latest_bars_and_archives_once_after_crash(
    spark, awkward_market
):
    sandbox = Sandbox(spark, awkward_market)
    raw_table = sandbox.raw_table()
    archive_table = sandbox.new_table("archive", layouts.RAW)
    with crash_before_commit(raw_table), pytest.raises(SimulatedCrash):
        maintenance.prune_raw(raw_table, archive_table, date(2025, 12, 25))

    maintenance.prune_raw(raw_table, archive_table, date(2025, 12, 25))

    assert not archive_table.read().isEmpty()
    assert collect_sorted_rows(
        raw_table.read().union(archive_table.read())
    ) == collect_sorted_rows(sandbox.payloads.distinct())
    assert_same_rows(
        collect_sorted_rows(curate(raw_table.read(), NOW)),
        collect_sorted_rows(curate(sandbox.payloads, NOW)),
    )


def test_preview_returns_untruncated_rows_in_requested_order(spark):
    rows = [
        make_payload_row("B", "x" * 5000),
        make_payload_row("A", None),
        make_payload_row("C", "[]"),
    ]

    preview_df = numbered_preview(make_raw_df(spark, rows), 2, [desc("ticker")])

    assert collect_sorted_rows(preview_df) == [(1, *rows[2], 3), (2, *rows[0], 3)]
