"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from pricelake.operators.curation import curate
from pricelake.operators.load_audit import load_accounting, reject_report
from pricelake.operators.revisions import evaluate_payload_retention
from pricelake.plans import market, series
from pricelake.session import session_setting
from pricelake.sources.datasets import Dataset
from tests.helpers import LOAD_TIMESTAMP


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def test_curation_parses_json_once_and_preaggregates_before_single_shuffle(
    spark, sample_market, plan_of
):
    plan = plan_of(
        curate(Dataset(spark, sample_market).read("raw_payloads"), LOAD_TIMESTAMP)
    )

    assert plan.count("from_json") == 1
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert "partial_max" in plan
    assert "struct<data:string,ticker:string,load_timestamp:timestamp_ntz>" in plan


@pytest.mark.parametrize("audit", [load_accounting, reject_report])
def test_audits_parse_json_once(spark, sample_market, plan_of, audit):
    plan = plan_of(audit(Dataset(spark, sample_market).read("raw_payloads")))

    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [
        series.daily_returns,
        series.moving_averages,
        series.rolling_volatility,
        series.max_drawdown,
        series.smoothed_indicators,
    ],
)
def test_series_queries_shuffle_twice_and_scan_five_columns(
    spark, sample_market, plan_of, query
):
    plan = plan_of(query(spark, sample_market))

    assert find_shuffles(plan) == ["hashpartitioning"] * 2
    assert re.search(r"FileScan parquet \[(.*?)]", plan)[1].count("#") == 5


def test_payload_retention_does_not_shuffle_raw_json(spark, sample_market, capsys):
    raw_df = Dataset(spark, sample_market).read("raw_payloads")

    evaluate_payload_retention(raw_df, LOAD_TIMESTAMP.date()).explain("formatted")

    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("data#" in columns for columns in shuffle_inputs)


def test_top_movers_applies_limit_before_shuffle(spark, sample_market, plan_of):
    plan = plan_of(market.top_movers(spark, sample_market))

    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
