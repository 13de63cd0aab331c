import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when
from pyspark.sql.types import BooleanType

from pricelake.operators import revisions, skew, universe
from pricelake.plans import trades
from pricelake.schemas import STRING, TIMESTAMP, make_schema
from pricelake.session import session_setting
from tests.helpers import (
    LOAD_TIMESTAMP,
    make_bar,
    make_df,
    make_payload_row,
    make_raw_df,
    collect_sorted_rows,
)


@pytest.fixture
def facts(spark):
    """Build a fact table where a third of the rows share hot key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 500)
    return spark.range(0, 6000, numPartitions=12).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 400, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )


@pytest.fixture
def many_partitions(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        yield


@pytest.fixture
def too_large_to_broadcast(many_partitions, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, too_large_to_broadcast, how):
    joined_df = skew.skew_aware_join(facts, lookup, ["key"], how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(
    facts, lookup, too_large_to_broadcast
):
    joined_df = skew.skew_aware_join(facts, lookup, ["key"], "left")

    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )

    assert max(rows_per_partition.values()) < 6000 / 8


@pytest.mark.parametrize("key", [0, 2, None])
def test_salted_join_is_correct_with_inaccurate_key_counts(
    spark, facts, lookup, too_large_to_broadcast, key
):
    skew_estimate_df = spark.range(1000).select(lit(key).cast("long").alias("key"))

    joined_df = skew.skew_aware_join(facts, lookup, ["key"], "left", skew_estimate_df)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", "left")
    )


@pytest.mark.parametrize(
    "query", [trades.trades_vs_prior_close, trades.tick_close_reconciliation]
)
def test_salted_trades_are_deduplicated_once(
    spark, sample_market, monkeypatch, capsys, query
):
    broadcast_join_rows = collect_sorted_rows(query(spark, sample_market))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)

    salted_df = query(spark, sample_market)

    salted_df.explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*trade_id", plan)) == 1
    assert collect_sorted_rows(salted_df) == broadcast_join_rows


@pytest.mark.parametrize("symbols", [0, 3, 2000])
def test_filter_universe_handles_small_and_large_watchlists(spark, symbols):
    df = spark.range(6000).select(
        "id", (col("id") % 3000).cast("string").alias("symbol")
    )
    watchlist_df = spark.range(symbols).select(col("id").cast("string").alias("ticker"))

    filtered_df = universe.filter_universe(df, watchlist_df, "symbol")

    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.where(col("id") % 3000 < symbols)
    )


def test_with_next_time_finds_matches_across_time_slices(spark, many_partitions):
    rng = random.Random(1)
    events = [
        (
            key,
            datetime(2025, 1, 1) + timedelta(seconds=second),
            rng.random() < match_rate,
        )
        for key, match_rate in [("often", 0.5), ("rarely", 0.02), ("never", 0)]
        for second in rng.sample(range(3000), 300)
    ]
    events_df = make_df(
        spark, events, make_schema(key=STRING, at=TIMESTAMP, ok=BooleanType())
    )

    result_df = skew.with_next_time(events_df, "key", "at", "next", col("ok"))

    def find_next_time(key, time):
        return min(
            (t for k, t, is_match in events if k == key and is_match and t > time),
            default=None,
        )

    expected = {(key, time, find_next_time(key, time)) for key, time, _ in events}
    assert set(collect_sorted_rows(result_df, "key", "at", "next")) == expected


def test_time_slicing_hot_symbol_preserves_bar_versions(
    spark, monkeypatch, many_partitions
):
    rng = random.Random(6)
    closes = [[1.0, 2.0], [1.0] * 12 + [2.0]]
    payload_rows = [
        make_payload_row(
            ticker,
            [
                make_bar(f"2025-12-0{day + 1}", rng.choice(closes[day]))
                for day in range(2)
            ],
            LOAD_TIMESTAMP + timedelta(seconds=rng.randrange(3600)),
        )
        for ticker in ["POLLED"] * 300 + ["CALM"] * 20
    ]
    unsliced_versions = collect_sorted_rows(
        revisions.build_bar_versions(make_raw_df(spark, payload_rows))
    )

    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)

    assert (
        collect_sorted_rows(
            revisions.build_bar_versions(make_raw_df(spark, payload_rows))
        )
        == unsliced_versions
    )


def test_ranks_are_exact_across_partitions_with_ties(spark, many_partitions):
    df = spark.range(3000).select(
        "id", (col("id") % 5 == 0).alias("group"), col("id") % 3
    )
    df = df.toDF("id", "group", "score")

    ranked_df = skew.rank_in_large_groups(df, ["group"], [desc("score"), "id"])

    for group, size in [(True, 600), (False, 2400)]:
        ids = sorted(
            (n for n in range(3000) if (n % 5 == 0) == group),
            key=lambda n: (-(n % 3), n),
        )
        actual = collect_sorted_rows(
            ranked_df.where(col("group") == group), "rank", "id", "group_size"
        )
        assert sorted(actual) == [
            (rank, row_id, size) for rank, row_id in enumerate(ids)
        ]
