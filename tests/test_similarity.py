"""Test the similarity operators against a full correlation matrix."""

import logging
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from pricelake.operators import neighbors, similarity, skew, tiles
from pricelake.plans import market
from pricelake.session import scratch_table
from tests.helpers import (
    assert_same_rows,
    reference_connected_components,
    load_price_histories,
    collect_sorted_rows,
    run_sql,
)


def load_centred_series(data_dir, start_date="2025-09-01", min_returns=40):
    trading_days_sql = f"""
        SELECT trade_date FROM trading_days WHERE trade_date BETWEEN '{start_date}' AND '2025-11-28'
    """
    returns = load_price_histories(data_dir).pivot(
        index="symbol", columns="date", values="log_return"
    )
    returns = returns.reindex(
        columns=[
            day for (day,) in collect_sorted_rows(run_sql(data_dir, trading_days_sql))
        ]
    )
    series = returns[returns.count(axis=1) >= min_returns].fillna(0).clip(-0.2, 0.2)
    series = series[series.nunique(axis=1) > 1]
    return series.sub(series.mean(axis=1), axis=0)


def make_series_df(spark, centred_returns):
    norms = np.linalg.norm(centred_returns, axis=1)
    rows = zip(
        centred_returns.index,
        (centred_returns.to_numpy() / norms[:, None]).tolist(),
        norms.tolist(),
    )
    return spark.createDataFrame(
        list(rows), "symbol string, vector array<double>, length double"
    )


def assert_exact_groups(result_df, centred_returns):
    symbols = centred_returns.index
    edges = np.argwhere(np.atleast_2d(np.corrcoef(centred_returns)) >= 0.8)
    roots = reference_connected_components([(symbols[a], symbols[b]) for a, b in edges])
    sizes = Counter(roots.values())
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(symbol, root, sizes[root]) for symbol, root in roots.items()],
    )


def assert_neighbor_recall(result_df, centred_returns):
    corr_matrix = centred_returns.T.corr()
    top5_cutoffs = {
        symbol: corr_matrix[symbol].drop(symbol).nlargest(5).min()
        for symbol in corr_matrix
    }
    rows = collect_sorted_rows(result_df)
    assert Counter(row[0] for row in rows) == dict.fromkeys(
        corr_matrix, min(5, len(corr_matrix) - 1)
    )
    assert len({row[:2] for row in rows if row[0] != row[1]}) == len(rows)
    assert np.allclose(
        [row[2] for row in rows], [corr_matrix.at[row[:2]] for row in rows], atol=1e-9
    )
    assert (
        np.mean([corr >= top5_cutoffs[symbol] - 1e-9 for symbol, _, corr in rows])
        >= 0.94
    )


@pytest.fixture(params=["awkward_market", "large_market"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowded(monkeypatch):
    """Build a mix of chain-correlated series, noise, near-duplicates and 1/3 exact duplicates."""
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 64)
    monkeypatch.setattr(tiles, "TILE_VISITORS", 128)
    monkeypatch.setattr(tiles, "BLOCK_SYMBOLS", 50)
    monkeypatch.setattr(neighbors, "BUCKET_SYMBOLS", 32)
    returns = np.random.default_rng(3).normal(size=(600, 30))
    for row in range(1, 150):
        returns[row] = 0.88 * returns[row - 1] + np.sqrt(1 - 0.88**2) * returns[row]
    returns[300:400] = returns[300] + returns[300:400] / 100
    returns[400:] = returns[400]
    symbols = np.random.default_rng(4).permutation([f"S{i}" for i in range(600)])
    return pd.DataFrame(returns - returns.mean(axis=1, keepdims=True), symbols.tolist())


def test_correlated_groups_match_reference(spark, folder):
    assert_exact_groups(
        market.correlated_groups(spark, folder), load_centred_series(folder)
    )


def test_correlated_groups_match_reference_across_many_tiles(spark, crowded):
    assert_exact_groups(
        similarity.find_correlated_groups(make_series_df(spark, crowded)), crowded
    )


def test_approximate_neighbors_meet_recall_target(spark, folder):
    assert_neighbor_recall(
        market.approx_similar_symbols(spark, folder), load_centred_series(folder)
    )


def test_approximate_neighbors_meet_recall_target_across_many_tiles(spark, crowded):
    assert_neighbor_recall(
        neighbors.find_nearest_neighbors(make_series_df(spark, crowded)), crowded
    )


def test_compares_only_blocks_within_max_distance(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SYMBOLS", 2)
    rows = [
        (symbol, [1.0], float(position))
        for symbol, position in zip("abcdef", [0, 1, 2, 3, 7, 8])
    ]
    vectors_df = spark.createDataFrame(
        rows, "symbol string, vector array<double>, position double"
    )

    def list_compared_symbols(left_symbols, left_matrix, right_symbols, right_matrix):
        return pd.DataFrame({"met": ["".join(sorted({*left_symbols, *right_symbols}))]})

    compared_df = tiles.compare_within_distance(
        vectors_df, 1.5, list_compared_symbols, "met string"
    )

    assert collect_sorted_rows(compared_df) == [("ab",), ("abcd",), ("cd",), ("ef",)]


def test_market_factor_matches_first_principal_component(spark, folder):
    centred_returns = load_centred_series(folder)
    loadings = (
        centred_returns @ np.linalg.svd(centred_returns, full_matrices=False).Vh[0]
    )
    loadings *= np.sign(loadings.sum())
    expected = zip(
        centred_returns.index, loadings, loadings**2 / (centred_returns**2).sum(axis=1)
    )

    assert_same_rows(
        collect_sorted_rows(market.market_factor(spark, folder)), list(expected), 1e-8
    )


@pytest.mark.parametrize("symbols", [0, 1, 3])
def test_handles_empty_and_small_inputs(spark, crowded, symbols):
    series_df = make_series_df(spark, crowded[200 : 200 + symbols])

    assert neighbors.find_nearest_neighbors(series_df).count() == symbols * (
        symbols - 1
    )
    assert similarity.find_correlated_groups(series_df).count() == symbols
    assert similarity.compute_first_factor_loadings(series_df).count() == symbols


def test_handles_all_duplicate_series(spark, crowded):
    duplicates = crowded[400:]

    assert_exact_groups(
        similarity.find_correlated_groups(make_series_df(spark, duplicates)), duplicates
    )
    assert_neighbor_recall(
        neighbors.find_nearest_neighbors(make_series_df(spark, duplicates)), duplicates
    )


def test_search_adds_bands_until_recall_target_is_met(
    spark, crowded, monkeypatch, caplog
):
    monkeypatch.setattr(neighbors, "FIRST_BANDS", 2)

    with caplog.at_level(logging.INFO, "pricelake"):
        neighbors_df = neighbors.find_nearest_neighbors(
            make_series_df(spark, crowded), audited=150
        )

    assert_neighbor_recall(neighbors_df, crowded)
    assert int(caplog.messages[-1].split()[0]) > 2


def test_search_never_broadcasts_vectors_or_neighbor_pairs(
    spark, crowded, monkeypatch, capsys
):
    original_broadcast = broadcast
    broadcast_row_counts = []

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    def explain_and_materialize(df):
        df.explain()
        return scratch_table(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    monkeypatch.setattr(neighbors, "scratch_table", explain_and_materialize)
    monkeypatch.setattr(neighbors, "FIRST_BANDS", 2)

    neighbors_df = neighbors.find_nearest_neighbors(
        make_series_df(spark, crowded), audited=150
    )

    assert max(broadcast_row_counts) < len(crowded) / 2
    joins = re.findall(
        r"(\w+Join) \[(symbol|neighbor|via)#.*Inner", capsys.readouterr().out
    )
    assert set(joins) == {("SortMergeJoin", "symbol"), ("SortMergeJoin", "via")}
    assert_neighbor_recall(neighbors_df, crowded)


def test_hub_symbol_does_not_create_oversized_blocks(spark, monkeypatch):
    returns = np.random.default_rng(5).normal(size=(400, 200))
    returns[1:] += returns[0]
    centred_returns = pd.DataFrame(
        returns - returns.mean(axis=1, keepdims=True), [f"S{n}" for n in range(400)]
    )
    original_score_block = neighbors._score_block

    def score_block_with_size_limit(pairs, vectors):
        if len(vectors) > 300:
            raise MemoryError(f"{len(vectors)} vectors in one block")
        return original_score_block(pairs, vectors)

    monkeypatch.setattr(neighbors, "_score_block", score_block_with_size_limit)
    monkeypatch.setattr(neighbors, "BLOCK_PAIRS", 100)
    monkeypatch.setattr(neighbors, "FIRST_BANDS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)

    neighbors_df = neighbors.find_nearest_neighbors(
        make_series_df(spark, centred_returns)
    )

    assert neighbors_df.where("neighbor = 'S0'").count() == 399
    assert_neighbor_recall(neighbors_df, centred_returns)


def test_small_inputs_also_use_banded_search(spark, crowded, monkeypatch):
    monkeypatch.setattr(neighbors, "FIRST_BANDS", 1)
    noise = crowded[200:230]

    low_recall_df = neighbors.find_nearest_neighbors(
        make_series_df(spark, noise), recall=0
    )

    top5_cutoffs = {
        symbol: corrs.drop(symbol).nlargest(5).min()
        for symbol, corrs in noise.T.corr().items()
    }
    hits = [
        corr >= top5_cutoffs[symbol] - 1e-9
        for symbol, _, corr in collect_sorted_rows(low_recall_df)
    ]
    assert len(hits) == 150 and np.mean(hits) < 0.8


def test_neighbor_expansion_returns_two_hop_and_reverse_pairs(spark):
    neighbors_df = spark.createDataFrame(
        [("a", "b"), ("b", "c")], "symbol string, neighbor string"
    )

    assert collect_sorted_rows(neighbors._expand_two_hop_neighbors(neighbors_df)) == [
        ("a", "c"),
        ("b", "a"),
        ("c", "b"),
    ]
