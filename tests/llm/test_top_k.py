import math
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pricelake.llm import queries, top_k
from pricelake.llm.top_k import Tile, compute_block_counts, quantize, top_k_search
from tests.llm.corpus import sort_rows, run_sql, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def reference_top_k(vectors, query_modulus, k):
    for query_id, query in vectors.items():
        candidates = {
            i: v
            for i, v in vectors.items()
            if i != query_id and query_id % query_modulus == 0
        }
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates.items()
        )
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in zip(count(1), scored[:k])
        )


def test_threshold_finds_best_match_not_ranked_first_in_any_list():
    lists = [np.array([[9, 8, 6, 0, 0, 1, 4]]), np.array([[0, 0, 6, 8, 9, 1, 4]])]

    def make_tile(cutoff):
        return Tile(
            pa.table({"query_id": [99], "cutoff": [cutoff]}), np.arange(7), lists
        )

    assert make_tile(-100).heads(2).T.tolist() == [[99, 2, 12], [99, 0, 9]]
    candidate_mask = make_tile(9).above_threshold()
    assert np.flatnonzero(candidate_mask).tolist() == [0, 1, 2, 3, 4]
    assert make_tile(9).best(candidate_mask, 1).T.tolist() == [[99, 2, 12]]


@pytest.mark.parametrize(
    "lists, block_rows, k", [(2, 16, 5), (3, 40, 20), (9, 2048, 200)]
)
def test_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, lists, block_rows, k
):
    matrix = np.random.default_rng(k).integers(-3, 4, (120, 6))
    matrix[::3], matrix[4], matrix[8] = matrix[0], 0, -50
    vectors = dict(enumerate(matrix.tolist(), start=-20))
    embeddings_df = make_embeddings_df(
        spark, [(i, [float(x) for x in v]) for i, v in vectors.items()]
    )

    result_df = top_k_search(
        quantize(embeddings_df, 1), col("vec_id") % 4 == 0, k, lists, block_rows
    )

    assert sort_rows(result_df.collect()) == sort_rows(reference_top_k(vectors, 4, k))


@pytest.mark.parametrize(
    "n_queries, n_vectors, expected",
    [
        (0, 0, (1, 1)),
        (7, 140, (1, 2)),
        (5_000, 100_000, (1, 8)),
        (20_000, 400_000, (1, 8)),
        (500_000, 10_000_000, (10, 200)),
    ],
)
def test_blocks_reach_size_limit_before_block_count_grows(
    n_queries, n_vectors, expected
):
    assert (
        compute_block_counts(n_queries, n_vectors, block_rows=50_000, cores=8)
        == expected
    )


def test_cutoff_limits_block_rescans(spark, monkeypatch):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-99, 99, (2000, 8)).tolist())
    )
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id long, vector array<long>"
    )
    scan_count = spark.sparkContext.accumulator(0)
    original_tiles = top_k._tiles

    def counting_tiles(query_block, vector_block, lists):
        scan_count.add(len(query_block))
        return original_tiles(query_block, vector_block, lists)

    monkeypatch.setattr(top_k, "_tiles", counting_tiles)
    actual = top_k_search(
        vectors_df, col("vec_id") % 20 == 0, 20, block_rows=125
    ).collect()

    assert sort_rows(actual) == sort_rows(reference_top_k(vectors, 20, 20))
    assert 100 * 16 < scan_count.value < 1.05 * 100 * 16


def test_short_candidate_lists_still_give_exact_results(spark, monkeypatch):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (90, 4)).tolist())
    )
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id long, vector array<long>"
    )
    monkeypatch.setattr(top_k, "list_length", lambda k, blocks: 2)

    for k in (5, 9):
        actual = top_k_search(
            vectors_df, col("vec_id") % 3 == 0, k, block_rows=30
        ).collect()
        assert sort_rows(actual) == sort_rows(reference_top_k(vectors, 3, k))


def test_large_magnitude_vectors_are_supported_unless_score_overflows(spark):
    def search(*rows):
        return top_k_search(
            quantize(make_embeddings_df(spark, enumerate(rows))), lit(True), 1
        ).collect()

    assert (0, 1, 1, 8192 * 10**7) in search([1.0, 1.0], [2e7, 0.0], [3.0, 0.0])
    # The second vector's dot product with itself would overflow, but self-matches are excluded.
    top_matches = sort_rows(search([1.0, 1.0], [2e12, 0.0], [3.0, 0.0]))
    assert top_matches == [
        (0, 1, 1, 8192 * 10**12),
        (1, 1, 2, 24576 * 10**12),
        (2, 1, 1, 24576 * 10**12),
    ]
    for rows in ([[1e9], [1e9]], [[1e30], [0.0]]):
        with pytest.raises(Exception, match="does not fit into 64 bits"):
            search(*rows)


def test_handles_invalid_duplicate_and_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0])
    ]
    rows += [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [2.0]),
        (1, [1.0, 1.0, 1.0]),
        (2, []),
    ]
    # The dot product of these two vectors exceeds double precision.
    rows += [(3, [2.0**23 + 1 / 64, 1 / 64]), (4, [2.0**23 + 3 / 64, 0.0])]

    result_df = top_k_search(quantize(make_embeddings_df(spark, rows)), lit(True), 20)

    vectors = {
        0: [32, -1],
        1: [64, 64, 64],
        2: [],
        3: [2**29 + 1, 1],
        4: [2**29 + 3, 0],
    }
    assert sort_rows(result_df.collect()) == sort_rows(reference_top_k(vectors, 1, 20))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        top_k_search(
            quantize(make_embeddings_df(spark, rows)), col("vec_id") % 2 == 0, 3
        ).count()
        == 0
    )


def test_nearest_vectors_matches_reference_sql(spark, large_corpus):
    result_df = queries.nearest_vectors(spark, large_corpus)

    assert sort_rows(result_df.collect()) == run_sql(large_corpus, "nearest_vectors")
