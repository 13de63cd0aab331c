"""Approximate nearest neighbor search for each symbol's most correlated symbols.

Random-hyperplane locality-sensitive hashing (LSH) assigns symbols to buckets, shuffling only a
compact signature of each. The top pairs are then rescored with the full-precision vectors. Passes
alternate between adding bands and expanding to two-hop neighbors until the target recall is
reached. Recall is measured by brute-force search for a bounded sample of symbols. The same
algorithm runs at every input size. Vectors and neighbor pairs use shuffle joins, since a broadcast
would send them all through the driver on every pass.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from pricelake.operators.skew import salted_join
from pricelake.operators.tiles import compare_in_tiles, stack_vectors
from pricelake.session import checkpoint, scratch_table

log = logging.getLogger(__name__)

BUCKET_SYMBOLS = 1024
MIN_HYPERPLANES = 2
FIRST_BANDS = 8
BLOCK_PAIRS = 100_000

_RECALL_EPSILON = 1e-9
_MATCH_SCHEMA = "symbol string, neighbor string, correlation double"


def find_nearest_neighbors(
    return_vectors: DataFrame, count: int = 5, recall: float = 0.96, audited: int = 1000
) -> DataFrame:
    """Find each symbol's `count` most correlated neighbors, with a target recall of `recall`.

    `return_vectors` is the output of `build_return_vectors`. Recall is measured on up to `audited`
    symbols, whose vectors are sent to every task. The reported correlations are exact: a missed
    neighbor is replaced by a slightly less correlated one.
    """
    if not 0 <= recall < 1:
        raise ValueError("recall must be at least 0 and below 1")
    vectors = scratch_table(return_vectors.select("symbol", "vector"))
    # Keep at most count + 1 duplicates of a vector, which is enough to fill any neighbor list.
    dup_rank = row_number().over(Window.partitionBy("vector").orderBy("symbol"))
    candidates = (
        vectors.withColumn("copy", dup_rank)
        .where(col("copy") <= count + 1)
        .drop("copy")
    )
    candidates = checkpoint(candidates)
    num_candidates = candidates.count()
    num_planes = max(
        MIN_HYPERPLANES, math.ceil(math.log2(max(num_candidates, 1) / BUCKET_SYMBOLS))
    )
    sample = (
        vectors.orderBy(xxhash64("symbol")).limit(max(audited, count + 1)).toArrow()
    )
    thresholds = _exact_neighbor_thresholds(sample.to_pandas(), candidates, count)

    def rescore(pairs: DataFrame) -> DataFrame:
        return scratch_table(
            _top_k_per_symbol(_with_correlation(pairs, vectors), count)
        )

    def shortlist(estimates: DataFrame) -> DataFrame:
        return _top_k_per_symbol(estimates, count + 1).withColumn(
            "correlation", lit(None).cast("double")
        )

    def search_bands(bands: range) -> DataFrame:
        bucketed_dfs = (
            _assign_lsh_buckets(df, num_planes, bands) for df in (candidates, vectors)
        )
        kernel = partial(_top_matches_by_signature, count=count + 1)
        return compare_in_tiles(*bucketed_dfs, kernel, _MATCH_SCHEMA)

    # Fallback neighbors pad the list of any symbol that has too few bucket collisions.
    padding = explode(
        lit(sample["symbol"][: count + 1].to_pylist()).cast("array<string>")
    )
    fallback = vectors.select(
        "symbol", padding.alias("neighbor"), lit(-2.0).alias("correlation")
    )
    num_bands, use_two_hop = FIRST_BANDS, True
    found = rescore(shortlist(search_bands(range(num_bands)).unionByName(fallback)))
    while (measured_recall := _measure_recall(found, thresholds)) < recall:
        if use_two_hop:
            new_pairs = _expand_two_hop_neighbors(found)
        elif (1 - 2**-num_planes) ** num_bands < (1 - recall) / 10:
            log.warning(
                "recall stays at %.3f, though even unrelated symbols have met",
                measured_recall,
            )
            break
        else:
            # Each band finds roughly the same fraction of the remaining true neighbors.
            band_multiplier = math.log(1 - recall) / math.log(
                1 - max(measured_recall, 0.5)
            )
            new_bands = range(
                num_bands, math.ceil(1.1 * max(band_multiplier, 1) * num_bands)
            )
            new_pairs = shortlist(search_bands(new_bands))
            num_bands = new_bands.stop
        found = rescore(found.unionByName(new_pairs))
        use_two_hop = not use_two_hop
    log.info(
        "%d bands of %d planes gave a recall of %.3f",
        num_bands,
        num_planes,
        measured_recall,
    )
    return found


def _exact_neighbor_thresholds(
    sample: pd.DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each sampled symbol's minimum correlation with its true neighbors, as `least`."""

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _select_top_matches(
                sample, batch, stack_vectors(sample) @ stack_vectors(batch).T, count
            )

    top_k = _top_k_per_symbol(
        candidates.mapInPandas(score_batches, _MATCH_SCHEMA), count
    ).groupBy("symbol")
    return checkpoint(top_k.agg(F.min("correlation").alias("least")))


def _measure_recall(found: DataFrame, thresholds: DataFrame) -> float:
    is_hit = col("correlation") >= col("least") - _RECALL_EPSILON
    recall = (
        found.join(broadcast(thresholds), "symbol")
        .agg(avg(is_hit.cast("double")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _assign_lsh_buckets(vectors: DataFrame, num_planes: int, bands: range) -> DataFrame:
    """Emit one row per symbol and band, with bucket ID `cell` and a float16 signature as `vector`.

    The bucket ID encodes which side of each of the band's random hyperplanes the vector lies on.
    """

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = stack_vectors(batch)
            signatures = batch.assign(
                vector=[row.tobytes() for row in matrix.astype("<f2")]
            )
            for band in bands:
                normals = np.random.default_rng(band).normal(
                    size=(matrix.shape[1], num_planes)
                )
                hash_codes = (matrix @ normals > 0) @ (1 << np.arange(num_planes))
                yield signatures.assign(cell=(band << num_planes) + hash_codes)

    return vectors.mapInPandas(hash_batches, "symbol string, vector binary, cell long")


def _top_matches_by_signature(
    members: pd.DataFrame, visitors: pd.DataFrame, count: int
) -> pd.DataFrame:
    def to_unit_vectors(pdf: pd.DataFrame) -> np.ndarray:
        matrix = (
            np.frombuffer(b"".join(pdf["vector"]), "<f2")
            .reshape(len(pdf), -1)
            .astype(float)
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    return _select_top_matches(
        visitors, members, to_unit_vectors(visitors) @ to_unit_vectors(members).T, count
    )


def _select_top_matches(
    visitors: pd.DataFrame, members: pd.DataFrame, scores: np.ndarray, count: int
) -> pd.DataFrame:
    """Select up to `count` + 1 top-scoring candidates per query, then drop self-matches.

    `scores` has one row per query in `visitors` and one column per candidate in `members`.
    """
    k = min(count + 1, len(members))
    top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    matches = pd.DataFrame(
        {
            "symbol": visitors["symbol"].to_numpy().repeat(k),
            "neighbor": members["symbol"].to_numpy()[top_indices.ravel()],
            "correlation": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )
    return matches[matches["symbol"] != matches["neighbor"]]


def _expand_two_hop_neighbors(found: DataFrame) -> DataFrame:
    """Return the two-hop neighbor pairs and the reverse of each pair in `found`.

    Reversed pairs keep their correlation, so each symbol has few pairs left to score regardless
    of its in-degree.
    """
    second_hop = found.select(col("symbol").alias("via"), "neighbor")
    first_hop = found.select("symbol", col("neighbor").alias("via"))
    two_hop_pairs = salted_join(
        first_hop, second_hop, ["via"], "inner", always_shuffle=True
    )
    reversed_pairs = found.withColumns(
        {"symbol": col("neighbor"), "neighbor": col("symbol")}
    )
    return two_hop_pairs.select("symbol", "neighbor").unionByName(
        reversed_pairs, allowMissingColumns=True
    )


def _with_correlation(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Deduplicate `pairs`, drop self-pairs and compute the exact `correlation` where it is null.

    Unscored pairs are hash-partitioned by symbol into blocks of about `BLOCK_PAIRS`. Each vector
    is shuffled once per block that references it, rather than once per pair.
    """
    pairs = scratch_table(_deduplicate_matches(pairs.where("symbol != neighbor")))
    is_scored = col("correlation").isNotNull()
    unscored = pairs.where(~is_scored)
    num_blocks = max(1, math.ceil(unscored.count() / BLOCK_PAIRS))
    block_id = pmod(xxhash64("symbol"), lit(num_blocks))
    block_pairs = unscored.select(block_id.alias("block"), "symbol", "neighbor")
    pair_symbol = explode(array("symbol", "neighbor"))
    block_symbols = unscored.select(
        block_id.alias("block"), pair_symbol.alias("symbol")
    ).distinct()
    block_vectors = block_symbols.join(vectors.hint("merge"), "symbol")
    cogrouped = block_pairs.groupBy("block").cogroup(block_vectors.groupBy("block"))
    return pairs.where(is_scored).unionByName(
        cogrouped.applyInPandas(_score_block, _MATCH_SCHEMA)
    )


def _score_block(pairs: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    index_lookup = pd.DataFrame(
        {"symbol": vectors["symbol"], "own": np.arange(len(vectors))}
    )
    indexed = pairs.merge(index_lookup).merge(
        index_lookup.set_axis(["neighbor", "theirs"], axis=1)
    )
    symbol_idx = indexed["own"].to_numpy()
    neighbor_idx = indexed["theirs"].to_numpy()
    # Accumulate the dot products one day at a time to avoid copying the vectors for each pair.
    dot_products = sum(
        day[symbol_idx] * day[neighbor_idx] for day in stack_vectors(vectors).T
    )
    return indexed[["symbol", "neighbor"]].assign(
        correlation=np.clip(dot_products, -1.0, 1.0)
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("symbol", "neighbor").agg(
        F.max("correlation").alias("correlation")
    )


def _top_k_per_symbol(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "neighbor")
    ranked = _deduplicate_matches(matches).withColumn(
        "_place", row_number().over(rank_window)
    )
    return ranked.where(col("_place") <= count).drop("_place")
