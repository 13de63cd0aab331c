"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Candidates are hash-partitioned into blocks, so each block holds only a few of a query's top k.

1. Each block returns a short list of its top candidates per query. The k-th highest score across
   these lists is a safe cutoff, because k candidates are known to reach it.
2. The cutoff is sent only to blocks whose list ended above it; most have no further matches.
   An inner product is a sum over m dimension slices, so a candidate that reaches the cutoff scores
   at least cutoff / m in some slice. Entries below that uniform threshold can be pruned.
3. The remaining partial scores of these candidates are looked up to compute exact totals.

A task returns at most k rows per query, regardless of ties. Each candidate block is shuffled once
per query block, so blocks are as large as memory and the number of cores allow.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from pricelake.llm.batches import ragged_range
from pricelake.llm.rows import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_MIN_SCORE = -(2**63)
_BLOCK_COMPONENTS = 2**22
_MIN_BLOCK_ROWS = 64
_SCORE_BATCH_SIZE = 2**20


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    A row is dropped only if its embedding or id is null, or if a component is null or not finite. A
    scaled component that overflows 64 bits raises an error. Duplicate ids are resolved by keeping
    the lexicographically smallest vector. Other columns are ignored.
    """

    def checked_floor(x: Column) -> Column:
        overflow_error = raise_error("a scaled component does not fit into 64 bits")
        return when((x >= -(2.0**63)) & (x < 2.0**63), floor(x)).otherwise(
            overflow_error
        )

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", lambda x: checked_floor(x.cast("double") * scale))
    quantized_df = valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))
    return quantized_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k_search(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    lists: int = 2,
    block_rows: int | None = None,
) -> DataFrame:
    """Find each query's top `k` inner products with all other `vectors` (output of `quantize`).

    Queries are the rows where `is_query` is true. Returns `query_id`, 1-based `rank`, `vec_id` and
    `score`. Ties are broken by the smaller id, and a query gets fewer than `k` rows if there are
    too few candidates. Empty input returns no rows. Shorter vectors are zero-padded, and a score
    that overflows 64 bits raises an error. `lists` is the number of dimension slices. Both it and
    `block_rows` affect performance only; by default a block holds up to 32 MB of vectors.
    """
    if min(k, lists) < 1 or (block_rows is not None and block_rows < 1):
        raise ValueError("k, lists and block_rows must be positive")
    vectors = materialize(
        vectors.select("vec_id", "vector", is_query.alias("is_query"))
    )
    stats_df = vectors.agg(count_if("is_query"), F.count("*"), F.max(size("vector")))
    n_queries, n_vectors, n_dims = stats_df.first()
    block_rows = block_rows or math.ceil(_BLOCK_COMPONENTS / (n_dims or 1))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_query_blocks, n_blocks = compute_block_counts(
        n_queries, n_vectors, block_rows, cores
    )
    block_id = _hash_bucket("vec_id", n_blocks)
    length = list_length(k, n_blocks)

    def search_tiles(
        probes_df: DataFrame, n_query_blocks: int, select_hits: Callable, n_slices: int
    ) -> DataFrame:
        def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            hits = map(select_hits, _tiles(query_table, candidate_table, n_slices))
            columns = np.concatenate([np.empty((3, 0), np.int64), *hits], axis=1)
            return pa.table(list(columns), names=["query_id", "vec_id", "score"])

        query_df = probes_df.withColumn(
            "query_block", _hash_bucket("query_id", n_query_blocks)
        )
        candidate_df = vectors.withColumns(
            {"block": block_id, "query_block": _explode_block_ids(n_query_blocks)}
        )
        keys = ["query_block", "block"]
        query_df, candidate_df = (
            df.repartition(n_query_blocks * n_blocks, *keys)
            for df in (query_df, candidate_df)
        )
        return (
            query_df.groupBy(keys)
            .cogroup(candidate_df.groupBy(keys))
            .applyInArrow(search_group, _HITS_SCHEMA)
        )

    queries = (
        vectors.where("is_query").select("vec_id", "vector").toDF("query_id", "query")
    )
    all_probes_df = queries.withColumns(
        {"block": _explode_block_ids(n_blocks), "cutoff": lit(_MIN_SCORE)}
    )
    block_hits_df = search_tiles(
        all_probes_df, n_query_blocks, lambda tile: tile.heads(length), n_slices=1
    )
    top_k_df = materialize(_top_k_per_query(block_hits_df, k))

    incomplete_df = materialize(
        find_incomplete_lists(top_k_df.withColumn("block", block_id), k, length)
    )
    max_block_queries = (
        incomplete_df.groupBy("block").count().agg(F.max("count")).first()[0]
    )
    if max_block_queries is None:
        return top_k_df
    probes_df, n_query_blocks = incomplete_df.join(queries, "query_id"), math.ceil(
        max_block_queries / block_rows
    )
    extra_hits_df = search_tiles(
        probes_df,
        n_query_blocks,
        lambda tile: tile.best(tile.above_threshold(), k),
        lists,
    )
    return _top_k_per_query(
        top_k_df.drop("rank").unionByName(extra_hits_df).distinct(), k
    )


def compute_block_counts(
    n_queries: int, n_vectors: int, block_rows: int, cores: int
) -> tuple[int, int]:
    """Return the fewest query and candidate blocks that fit `block_rows` and saturate the cores."""
    n_query_blocks, n_blocks = (
        max(1, math.ceil(n / block_rows)) for n in (n_queries, n_vectors)
    )
    blocks_for_parallelism = min(
        math.ceil(cores / n_query_blocks), n_vectors // _MIN_BLOCK_ROWS
    )
    return n_query_blocks, max(n_blocks, blocks_for_parallelism)


def list_length(k: int, n_blocks: int) -> int:
    """Return a block's expected top-k count plus two standard deviations plus one, capped at k."""
    return min(k, math.ceil(k / n_blocks + 2 * math.sqrt(k / n_blocks)) + 1)


def find_incomplete_lists(top_k_df: DataFrame, k: int, length: int) -> DataFrame:
    """Return each `query_id` and `block` whose entire list ranks above the query's `cutoff`."""
    kth_score = F.max(when(col("rank") == k, col("score"))).over(
        Window.partitionBy("query_id")
    )
    above_cutoff_df = top_k_df.withColumn(
        "cutoff", coalesce(kth_score, lit(_MIN_SCORE))
    ).where(col("rank") < k)
    hit_counts_df = above_cutoff_df.groupBy("query_id", "block", "cutoff").count()
    return hit_counts_df.where(col("count") == length).drop("count")


class Tile:
    """Per-slice partial scores for a batch of queries against one block of candidates."""

    def __init__(
        self, queries: pa.Table, ids: np.ndarray, partial_scores: list[np.ndarray]
    ) -> None:
        self._ids, self._partial = ids, partial_scores
        self._query_ids = queries["query_id"].to_numpy()
        self._cutoffs = queries["cutoff"].to_numpy()
        self._other = self._query_ids[:, None] != ids

    def heads(self, length: int) -> np.ndarray:
        """Return each query's top `length` hits, preselecting one extra to allow for a self-match."""
        totals = sum(self._partial)
        n_skipped = max(len(self._ids) - length - 1, 0)
        return self.best(
            totals >= np.partition(totals, n_skipped)[:, [n_skipped]], length
        )

    def above_threshold(self) -> np.ndarray:
        """Return a mask of candidates that reach the uniform threshold in at least one slice."""
        quotient, remainder = np.divmod(self._cutoffs[:, None], len(self._partial))
        return np.logical_or.reduce(
            [scores >= quotient + (remainder > 0) for scores in self._partial]
        )

    def best(self, mask: np.ndarray, k: int) -> np.ndarray:
        """Return the query ids, candidate ids and total scores of each query's top k in `mask`."""
        query_idx, candidate_idx = np.nonzero(mask & self._other)
        totals = sum(scores[query_idx, candidate_idx] for scores in self._partial)
        meets_cutoff = totals >= self._cutoffs[query_idx]
        query_idx, ids, totals = (
            query_idx[meets_cutoff],
            self._ids[candidate_idx[meets_cutoff]],
            totals[meets_cutoff],
        )
        order = np.lexsort((ids, ~totals, query_idx))[
            ragged_range(np.bincount(query_idx))[1] < k
        ]
        return np.stack([self._query_ids[query_idx[order]], ids[order], totals[order]])

    def require_near(self, estimates: np.ndarray) -> None:
        """Raise on integer overflow, detected as a total far from its floating-point estimate."""
        if (np.abs(sum(self._partial) - estimates)[self._other] > 2.0**62).any():
            raise OverflowError("an inner product does not fit into 64 bits")


def _hash_bucket(id_column: str, count: int) -> Column:
    return pmod(xxhash64(id_column), lit(count)).cast("int")


def _explode_block_ids(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _tiles(queries: pa.Table, candidates: pa.Table, lists: int) -> Iterator[Tile]:
    if not (len(queries) and len(candidates)):
        return
    query_matrix, candidate_matrix = _to_matrix(queries["query"]), _to_matrix(
        candidates["vector"]
    )
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    query_matrix, candidate_matrix = (
        query_matrix[:, :n_dims],
        candidate_matrix[:, :n_dims],
    )
    score_bound = (
        n_dims * _max_abs_value(query_matrix) * _max_abs_value(candidate_matrix)
    )
    # Floating-point products are much faster, and exact as long as no sum exceeds 53 bits. Integer
    # sums can overflow midway and still give the correct total, but per-slice scores would be wrong.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    may_overflow = score_bound >= 2**63
    slices = np.array_split(np.arange(n_dims), 1 if may_overflow else lists)
    operands = [
        (query_matrix[:, dims].astype(dtype), candidate_matrix[:, dims].T.astype(dtype))
        for dims in slices
    ]
    ids = candidates["vec_id"].to_numpy()
    batch_size = math.ceil(_SCORE_BATCH_SIZE / len(ids))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        tile = Tile(
            queries[batch], ids, [(a[batch] @ b).astype(np.int64) for a, b in operands]
        )
        if may_overflow:
            tile.require_near(
                query_matrix[batch].astype(float) @ candidate_matrix.T.astype(float)
            )
        yield tile


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[ragged_range(lengths)] = vectors.flatten().to_numpy()
    return matrix
