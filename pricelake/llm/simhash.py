"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

When the 64 bits are split into more than `radius` blocks, two fingerprints within that Hamming
distance differ in at most `radius` blocks. Each combination of matching blocks therefore partitions
the distinct fingerprints into shards, and every matching pair shares at least one shard. Each shard
is indexed as one BK-tree. Oversized shards are split into several trees, and each tree's
fingerprints are replicated to every task that probes it. Replication uses a shuffle because a
broadcast would route all fingerprints through the driver.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from pricelake.llm.batches import counts_to_offsets, map_slices, ragged_range
from pricelake.llm.bk_tree import BKForest
from pricelake.llm.rows import ROW_KEY_COLUMNS, row_key, materialize, build_row_struct
from pricelake.llm.words import Words
from pricelake.operators.graphs import connected_components
from pricelake.operators.skew import salted_join

SEED = 42
TREE_SIZE = 1024

_MAX_TABLES = 128
_TILE_COLUMNS = ["shard", "tree", "probing"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Fingerprints match if their Hamming distance is at most `radius`, and groups are the connected
    components of those matches. The search is exact; `tree_size` only limits the work per task.

    Null text or text without words has fingerprint 0, which is matched like any other. Text length
    is unlimited. Each input row produces one output row, and grouping depends only on the text:
    duplicate ids do not connect rows, and `component_id` is null only if every id in the group is
    null. A bit set in exactly half of the shingle hashes is 0. Other columns are ignored, and empty
    input produces empty output.
    """
    components_df = _assign_components(docs, shingle_size, radius, tree_size)
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each group from `find_near_duplicate_groups`.

    Null ids sort last. Ties are broken by a hash of the text and then by a hash of the whole row,
    so the result does not depend on input order.
    """
    min_key = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY_COLUMNS)
    ).alias("first")
    groups = _assign_components(docs, shingle_size, radius, tree_size).groupBy("group")
    retained_keys_df = groups.agg(min_key).select(
        [f"first.{name}" for name in ROW_KEY_COLUMNS]
    )
    keyed_df = docs.select(build_row_struct(), *row_key("text"))
    tie_breaker = xxhash64(to_json(col("row").withField("text", lit(""))))
    row_number = F.row_number().over(
        Window.partitionBy(ROW_KEY_COLUMNS).orderBy(tie_breaker)
    )
    deduplicated_df = keyed_df.withColumn("copy", row_number).where(col("copy") == 1)
    return deduplicated_df.join(retained_keys_df, ROW_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer.

    ASCII letters are lowercased. Each shingle is `shingle_size` consecutive words, or all words if
    the text is shorter. A bit is set if it is set in more than half of the shingles' XXH64 hashes,
    counting duplicates.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    doc_idx, positions = ragged_range(shingle_counts)
    lengths = np.minimum(words.counts[doc_idx], shingle_size)
    shingles = words.spans(words.bounds[doc_idx] + positions, lengths)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(doc_idx)
    )
    has_words = shingle_counts > 0
    start_offsets = counts_to_offsets(shingle_counts)[:-1][has_words]
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for bit in np.arange(64 if len(hashes) else 0, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            hashes >> bit & np.uint64(1), start_offsets
        ).astype(np.int64)
        fingerprints[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def find_spanning_edges(
    distinct_df: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of matching fingerprints.

    `distinct_df` must have unique `fingerprint` values. Each task merges its matches locally and
    emits at most one edge per value, so dense clusters do not produce a quadratic number of pairs.
    """
    masks = build_shard_masks(distinct_df.count(), radius, tree_size)
    shard_keys = [
        xxhash64(lit(m), col("fingerprint").bitwiseAND(lit(m))) for m in masks
    ]
    sharded_df = distinct_df.select(
        "fingerprint", explode(array(shard_keys)).alias("shard")
    )
    oversized_df = sharded_df.groupBy("shard").count().where(col("count") > tree_size)
    tree_counts_df = materialize(
        oversized_df.select("shard", ceil(col("count") / tree_size).alias("trees"))
    )
    num_trees = coalesce("trees", lit(1))
    replicated_df = salted_join(sharded_df, tree_counts_df, ["shard"], "left").select(
        "fingerprint",
        "shard",
        pmod(xxhash64("fingerprint"), num_trees).alias("own"),
        explode(sequence(lit(0), num_trees - 1)).alias("other"),
    )
    tiles_df = replicated_df.select(
        "fingerprint",
        "shard",
        least("own", "other").alias("tree"),
        greatest("own", "other").alias("probing"),
        (col("own") > col("other")).alias("visitor"),
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in _iter_complete_tiles(batches):
            yield _compute_tile_edges(batch, tile_ids, radius)

    sorted_df = tiles_df.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, "visitor", "fingerprint"
    )
    return sorted_df.mapInArrow(emit_edges, "a long, b long")


def build_shard_masks(fingerprint_count: int, radius: int, tree_size: int) -> list[int]:
    """Build signed bitmasks such that any two values within `radius` are equal under at least one.

    More blocks mean more masks but smaller shards, so blocks are added until the average shard is
    at most a quarter of `tree_size`.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    num_blocks = radius + 1
    while (
        4 * fingerprint_count
        > tree_size * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_TABLES
        and num_blocks < 64
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_size: int, radius: int, tree_size: int
) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def make_fingerprint_fn():
        return lambda texts: [compute_fingerprints(texts, shingle_size)]

    texts_df = docs.select(col("doc_id").cast("long"), *row_key("text"), "text")
    fingerprints_df = materialize(
        map_slices(texts_df, "text", make_fingerprint_fn, "fingerprint long")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots_df = connected_components(find_spanning_edges(distinct_df, radius, tree_size))
    members_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "least_id", coalesce("root", "fingerprint").alias("group"))
    members_df = materialize(members_df)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_df = materialize(
        salted_join(members_df.drop("least_id"), component_ids_df, ["group"], "inner")
    )
    return salted_join(fingerprints_df, labeled_df, ["fingerprint"], "inner")


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its per-row tile ids."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = np.stack([combined[name].to_numpy() for name in _TILE_COLUMNS])
        tile_ids = counts_to_offsets((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        remainder = combined[last_tile_start:]
        if last_tile_start:
            yield combined[:last_tile_start], tile_ids[:last_tile_start]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), np.int64)


def _compute_tile_edges(
    batch: pa.RecordBatch, tile_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy()
    is_probe_only = batch["visitor"].to_numpy(zero_copy_only=False)
    is_self_join = batch["tree"].to_numpy() == batch["probing"].to_numpy()
    forest = BKForest(fingerprints, tile_ids, ~is_probe_only)
    unique_values, node_ids = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(unique_values))
    for probes, matches in forest.search(
        np.flatnonzero(is_probe_only | is_self_join), radius
    ):
        a, b = node_ids[probes], node_ids[matches]
        while (is_disjoint := parent[a] != parent[b]).any():
            a = parent[a[is_disjoint]]
            b = parent[b[is_disjoint]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    is_merged = parent != np.arange(len(parent))
    return pa.RecordBatch.from_pydict(
        {"a": unique_values[is_merged], "b": unique_values[parent[is_merged]]}
    )
