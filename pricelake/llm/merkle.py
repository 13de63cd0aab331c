"""Merkle manifest for a corpus, with inclusion proofs generated from Octopus multiproofs.

Each source has a Merkle tree over its rows, and the roots of these trees are the leaves of a single
top-level tree. A node is the SHA-256 of its concatenated children, with all digests encoded as
lowercase hex. Nodes are keyed by `tree`, `level` and `position`.

Adjacent leaves share most of their proofs. Each partition of leaves therefore identifies the few
nodes it cannot compute, fetches them in one join, computes the remaining nodes once, and only then
expands a proof per leaf. Proofs are never shuffled, and no task holds more than one partition or
subtree in memory.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.batches import rows_to_batches
from pricelake.llm.rows import materialize, build_row_struct
from pricelake.operators.skew import skew_aware_join, rank_in_large_groups, salted_join

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE_ID = -1

_NODE_KEY_COLUMNS = ["tree", "level", "position"]
# `width` is the number of nodes at that level of the tree.
_NODES_SCHEMA = "tree long, level int, position long, width long, hash string"
_NODE_REQUESTS_SCHEMA = "partition long, tree long, level int, position long"
_PROOFS_SCHEMA = (
    "subroot string, root string, proof array<struct<left: string, right: string>>"
)

# The concatenated hashes of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. `root` is None for an empty corpus.

    `leaves` contains each row's `doc_id`, `leaf` hash, global `rank`, `tree`, `position` within that
    tree and the tree's `width`. `nodes` contains the `hash` for each node key.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    trees: int
    arity: int
    fields: Sequence[str]

    def save(self, folder: str) -> None:
        """Write the manifest as Parquet to a new `folder`. The summary is written last."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        self.leaves.sparkSession.range(1, numPartitions=1).select(
            lit(self.root).cast("string").alias("root"),
            lit(self.trees).alias("trees"),
            lit(self.arity).alias("arity"),
            lit(list(self.fields)).alias("fields"),
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        leaves_df, nodes_df, summary_df = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "nodes", "summary")
        )
        return cls(leaves_df, nodes_df, **summary_df.first().asDict())


def leaf_hash(fields: Sequence[str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Return a row's SHA-256. Each field is encoded as `<byte length>:<text>`, or `-` if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    prefixed_cols = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*(coalesce(col, lit("-")) for col in prefixed_cols)), 256)


def build_manifest(
    docs_df: DataFrame,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    arity: int = 3,
    subtree_nodes: int = 1000,
) -> Manifest:
    """Build a manifest over `fields` of `docs_df`. A task hashes up to `subtree_nodes` at a time.

    Leaves are sorted by `doc_id` and trees by the bytes of `source`, both ascending with nulls first.
    Every row becomes a leaf, including duplicates, and ties on `doc_id` are broken by hash. Texts may
    be empty or of any length, and are never shuffled. Other columns are ignored. An empty input has
    no root.
    """
    if not 2 <= arity <= subtree_nodes:
        raise ValueError(
            "arity must be at least 2, and subtree_nodes at least the arity"
        )
    group_key = coalesce(concat(lit("+"), F.col("source").cast("string")), lit(""))
    hashed_df = materialize(
        docs_df.select(
            "doc_id", group_key.alias("group"), leaf_hash(fields).alias("leaf")
        )
    )
    ranked_df = rank_in_large_groups(hashed_df, [], ["group", "doc_id", "leaf"])
    groups_df = ranked_df.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("width")
    )
    ranked_groups_df = rank_in_large_groups(materialize(groups_df), [], ["first"])
    trees_df = ranked_groups_df.select(
        "group", "first", "width", F.col("rank").alias("tree")
    )
    position = (F.col("rank") - F.col("first")).alias("position")
    joined_df = skew_aware_join(ranked_df, trees_df, ["group"], "inner")
    leaves_df = materialize(
        joined_df.select("doc_id", "leaf", "rank", "tree", position, "width")
    )
    max_width, n_trees = leaves_df.agg(
        F.max("width"), count_if(F.col("position") == 0)
    ).first()

    leaf_nodes_df = leaves_df.selectExpr(
        "tree", "0 AS level", "position", "width", "leaf AS hash"
    )
    source_nodes_df = _build_tree_nodes(
        leaf_nodes_df, max_width or 0, arity, subtree_nodes
    )
    subroots_df = source_nodes_df.where(F.col("width") == 1).select(
        lit(TOP_TREE_ID).cast("long"), lit(0), "tree", lit(n_trees).cast("long"), "hash"
    )
    top_nodes_df = _build_tree_nodes(
        subroots_df.toDF(*leaf_nodes_df.columns), n_trees, arity, subtree_nodes
    )
    root = top_nodes_df.where(F.col("width") == 1).agg(F.max("hash")).first()[0]
    return Manifest(
        leaves_df, source_nodes_df.unionAll(top_nodes_df), root, n_trees, arity, fields
    )


def generate_proofs(
    manifest: Manifest, leaves_df: DataFrame, leaves_per_partition: int = 2000
) -> DataFrame:
    """Add `subroot`, `root` and `proof` columns to a subset of `manifest.leaves`, which may be empty.

    A proof has one step per level from the leaf to the root, holding the `left` and `right` siblings.
    Extra columns are passed through unless their names collide with the three new columns.
    """
    arity, n_trees = manifest.arity, manifest.trees
    request_schema = to_arrow_schema(StructType.fromDDL(_NODE_REQUESTS_SCHEMA))
    proof_schema = StructType.fromDDL(_PROOFS_SCHEMA)
    proof_arrow_schema = to_arrow_schema(proof_schema)

    def build_node_requests(key: tuple[pa.Scalar], leaf_table: pa.Table) -> pa.Table:
        positions_by_tree = defaultdict(set)
        for tree, width, position in _iter_tuples(
            leaf_table, "tree", "width", "position"
        ):
            positions_by_tree[tree, width].add(position)
        positions_by_tree[TOP_TREE_ID, n_trees] = {
            tree for tree, _ in positions_by_tree
        }
        requests = [
            dict(zip(request_schema.names, (key[0].as_py(), tree, *coordinates)))
            for (tree, width), positions in positions_by_tree.items()
            for coordinates in find_multiproof_nodes(positions, width, arity)
        ]
        return pa.Table.from_pylist(requests, request_schema)

    def expand_proofs(leaf_table: pa.Table, node_table: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(leaf_table["row"])
        proofs = zip(*_build_partition_proofs(rows, node_table, n_trees, arity))
        columns = [
            pa.array(values, field.type)
            for values, field in zip(proofs, proof_arrow_schema)
        ]
        return pa.table(
            [leaf_table["row"], *columns], names=["row", *proof_arrow_schema.names]
        )

    partition = expr(f"rank div {int(leaves_per_partition)}").alias("partition")
    positions_df = leaves_df.select(partition, "tree", "width", "position")
    requests_df = materialize(
        positions_df.groupBy("partition").applyInArrow(
            build_node_requests, _NODE_REQUESTS_SCHEMA
        )
    )
    nodes_df = manifest.nodes.join(
        requests_df.select(_NODE_KEY_COLUMNS).distinct(), _NODE_KEY_COLUMNS, "left_semi"
    )
    # Salt the join: every partition requests the nodes near the root, so those are hot keys.
    fetched_df = salted_join(requests_df, nodes_df, _NODE_KEY_COLUMNS, "inner")
    rows_df = leaves_df.select(partition, build_row_struct())
    cogrouped = rows_df.groupBy("partition").cogroup(fetched_df.groupBy("partition"))
    proofs_df = cogrouped.applyInArrow(
        expand_proofs, StructType([rows_df.schema["row"], *proof_schema])
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in leaves_df.columns
        if name not in proof_schema.names
    ]
    return proofs_df.select(*passthrough_cols, *proof_schema.names)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from `leaf` and its `proof`. Verifying it requires only the trusted root."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


def audit_copy(
    manifest: Manifest, copy_df: DataFrame, leaves_per_partition: int = 2000
) -> DataFrame:
    """Check whether each manifest row is present and unchanged in a copy of the corpus.

    Returns `doc_id`, `leaf`, `subroot`, `root` and `proof` from the manifest, the `folded_root`
    computed from the copy's row with the same id, and a `verified` flag. `folded_root` is null for
    rows missing from the copy. If several rows share an id (including null), an unchanged row is
    preferred, then the one with the smallest hash. Other columns are ignored, as are rows whose ids
    are not in the manifest; use `diff_against_manifest` to find those.
    """
    id_text = coalesce(F.col("doc_id").cast("string"), lit("")).alias("id_text")
    copy_hashes_df = materialize(
        copy_df.select(id_text, leaf_hash(manifest.fields).alias("leaf"))
    )
    distinct_hashes_df = copy_hashes_df.select(
        "leaf", F.col("leaf").alias("unchanged")
    ).distinct()
    min_hash_by_id_df = copy_hashes_df.groupBy("id_text").agg(
        F.min("leaf").alias("same_id")
    )
    leaves_df = manifest.leaves.select("*", id_text)
    matched_df = salted_join(leaves_df, distinct_hashes_df, ["leaf"], "left")
    matched_df = salted_join(
        matched_df, min_hash_by_id_df, ["id_text"], "left", counted=leaves_df
    )
    candidate_hash = coalesce("unchanged", "same_id").alias("claim")
    candidates_df = materialize(
        matched_df.select(*manifest.leaves.columns, candidate_hash)
    )
    computed_root = compute_root_from_proof(F.col("claim"), F.col("proof")).alias(
        "folded_root"
    )
    return (
        generate_proofs(manifest, candidates_df, leaves_per_partition)
        .select("doc_id", "leaf", "subroot", "root", "proof", computed_root)
        .withColumn("verified", F.col("folded_root").eqNullSafe(lit(manifest.root)))
    )


def diff_against_manifest(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the manifest and a copy of the corpus.

    An inclusion proof shows that a row belongs to the corpus, but cannot detect inserted or
    duplicated rows. Returns `doc_id`, `leaf`, and the `expected` and `found` counts, so a modified
    row appears under both its old and new leaf hash. An empty result means the copy matches exactly,
    regardless of row order.

    Null ids and fields are treated as regular values, texts may have any length, and either table
    may be empty. Other columns are ignored. Only per-hash counts are shuffled.
    """
    expected_df = manifest.leaves.select("doc_id", "leaf", lit(True).alias("listed"))
    actual_df = copy_df.select("doc_id", leaf_hash(manifest.fields), lit(False))
    count_cols = count_if("listed").alias("expected"), count_if(~F.col("listed")).alias(
        "found"
    )
    counts_df = (
        expected_df.unionAll(actual_df).groupBy("doc_id", "leaf").agg(*count_cols)
    )
    return counts_df.where(F.col("expected") != F.col("found"))


def find_multiproof_nodes(
    positions: Collection[int], width: int, arity: int
) -> list[tuple[int, int]]:
    """Return the minimal `(level, position)` nodes needed to prove the leaves at `positions`."""
    return [
        (level, position)
        for level, (known_positions, sibling_groups) in enumerate(
            _iter_tree_levels(positions, width, arity)
        )
        for siblings in sibling_groups
        for position in siblings
        if position not in known_positions
    ]


def expand_multiproof(
    leaves: Mapping[int, str],
    proof_nodes: Mapping[tuple[int, int], str],
    width: int,
    arity: int,
) -> tuple[str, dict[int, list[ProofStep]]]:
    """Return the root and each leaf's proof, given the nodes listed by `find_multiproof_nodes`."""
    known_hashes, steps_by_level = leaves, []
    for level, (_, sibling_groups) in enumerate(
        _iter_tree_levels(leaves, width, arity)
    ):
        parent_hashes, level_steps = {}, {}
        for siblings in sibling_groups:
            hashes = [
                known_hashes.get(position) or proof_nodes[level, position]
                for position in siblings
            ]
            parent_hashes[siblings.start // arity] = _digest(hashes)
            for i, position in enumerate(siblings):
                if position in known_hashes:
                    level_steps[position] = "".join(hashes[:i]), "".join(
                        hashes[i + 1 :]
                    )
        known_hashes = parent_hashes
        steps_by_level.append(level_steps)
    proofs = {0: []}
    for level_steps in reversed(steps_by_level):
        proofs = {
            position: [step, *proofs[position // arity]]
            for position, step in level_steps.items()
        }
    return known_hashes[0], proofs


def _iter_tree_levels(
    positions: Collection[int], width: int, arity: int
) -> Iterator[tuple[Collection[int], list[range]]]:
    """Yield the known positions and their sibling groups for each level below the root."""
    while width > 1:
        parents = {position // arity for position in positions}
        yield positions, [
            range(parent * arity, min((parent + 1) * arity, width))
            for parent in sorted(parents)
        ]
        positions, width = parents, -(-width // arity)


def _build_partition_proofs(
    leaf_table: pa.Table, node_table: pa.Table, n_trees: int, arity: int
) -> Iterator[tuple[str, str, list[ProofStep]]]:
    """Yield the subroot, root and proof of each leaf in a partition, which may span several trees."""
    leaves_by_tree = defaultdict(dict)
    nodes_by_tree = defaultdict(dict)
    for tree, width, position, leaf in _iter_tuples(
        leaf_table, "tree", "width", "position", "leaf"
    ):
        leaves_by_tree[tree, width][position] = leaf
    for tree, level, position, digest in _iter_tuples(
        node_table, *_NODE_KEY_COLUMNS, "hash"
    ):
        nodes_by_tree[tree][level, position] = digest
    subroots, source_proofs = {}, {}
    for (tree, width), tree_leaves in leaves_by_tree.items():
        subroots[tree], source_proofs[tree] = expand_multiproof(
            tree_leaves, nodes_by_tree[tree], width, arity
        )
    root, top_proofs = expand_multiproof(
        subroots, nodes_by_tree[TOP_TREE_ID], n_trees, arity
    )
    for tree, position in _iter_tuples(leaf_table, "tree", "position"):
        yield subroots[tree], root, source_proofs[tree][position] + top_proofs[tree]


def _build_tree_nodes(
    leaf_nodes_df: DataFrame, max_width: int, arity: int, subtree_nodes: int
) -> DataFrame:
    """Build all tree nodes from the leaves up. Each shuffle computes every level of a subtree."""
    subtree_height = next(
        levels for levels in count(1) if arity ** (levels + 1) > subtree_nodes
    )
    schema = to_arrow_schema(StructType.fromDDL(_NODES_SCHEMA))

    def iter_ancestors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in _iter_tuples(batch, "subtree", *schema.names)
        )
        for _, subtree_rows in groupby(rows, itemgetter(0, 1)):
            (_, tree, level, start, width, first_hash), *remaining_rows = subtree_rows
            hashes, max_level = [
                first_hash,
                *(row[-1] for row in remaining_rows),
            ], level + subtree_height
            while width > 1 and level < max_level:
                hashes = [
                    _digest(hashes[i : i + arity]) for i in range(0, len(hashes), arity)
                ]
                level, start, width = level + 1, start // arity, -(-width // arity)
                yield from (
                    (tree, level, position, width, digest)
                    for position, digest in enumerate(hashes, start)
                )

    nodes_df = frontier_df = leaf_nodes_df
    current_level = 0
    while arity**current_level < max_width:
        subtrees_df = (
            frontier_df.where((F.col("level") == current_level) & (F.col("width") > 1))
            .withColumn("subtree", expr(f"position div {arity**subtree_height}"))
            .repartition("tree", "subtree")
            .sortWithinPartitions("tree", "position")
        )
        frontier_df = materialize(
            subtrees_df.mapInArrow(
                lambda b: rows_to_batches(iter_ancestors(b), schema), _NODES_SCHEMA
            )
        )
        nodes_df = nodes_df.unionAll(frontier_df)
        current_level = current_level + subtree_height
    return nodes_df


def _digest(hashes: Sequence[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def _iter_tuples(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
