"""Resolve chains and find connected components in a logarithmic number of iterations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from pricelake.operators import skew
from pricelake.session import scratch_table


def _choose_join_strategy(row_count: int) -> Callable[..., DataFrame]:
    """Use a salted join unless the input is small, since a high-degree node causes data skew."""
    if row_count > skew.ROWS_PER_SALT:
        return skew.salted_join
    return lambda left, right, keys, how: left.join(right, keys, how)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `node`, which has one `target`, to its chain's `end` and the number of `hops`.

    Both are null if the chain leads into a cycle. Uses pointer jumping: each iteration advances a
    node to its target's target, doubling the distance covered. If an iteration resolves no new
    nodes, the remaining ones can never be resolved and the loop stops.
    """
    is_done = col("done")
    initial_state = {"hops": lit(1).cast("long"), "done": lit(False)}
    pointers = scratch_table(edges.select("node", "target").withColumns(initial_state))
    unresolved_count = pointers.count()
    while unresolved_count:
        next_pointers = pointers.toDF("target", "next_target", "next_hops", "next_done")
        advanced = _choose_join_strategy(unresolved_count)(
            pointers.where(~is_done), next_pointers, ["target"], "left"
        ).select(
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        pointers = scratch_table(advanced.unionByName(pointers.where(is_done)))
        previous_count = unresolved_count
        unresolved_count = pointers.where(~is_done).count()
        if unresolved_count == previous_count:
            break
    return pointers.select(
        "node",
        when(is_done, col("target")).alias("end"),
        when(is_done, col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the (`a`, `b`) edges to its `root`, the minimum node in its component.

    Roots themselves are omitted. Each iteration links every node to its minimum smaller neighbour
    and contracts the resulting trees into their roots, so the node count at least halves every two
    iterations.
    """
    edges = _canonicalize_edges(edges)
    roots = edges.toDF("node", "root").limit(0)
    edge_count = edges.count()
    join = _choose_join_strategy(edge_count)

    def relabel(df: DataFrame, col_name: str, root_mapping: DataFrame) -> DataFrame:
        labelled = join(df, root_mapping.toDF(col_name, "_label"), [col_name], "left")
        return labelled.withColumn(col_name, coalesce("_label", col_name)).select(
            *df.columns
        )

    while edge_count:
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        root_mapping = resolve_chains(parents).select("node", col("end").alias("root"))
        roots = scratch_table(
            relabel(roots, "root", root_mapping).unionByName(root_mapping)
        )
        edges = _canonicalize_edges(
            relabel(relabel(edges, "a", root_mapping), "b", root_mapping)
        )
        edge_count = edges.count()
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a` > `b`, and deduplicate."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return scratch_table(
        non_loop_edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
    )
