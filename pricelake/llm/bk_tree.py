"""BK-trees over 64-bit values under Hamming distance, stored together in shared arrays."""

from collections.abc import Iterator

import numpy as np

from pricelake.llm.batches import ragged_range

_MAX_EDGES_PER_NODE = 128
_VISIT_BATCH_SIZE = 2**16


class BKForest:
    """One BK-tree per run of equal `tree_ids`, indexing the `values` selected by `insert_mask`.

    A node's children are keyed by their distance to it. Items are inserted in index order, so every
    node has a smaller index than its descendants. The first item of each run must be inserted.
    """

    def __init__(
        self, values: np.ndarray, tree_ids: np.ndarray, insert_mask: np.ndarray
    ) -> None:
        self._values = values.view(np.uint64)
        self._roots = np.searchsorted(tree_ids, tree_ids)
        items = np.flatnonzero(insert_mask & (self._roots != np.arange(len(tree_ids))))
        parents = self._roots[items]
        edges = [items[:0]]
        children = [items[:0]]
        while len(items):
            edge_keys = parents * _MAX_EDGES_PER_NODE + self._distance(items, parents)
            unique_keys, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(items[first_indices])
            parents = items[first_indices][inverse]
            items, parents = items[items != parents], parents[items != parents]
        order = np.argsort(np.concatenate(edges))
        self._edges = np.concatenate(edges)[order]
        self._children = np.concatenate(children)[order]

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches pairing each query with every earlier node of its tree in `radius`.

        By the triangle inequality, a query at distance d from a node can only have neighbours
        under the edges from d - radius to d + radius, so all other subtrees are pruned.
        """
        queries = queries[self._roots[queries] != queries]
        stack = [(queries, self._roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _VISIT_BATCH_SIZE:
                stack.append((queries[_VISIT_BATCH_SIZE:], nodes[_VISIT_BATCH_SIZE:]))
                queries = queries[:_VISIT_BATCH_SIZE]
                nodes = nodes[:_VISIT_BATCH_SIZE]
            distance = self._distance(queries, nodes)
            yield queries[distance <= radius], nodes[distance <= radius]
            min_keys = nodes * _MAX_EDGES_PER_NODE + np.maximum(distance - radius, 0)
            max_keys = nodes * _MAX_EDGES_PER_NODE + np.minimum(distance + radius, 64)
            edge_starts = np.searchsorted(self._edges, min_keys)
            pair_indices, edge_offsets = ragged_range(
                np.searchsorted(self._edges, max_keys, "right") - edge_starts
            )
            queries = queries[pair_indices]
            nodes = self._children[edge_starts[pair_indices] + edge_offsets]
            if (is_earlier := nodes < queries).any():
                stack.append((queries[is_earlier], nodes[is_earlier]))

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._values[a] ^ self._values[b]).astype(np.int64)
