"""Byte-level BPE from a ranks file, using a segment tree to select the next merge.

The tree has one leaf per byte position of a piece. At the start of each active token, the leaf
holds `rank * num_leaves + position` for the pair of that token and the next active one. Each
internal node holds the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves, so it costs O(log n) in the length of the piece.
"""

import base64
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.llm.batches import (
    MemoizedFunction,
    counts_to_offsets,
    to_bytes_list,
    concatenate_segments,
    decoded,
    flatten_binary_array,
    map_slices,
    ragged_range,
    sum_segments,
)
from pricelake.llm.rows import select_id_and_text
from pricelake.llm.tokens import TOKEN_ID_DTYPE

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_PAIR = 2**62
_MAX_SHARED_LEAVES = 64
_LEAF_BATCH_SIZE = 2**17


def encode_texts(
    docs: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize `text` and return `doc_id` and `ids`, packed as little-endian uint32 values.

    Each match of `pattern` is encoded independently, with no special tokens. Null or empty text
    produces no ids, and invalid UTF-8 is treated as U+FFFD. Texts and matches may be of any length,
    and rank ties are broken by merging the leftmost pair first. Each input row produces one output
    row regardless of its id, so empty input gives empty output. Other columns are ignored.
    """
    vocabulary = Vocabulary.load(ranks_path)

    def create_encoder():
        splitter = regex.compile(pattern)
        encode_cached = MemoizedFunction(vocabulary.encode_pieces)
        if splitter.groups:
            raise ValueError("the split pattern must not have capturing groups")

        def encode(texts: pa.Array) -> list[pa.Array]:
            pieces = [splitter.findall(text) for text in decoded(texts)]
            ids = encode_cached(
                pa.array(list(chain.from_iterable(pieces)), pa.large_string())
            )
            return [
                concatenate_segments(
                    ids, counts_to_offsets([len(doc_pieces) for doc_pieces in pieces])
                )
            ]

        return encode

    return map_slices(select_id_and_text(docs), "text", create_encoder, "ids binary")


def decode_ids(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode token ids to bytes and return `doc_id`, `ids` and `decoded`.

    Null ids decode to empty bytes. `decoded` is null if an id is truncated or out of vocabulary.
    """
    ranks = Vocabulary.read_ranks(ranks_path)

    def create_decoder():
        id_to_token = dict(zip(ranks.values(), ranks))
        lookup_table = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )

        def decode(values: pa.Array) -> list[pa.Array]:
            data, offsets = flatten_binary_array(values)
            sizes = np.diff(offsets)
            is_aligned = sizes % TOKEN_ID_DTYPE.itemsize == 0
            ids = data[np.repeat(is_aligned, sizes)].view(TOKEN_ID_DTYPE)
            offsets = counts_to_offsets(sizes * is_aligned // TOKEN_ID_DTYPE.itemsize)
            tokens = lookup_table.take(np.minimum(ids, len(lookup_table) - 1))
            all_in_vocabulary = (
                sum_segments(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
                == 0
            )
            row_indices = pa.array(
                np.arange(len(values)), mask=~(is_aligned & all_in_vocabulary)
            )
            return [concatenate_segments(tokens, offsets).take(row_indices)]

        return decode

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return map_slices(ids_df, "ids", create_decoder, "decoded binary", keep=True)


class Vocabulary:
    """A mapping from byte strings to ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._no_token = max(ranks.values()) + 1
        pairs = sorted(
            (self._pair(ranks[token[:split]], ranks[token[split:]]), rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array([*pairs, (_NO_PAIR, 0)]).T.copy()

    @staticmethod
    def read_ranks(path: str | Path) -> dict[bytes, int]:
        """Read a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        return cls(cls.read_ranks(path))

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece. Pieces in the vocabulary skip merging."""
        encoded, pieces_by_leaf_count = {}, {}
        raw_pieces = to_bytes_list(pieces)
        for piece in raw_pieces:
            num_leaves = 1 << (len(piece) + 1).bit_length()
            if piece in self._ranks:
                encoded[piece] = self._ranks[piece].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif num_leaves > _MAX_SHARED_LEAVES:
                encoded[piece] = np.array(
                    self.merge_one(piece), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                pieces_by_leaf_count.setdefault(num_leaves, []).append(piece)
        for num_leaves, short_pieces in pieces_by_leaf_count.items():
            for start in range(0, len(short_pieces), _LEAF_BATCH_SIZE // num_leaves):
                batch = short_pieces[start : start + _LEAF_BATCH_SIZE // num_leaves]
                encoded.update(zip(batch, self.merge_many(batch, num_leaves)))
        return pa.array([encoded[piece] for piece in raw_pieces], pa.large_binary())

    def merge_one(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece of any length and return its token ids."""
        size = len(piece)
        num_leaves = 1 << len(piece).bit_length()
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * num_leaves)

        def compute_leaf(pos: int) -> int:
            rank = (
                self._ranks.get(piece[pos : next_pos[next_pos[pos]]])
                if next_pos[pos] < size
                else None
            )
            return _NO_PAIR if rank is None else rank * num_leaves + pos

        def update(pos: int, value: int) -> None:
            node = num_leaves + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        tree[num_leaves : num_leaves + size] = map(compute_leaf, range(size))
        for node in range(num_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            pos = tree[1] % num_leaves
            removed_pos = next_pos[pos]
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            update(removed_pos, _NO_PAIR)
            update(pos, compute_leaf(pos))
            if prev_pos[pos] >= 0:
                update(prev_pos[pos], compute_leaf(prev_pos[pos]))
        ids, pos = [], 0
        while pos < size:
            ids.append(self._ranks[piece[pos : next_pos[pos]]])
            pos = next_pos[pos]
        return ids

    def merge_many(self, pieces: Sequence[bytes], num_leaves: int) -> list[bytes]:
        """Apply vectorized BPE to short pieces, with one tree each and one merge per tree per step.

        Each piece starts at leaf 1 and the last leaf stays unused, so both ends have a neighbour.
        """
        num_pieces = len(pieces)
        positions = np.arange(num_leaves)
        piece_indices, byte_offsets = ragged_range(
            np.array([len(piece) for piece in pieces])
        )
        ids = np.full((num_pieces, num_leaves), self._no_token)
        ids[piece_indices, byte_offsets + 1] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        next_pos = np.tile(positions + 1, (num_pieces, 1))
        prev_pos = np.tile(positions - 1, (num_pieces, 1))

        def compute_leaf(
            left_ids: np.ndarray, right_ids: np.ndarray, pos: np.ndarray
        ) -> np.ndarray:
            pairs = self._pair(left_ids, right_ids)
            pair_indices = np.searchsorted(self._pairs, pairs)
            exists = self._pairs[pair_indices] == pairs
            return np.where(
                exists, self._pair_ranks[pair_indices] * num_leaves + pos, _NO_PAIR
            )

        trees = np.full((num_pieces, 2 * num_leaves), _NO_PAIR)
        trees[:, num_leaves:-1] = compute_leaf(ids[:, :-1], ids[:, 1:], positions[:-1])
        for node in range(num_leaves - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        flat_trees = trees.reshape(-1)
        active = np.arange(num_pieces)
        while len(active := active[trees[active, 1] != _NO_PAIR]):
            rank, pos = np.divmod(trees[active, 1], num_leaves)
            left_pos = prev_pos[active, pos]
            removed_pos = next_pos[active, pos]
            right_pos = next_pos[active, removed_pos]
            ids[active, pos], ids[active, removed_pos] = rank, self._no_token
            next_pos[active, pos], prev_pos[active, right_pos] = right_pos, pos
            trees[active, num_leaves + removed_pos] = _NO_PAIR
            trees[active, num_leaves + pos] = compute_leaf(
                rank, ids[active, right_pos], pos
            )
            trees[active, num_leaves + left_pos] = compute_leaf(
                ids[active, left_pos], rank, left_pos
            )
            tree_offsets = active * 2 * num_leaves
            node = num_leaves + np.stack([left_pos, pos, removed_pos])
            for _ in range(num_leaves.bit_length() - 1):
                node >>= 1
                child = tree_offsets + 2 * node
                flat_trees[tree_offsets + node] = np.minimum(
                    flat_trees[child], flat_trees[child + 1]
                )
        is_token = ids != self._no_token
        data = ids[is_token].astype(TOKEN_ID_DTYPE).tobytes()
        offsets = counts_to_offsets(is_token.sum(axis=1)) * TOKEN_ID_DTYPE.itemsize
        return [data[start:end] for start, end in pairwise(offsets.tolist())]

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self._no_token + 1) + right
