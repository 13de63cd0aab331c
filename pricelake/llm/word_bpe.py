"""BPE encoding and decoding from a `tokenizers` file, with merges run on contiguous rank arrays.

Each word is stored as a row of token ids and a row of merge ranks for its adjacent pairs. A merge
step finds the minimum rank, merges that pair, and recomputes the two neighbouring ranks. Words are
short, so a linear scan is faster than a heap, and words with the same token count merge as a batch.

The file's normalizer and pre-tokenizer split texts into words. This module merges and decodes.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricelake.llm.batches import (
    MemoizedFunction,
    build_binary_array,
    counts_to_offsets,
    decoded,
    flatten_binary_array,
    map_slices,
    ragged_range,
    sum_segments,
)
from pricelake.llm.rows import select_id_and_text
from pricelake.llm.tokens import supports_per_word_encoding, separate_punctuation
from pricelake.llm.words import Words

SHORT_WORD_LENGTH = 64

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_MERGE = np.iinfo(_TOKEN_ID_DTYPE).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    docs: DataFrame, tokenizer_path: str | Path, added_tokens: bool = True
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's `text`, without truncation or padding.

    An added token such as <|endoftext|> is encoded as its own id unless `added_tokens` is false.
    Null and empty texts produce no ids, and there is no limit on text or word length. If the
    lowest-rank pair occurs more than once, the leftmost merges first. Each input row produces one
    output row regardless of its id, so empty input returns no rows. Other columns are ignored.
    """
    tokenizer_json = _broadcast_tokenizer_json(docs, tokenizer_path)

    def make_batch_encoder():
        encoder = Encoder(json.loads(tokenizer_json.value), added_tokens)
        return lambda texts: [encoder.encode(texts)]

    return map_slices(
        select_id_and_text(docs), "text", make_batch_encoder, "ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` text, including added tokens, for each row.

    If the tokenizer file has no decoder, the raw tokens are joined with spaces. Null and unknown
    ids are skipped, and null or empty `ids` decode to an empty string. As in `encode_texts`, each
    input row produces one output row.
    """
    tokenizer_json = _broadcast_tokenizer_json(encoded_df, tokenizer_path)

    def make_batch_decoder():
        decoder = Decoder(json.loads(tokenizer_json.value))
        return lambda ids: [decoder.decode(ids)]

    return map_slices(
        encoded_df.select("doc_id", "ids"),
        "ids",
        make_batch_decoder,
        "decoded string",
        keep=True,
    )


class BpeMergeTable:
    """Applies BPE merges to words. `merges` holds (left, right, merged) token ids in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._joined = merges.reshape(-1, 3).T
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[self._joined] = np.arange(len(left))
        if not self._pairs.is_unique:
            raise ValueError("a merge is listed twice")
        self._builds_upwards = (
            np.maximum(creation_rank[left], creation_rank[right]) < range(len(left))
        ).all()

    def merge(
        self, token_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge concatenated words of `counts` tokens each and return the new ids and counts."""
        starts = counts_to_offsets(counts)[:-1]
        token_ids = token_ids.copy()
        merged_counts = counts.copy()
        for word_idx in np.flatnonzero(counts > SHORT_WORD_LENGTH):
            merged = self._merge_long(
                token_ids[starts[word_idx] : starts[word_idx] + counts[word_idx]]
            )
            (
                token_ids[starts[word_idx] : starts[word_idx] + len(merged)],
                merged_counts[word_idx],
            ) = merged, len(merged)

        # Each step shortens every row by one token, so words join the batch when it reaches their width.
        max_width = counts[counts <= SHORT_WORD_LENGTH].max(initial=1)
        active_words = np.zeros(0, int)
        rows = np.zeros((0, max_width), _TOKEN_ID_DTYPE)
        ranks = np.zeros((0, max_width), _TOKEN_ID_DTYPE)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(counts == width)
            new_rows = token_ids[starts[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate([ranks, self._boundary_ranks(new_rows)])
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            token_ids[starts[active_words[done], None] + np.arange(width)] = rows[done]
            merged_counts[active_words[done]] = width
            active_words, (rows, ranks) = active_words[~done], self._step(
                rows[~done], ranks[~done], merge_pos[~done]
            )
        word_idx, token_pos = ragged_range(merged_counts)
        return token_ids[starts[word_idx] + token_pos], merged_counts

    def _step(
        self, rows: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each row and recompute the two neighbouring ranks."""
        (n_rows, width), row_idx = rows.shape, np.arange(len(rows))
        rows[row_idx, merge_pos] = self._joined[ranks[row_idx, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        rows, ranks = (
            values[keep_mask].reshape(n_rows, width - 1) for values in (rows, ranks)
        )
        ranks[row_idx, merge_pos] = _NO_MERGE
        for pos in (merge_pos - 1, merge_pos):
            in_bounds = (pos >= 0) & (pos < width - 2)
            valid_idx = row_idx[in_bounds]
            pos = pos[in_bounds]
            ranks[valid_idx, pos] = self._ranks(
                rows[valid_idx, pos], rows[valid_idx, pos + 1]
            )
        return rows, ranks

    def _merge_long(self, token_ids: np.ndarray) -> np.ndarray:
        """Merge all non-overlapping pairs of the lowest rank at once, so each rank needs one scan.

        This matches merging one pair at a time only if no merge can create a lower-rank pair.
        Otherwise each scan merges just the leftmost pair.
        """
        ranks = self._boundary_ranks(token_ids[None])[0]
        while (min_rank := ranks.min()) != _NO_MERGE:
            merge_pos = np.flatnonzero(ranks == min_rank)[
                : None if self._builds_upwards else 1
            ]
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_starts) % 2 == 0]
            token_ids[merge_pos], ranks[merge_pos] = self._joined[min_rank], _NO_MERGE
            token_ids = np.delete(token_ids, merge_pos + 1)
            ranks = np.delete(ranks, merge_pos + 1)
            merge_pos -= np.arange(len(merge_pos))
            neighbours = np.concatenate(
                [
                    merge_pos[merge_pos > 0] - 1,
                    merge_pos[merge_pos < len(token_ids) - 1],
                ]
            )
            ranks[neighbours] = self._ranks(
                token_ids[neighbours], token_ids[neighbours + 1]
            )
        return token_ids

    def _boundary_ranks(self, rows: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token with its successor; the last gets `_NO_MERGE`."""
        ranks = np.full(rows.shape, _NO_MERGE, _TOKEN_ID_DTYPE)
        ranks[:, :-1] = self._ranks(rows[:, :-1], rows[:, 1:])
        return ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair_keys(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)


class Encoder:
    """Encodes texts as token ids, caching per word if the tokenizer discards whitespace."""

    def __init__(self, config: dict, added_tokens: bool = True) -> None:
        model = config["model"]
        self._splitter = _build_tokenizer_without_model(config)
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._arrays = BpeMergeTable(np.array(merges, _TOKEN_ID_DTYPE))
        self._inner = _build_char_id_lookup(vocabulary, "")
        self._final = _build_char_id_lookup(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        self._added = _added_token_ids(config) if added_tokens else {}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._stretches = (
            MemoizedFunction(self._encode_whole) if self._may_cut_texts() else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self._stretches is None:
            data, offsets = flatten_binary_array(self._encode_whole(texts))
        else:
            words = Words.of(separate_punctuation(texts))
            data, offsets = flatten_binary_array(self._stretches(words.array()))
            offsets = offsets[words.bounds]
        return pa.ListArray.from_arrays(
            offsets // _TOKEN_ID_DTYPE.itemsize, data.view(_TOKEN_ID_DTYPE)
        )

    def _words(self, text: str) -> list[str]:
        if normalizer := self._splitter.normalizer:
            text = normalizer.normalize_str(text)
        if pre_tokenizer := self._splitter.pre_tokenizer:
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        return [text] if text else []

    def _may_cut_texts(self) -> bool:
        added_tokens = pa.array(list(self._added), pa.string())
        split_tokens = decoded(Words.of(separate_punctuation(added_tokens)).array())
        return split_tokens == [
            f"{token} " for token in self._added
        ] and supports_per_word_encoding(self._words)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        """Return each text's ids as bytes. Added tokens use a placeholder that is filled in later."""
        words = []
        text_offsets = [0]
        added_ids_by_word = {}
        for text in decoded(texts):
            prefix, *segments = self._added_pattern.split(text)
            words += self._words(prefix)
            for i in range(0, len(segments), 2):
                added_ids_by_word[len(words)] = self._added[segments[i]]
                words += [" ", *self._words(segments[i + 1])]
            text_offsets.append(len(words))
        char_ids, word_offsets = self._characters(words)
        char_ids[word_offsets[list(added_ids_by_word)]] = list(
            added_ids_by_word.values()
        )
        in_vocab = char_ids >= 0
        ids, counts = self._arrays.merge(
            char_ids[in_vocab], sum_segments(in_vocab, word_offsets)
        )
        return build_binary_array(
            ids, counts_to_offsets(counts)[text_offsets] * _TOKEN_ID_DTYPE.itemsize
        )

    def _characters(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each character in `words` (-1 if unknown) and the word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        char_ids = self._inner.take(code_points, mode="clip")
        char_ids[offsets[1:] - 1] = self._final.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        return char_ids, offsets


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, config: dict) -> None:
        token_to_id = config["model"]["vocab"] | _added_token_ids(config)
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        # The trailing null is the sentinel for all out-of-vocabulary ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        self._decoder = _build_tokenizer_without_model(config).decoder

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())


def _broadcast_tokenizer_json(df: DataFrame, tokenizer_path: str | Path):
    """Validate the tokenizer file and broadcast its JSON, whose size scales with the vocabulary."""
    json_text = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(json_text)
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if model.get("type") != "BPE" or unsupported:
        raise ValueError(
            f"{tokenizer_path} is not plain BPE: {unsupported or model.get('type')}"
        )
    return df.sparkSession.sparkContext.broadcast(json_text)


def _build_tokenizer_without_model(config: dict) -> Tokenizer:
    """Build a tokenizer with only the pipeline steps that run before and after the BPE merges."""
    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(config | overrides))


def _added_token_ids(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config.get("added_tokens", [])}


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of that character plus `suffix`. Missing and final entries are -1."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1, _TOKEN_ID_DTYPE)
    table[list(ids)] = list(ids.values())
    return table


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
