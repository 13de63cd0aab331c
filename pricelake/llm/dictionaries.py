"""Train a zstandard dictionary on one class of text and use it to compress short windows.

The built-in zstandard trainer selects segments of a few hundred bytes, which suits whole files.
Windows are only a few bytes long, so this trainer selects words and word prefixes with a high
document frequency. The most frequent come last, where match offsets are cheapest to encode.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from pricelake.llm.batches import slice_batches, to_bytes_list
from pricelake.llm.words import Words

MIN_MATCH_LENGTH = 5
STEM_BYTES = 6

_SEPARATOR = b"\x01"
# Padding: zstandard stores incompressible blocks raw and finds no matches in a block's last bytes.
_TRAILER = bytes(32)


def normalize_words(texts: pa.Array) -> Words:
    """Split `texts` into lowercase words, treating non-alphanumeric characters as whitespace."""
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor whose window covers all of `dictionary`, with minimal header overhead."""
    size_log = max(len(dictionary).bit_length(), 10)
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=size_log + 1,
        hash_log=size_log,
        chain_log=size_log,
        search_log=6,
        min_match=MIN_MATCH_LENGTH,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def compute_compressed_lengths(
    windows: pa.Array, *compressors: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return the compressed size of each window of space-separated words, one row per compressor."""
    padded_windows = [b" " + window + _TRAILER for window in to_bytes_list(windows)]
    return np.array(
        [
            list(map(len, map(compressor.compress, padded_windows)))
            for compressor in compressors
        ],
        np.int64,
    )


class DictionaryTrainer:
    """Index the segments in each text of one class, to train dictionaries on any subset of them."""

    def __init__(self, texts: pa.Array) -> None:
        word_chunks = [pa.array([], pa.binary())]
        text_id_chunks = [np.zeros(0, np.int64)]
        self.size = 0
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            batch_words = normalize_words(batch["text"])
            word_chunks.append(batch_words.array().cast(pa.binary()))
            text_id_chunks.append(batch_words.positions()[0] + self.size)
            self.size += len(batch)
        encoded_words = pa.concat_arrays(word_chunks).dictionary_encode()
        text_ids = np.concatenate(text_id_chunks)
        space_prefixed = pc.binary_join_element_wise(
            b"", encoded_words.dictionary, b" "
        )
        segments = pa.concat_arrays(
            [space_prefixed, pc.binary_slice(space_prefixed, 0, STEM_BYTES)]
        )
        segments = segments.dictionary_encode()
        segment_ids_by_word = (
            segments.indices.to_numpy().astype(np.int64).reshape(2, -1)
        )
        postings = np.unique(
            segment_ids_by_word[:, encoded_words.indices.to_numpy()] << 32 | text_ids
        )
        self._segments = segments.dictionary
        self._held = postings >> 32
        self._holder = postings % 2**32
        self._can_match = (
            pc.binary_length(self._segments).to_numpy() >= MIN_MATCH_LENGTH
        )

    def train(self, min_doc_freq: float, text_mask: np.ndarray | None = None) -> bytes:
        """Build a dictionary of the segments in at least `min_doc_freq` of the selected texts."""
        text_mask = np.ones(self.size, bool) if text_mask is None else text_mask
        doc_freqs = np.bincount(
            self._held[text_mask[self._holder]], minlength=len(self._segments)
        )
        is_eligible = self._can_match & (doc_freqs >= min_doc_freq)
        table = pa.table({"holders": doc_freqs, "segment": self._segments}).filter(
            is_eligible
        )
        ranked = table.sort_by([("holders", "ascending"), ("segment", "ascending")])
        return _SEPARATOR.join(ranked["segment"].to_pylist()) + _SEPARATOR * 16
