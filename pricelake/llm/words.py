"""Vectorized word splitting for text batches. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricelake.llm.batches import (
    build_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    ragged_range,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_SPAN_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across texts. A null text has no words.

    `data` holds each word's UTF-8 bytes followed by one space, so consecutive words form a
    contiguous slice. Word `w` starts at byte `starts[w]`, and text `t` starts at word `bounds[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_binary_array(texts)
        data = np.insert(data, text_offsets[1:], _SPACE)
        is_whitespace = (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))
        follows_word_byte = np.concatenate([[False], ~is_whitespace[:-1]])[: len(data)]
        word_ends = np.flatnonzero(is_whitespace & follows_word_byte)
        data[word_ends] = _SPACE
        data = data[~is_whitespace | follows_word_byte]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        bounds = np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def array(self) -> pa.Array:
        """Return all words as a binary array, each with its trailing space."""
        return build_binary_array(self.data, self.starts)

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        return ragged_range(self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full `length`-word window within their text."""
        text_idx, word_pos = self.positions()
        return word_pos + length <= self.counts[text_idx]

    def covered(self, start_mask: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words in any `length`-word window whose start is in `start_mask`."""
        cumulative_starts = counts_to_offsets(start_mask)
        return (
            cumulative_starts[1:]
            > cumulative_starts[np.maximum(np.arange(len(start_mask)) + 1 - length, 0)]
        )

    def spans(
        self, start_words: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the space-joined spans of `lengths` words starting at the indices `start_words`."""
        data = self.data.tobytes()
        byte_starts = self.starts[start_words]
        byte_ends = self.starts[start_words + lengths] - 1
        for offset in range(0, len(start_words), _SPAN_BATCH_SIZE):
            batch = slice(offset, offset + _SPAN_BATCH_SIZE)
            yield from [
                data[a:b]
                for a, b in zip(byte_starts[batch].tolist(), byte_ends[batch].tolist())
            ]
