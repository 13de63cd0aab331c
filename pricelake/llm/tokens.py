"""Text encoding with a `tokenizers` file. Token ids are serialized as little-endian uint32."""

import os
from collections.abc import Callable
from itertools import chain, compress, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricelake.llm.batches import (
    MemoizedFunction,
    build_binary_array,
    counts_to_offsets,
    decoded,
    flatten_binary_array,
)
from pricelake.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_PUNCTUATION_MARKS = '.,;:!?)"'
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_WORDS = ("word", "Word.", "'s", "42", "?!", "é")
_PROBE_SEPARATORS = (" ", "  ", "\t", "\n", "\v", "\f", "\r\n")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class DocumentEncoder:
    """Encodes documents and appends `end_id` to each. Null text encodes to `end_id` alone.

    Special token strings inside a document are treated as ordinary text. If the tokenizer discards
    whitespace and splits on punctuation, a word's ids do not depend on its context. In that case
    ids are cached per word and only unseen words are tokenized, which is several times faster.
    Other tokenizers encode each document in full.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._end_id = end_id
        self._word_ids = (
            MemoizedFunction(self._encode_words)
            if supports_per_word_encoding(self._ids)
            else None
        )
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._spellings = self._latin_spellings()
        self.id_limit = max(end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the end offset."""
        if self._word_ids is None:
            encoded_texts = [
                np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
                for text in decoded(texts)
            ]
            data, offsets = flatten_binary_array(
                pa.array(encoded_texts, pa.large_binary())
            )
        else:
            words = Words.of(separate_punctuation(texts))
            data, offsets = flatten_binary_array(self._word_ids(words.array()))
            offsets = offsets[words.bounds]
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _latin_spellings(self) -> dict[int, str] | None:
        """Map Latin letters to their preprocessed forms, or return None if context may matter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or not all(token.special for token in added_tokens)
        ):
            return None

        def pre_tokenize(word: str) -> list[str]:
            return [
                p
                for p, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        translation_table = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
        }
        probes = _LATIN_LETTERS, _LATIN_LETTERS[::-1]
        return (
            translation_table
            if all(pre_tokenize(w) == [w.translate(translation_table)] for w in probes)
            else None
        )

    def _encode_words(self, spaced_words: pa.Array) -> pa.Array:
        """Encode words, bypassing the costly normalizer and pre-tokenizer for Latin-only ones."""
        words = (
            flatten_binary_array(spaced_words)[0]
            .tobytes()
            .decode(errors="replace")
            .split(" ")[:-1]
        )
        if self._spellings is None:
            return _word_ids(self._tokenizer, words)
        is_latin = np.fromiter(
            (not word.strip(_LATIN_LETTERS) for word in words), bool, len(words)
        )
        normalized_words = (
            " ".join([*compress(words, is_latin), ""])
            .translate(self._spellings)
            .split(" ")[:-1]
        )
        non_latin_words = list(compress(words, ~is_latin))
        token_ids = [
            _word_ids(self._tokenizer, non_latin_words),
            _word_ids(self._bare_model, normalized_words),
        ]
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.argsort(is_latin, kind="stable"))
        )


def _word_ids(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    token_ids = []
    word_indices = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        token_ids += encoding.ids
        word_indices.append(np.array(encoding.word_ids, np.int64) + start)
    counts = np.bincount(np.concatenate(word_indices), minlength=len(words))
    return build_binary_array(
        np.array(token_ids, TOKEN_ID_DTYPE),
        counts_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize,
    )


def supports_per_word_encoding(tokenize: Callable[[str], list]) -> bool:
    """Check that `tokenize` discards whitespace and splits wherever `separate_punctuation` does."""
    whitespace_cases = product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
    punctuation_cases = product(
        ("word", "X"),
        [""],
        [mark + suffix for mark in _PUNCTUATION_MARKS for suffix in ("", "a")],
    )
    return all(
        tokenize(sep + first + sep + second + sep) == tokenize(first) + tokenize(second)
        for first, sep, second in chain(whitespace_cases, punctuation_cases)
    )


def separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation mark that directly follows an ASCII letter."""
    data, offsets = flatten_binary_array(texts)
    punctuation_idx = (
        np.flatnonzero(np.isin(data[1:], list(_PUNCTUATION_MARKS.encode()))) + 1
    )
    insert_idx = punctuation_idx[
        np.isin(data[punctuation_idx - 1], list(ascii_letters.encode()))
    ]
    return build_binary_array(
        np.insert(data, insert_idx, ord(" ")),
        offsets + np.searchsorted(insert_idx, offsets),
    )
