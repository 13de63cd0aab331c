import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelake.llm import batches
from pricelake.llm.tokens import DocumentEncoder, get_tokenizer_path
from pricelake.llm.words import Words
from tests.llm.corpus import make_edge_case_rows, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x1c\xa0ab'sÉ́.,)1日") | st.text(), max_size=6
)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array([None, *texts], pa.string())[1:])

    actual = [word.decode() for word in words.spans(np.arange(words.bounds[-1]), 1)]

    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_slice_batches_limits_size_without_splitting_values(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", None, "efgh", "i" * 50, "j", ""]})

    slices = [
        part["text"].to_pylist()
        for part in batches.slice_batches([batch[:0], batch], "text")
    ]

    assert slices == [["abcd", None, "efgh"], ["i" * 50], ["j", ""]]


def test_memoized_function_caches_results_up_to_capacity():
    calls = []

    def double_values(values):
        calls.append(b"".join(values.to_pylist()))
        return pa.array([value * 2 for value in values.to_pylist()], pa.binary())

    memoized = batches.MemoizedFunction(double_values, capacity=30)

    actual = [
        b"".join(memoized(pa.array(list(text))).to_pylist())
        for text in ("aba", "cba", "bc")
    ]
    assert actual == [b"aabbaa", b"ccbbaa", b"bbcc"]
    assert calls == [b"ab", b"c", b"c"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = True
    encoder = DocumentEncoder(get_tokenizer_path(name).read_text(), end_id=7)

    @settings(deadline=None)
    @given(TEXTS.filter(len))
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids + [7] for token_ids in expected]

    check_encoding()
    check_encoding.hypothesis.inner_test([row[1] for row in make_edge_case_rows()])
    latin_chars = [chr(code_point) for code_point in range(0x41, 0x100)]
    check_encoding.hypothesis.inner_test(
        [" ".join(first + second for second in latin_chars) for first in latin_chars]
    )
