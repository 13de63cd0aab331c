import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from pricelake.llm.tokens import get_tokenizer_path
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_tiktoken_encoding(path):
    ranks = Vocabulary.read_ranks(path)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [a + b for a, b in zip(parts, parts[1:])]
        if not (
            candidates := [
                (ranks[pair], index)
                for index, pair in enumerate(pairs)
                if pair in ranks
            ]
        ):
            return [ranks[part] for part in parts]
        index = min(candidates)[1]
        parts[index : index + 2] = [pairs[index]]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    vocabulary = Vocabulary(BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258})

    assert vocabulary.merge_one(b"abc") == [97, 256]
    assert vocabulary.merge_one(b"aaab") == [257, 258]


def test_piece_in_vocabulary_encodes_without_intermediate_merges():
    (ids,) = (
        Vocabulary(BYTE_RANKS | {b"xyz": 256})
        .encode_pieces(pa.array(["xyz"]))
        .to_pylist()
    )

    assert np.frombuffer(ids, "<u4").tolist() == [256]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=8),
)
def test_single_and_batched_merges_match_reference_for_any_ranks(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    vocabulary, pieces = Vocabulary(ranks), [piece.encode() for piece in pieces]

    batched = [
        np.frombuffer(ids, "<u4").tolist() for ids in vocabulary.merge_many(pieces, 32)
    ]

    expected = [reference_bpe_merge(piece, ranks) for piece in pieces]
    assert batched == [vocabulary.merge_one(piece) for piece in pieces] == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    path = get_tokenizer_path(name)
    rows = make_edge_case_rows() + [
        (30, "thethe" * 20_000),
        (31, "".join(map(chr, range(0x1, 0x800)))),
    ]

    encoded = encode_texts(make_documents_df(spark, rows), path)
    actual = decode_ids(encoded.selectExpr("*", "'extra' AS decoded"), path)

    encoding = load_tiktoken_encoding(path)
    texts = [(row[0], row[1] or "") for row in rows]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist(), bytes(row.decoded))
        for row in actual.collect()
    ) == sort_rows(
        (doc_id, encoding.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    )


def test_decode_returns_null_for_invalid_ids_and_handles_empty_input(spark):
    path = get_tokenizer_path(queries.BYTE_RANKS_FILE)
    rows = [
        (1, None),
        (2, b"\x40\x00\x00"),
        (3, b"\xff\xff\xff\x00"),
        (4, b"\x40\x00\x00\x00"),
    ]

    actual = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), path
    )

    assert [row.decoded for row in actual.collect()] == [b"", None, None, b"a"]
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), path), path).count() == 0
    )


def test_round_trip_query_matches_tiktoken_on_sample_corpus(spark, sample_corpus):
    encoding = load_tiktoken_encoding(get_tokenizer_path(queries.BYTE_RANKS_FILE))
    expected = []
    for doc in queries.read_table(spark, sample_corpus, "documents").collect():
        ids = np.array(encoding.encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        expected.append((doc.doc_id, len(ids), *digests))

    actual = queries.byte_bpe_round_trip(spark, sample_corpus).collect()

    assert sort_rows(actual) == sort_rows(expected)
