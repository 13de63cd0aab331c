import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_sequences,
    pack_documents,
)
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose


def layout(windows):
    return [
        (window.context, [tuple(span) for span in window.spans]) for window in windows
    ]


def test_long_windows_are_filled_with_spans_from_shorter_tiers():
    windows = pack_sequences([21, 13, 3, 3, 7, 2, 1], tiers=[4, 8, 16])

    # Each span is (length, document, start).
    assert layout(windows) == [
        (16, [(16, 0, 0)]),
        (16, [(13, 1, 0), (3, 3, 0)]),
        (8, [(7, 4, 0), (1, 6, 0)]),
        (8, [(5, 0, 16), (3, 2, 0)]),
        (4, [(2, 5, 0)]),
    ]


def test_span_is_split_only_when_no_span_fits():
    assert layout(pack_sequences([7, 3], [4, 8])) == [
        (8, [(7, 0, 0), (1, 1, 0)]),
        (4, [(2, 1, 1)]),
    ]


@given(st.lists(st.integers(1, 70), max_size=40))
def test_tokens_are_packed_exactly_once_and_all_but_last_window_are_full(lengths):
    windows = pack_sequences(lengths, [4, 8, 16])

    packed = [
        (d, start + i) for w in windows for n, d, start in w.spans for i in range(n)
    ]
    assert sorted(packed) == [
        (d, i) for d, length in enumerate(lengths) for i in range(length)
    ]
    assert all(sum(span.length for span in w.spans) == w.context for w in windows[:-1])


def reference_packing(lengths, tiers):
    """Apply the packing rules to explicit token lists, scanning all pending spans at each step."""
    docs = [
        [(doc_idx, i) for i in range(length)] for doc_idx, length in enumerate(lengths)
    ]
    pending = [
        doc[i : i + tiers[-1]] for doc in docs for i in range(0, len(doc), tiers[-1])
    ]
    while pending:
        context = min(tier for tier in tiers if tier >= max(map(len, pending)))
        tokens = []
        while pending and (remaining := context - len(tokens)):
            pending.sort(key=lambda span: (len(span), span[0]))
            span = (
                [span for span in pending if len(span) <= remaining] or pending[:1]
            )[-1]
            tokens += span[:remaining]
            pending = [
                other
                for other in [*pending, span[remaining:]]
                if other and other is not span
            ]
        yield context, tokens


@given(st.lists(st.integers(1, 70), max_size=40))
def test_packing_matches_reference(lengths):
    actual = [
        (
            window.context,
            [(d, start + i) for n, d, start in window.spans for i in range(n)],
        )
        for window in pack_sequences(lengths, [4, 8, 16])
    ]

    assert actual == list(reference_packing(lengths, [4, 8, 16]))


def test_steps_group_windows_by_tier_and_similar_attention_cost():
    windows = pack_sequences([16, 9, 7, 16, 10, 6, 8, 8, 8, 8, 8], [8, 16])

    steps = [
        [(w.context, w.attention_cost) for w in step]
        for step in balance_steps(windows, 32)
    ]

    assert steps == [
        [(16, 256), (16, 256)],
        [(16, 136), (16, 130)],
        [(8, 64)] * 4,
        [(8, 64)],
    ]


def test_edge_case_rows_are_fully_packed_regardless_of_partitioning(
    spark, word_tokenizer, plain_ids
):
    rows = make_edge_case_rows() + [(100 + n, prose(n, 3 * n)) for n in range(60)]
    options = {"tiers": (64, 128, 256), "pool_tokens": 5000, "bytes_per_task": 50_000}

    pieces = pack_documents(
        make_documents_df(spark, rows), word_tokenizer, 1, **options
    ).collect()

    actual = [
        (p.doc_id, p.doc_tokens, p.start + i, token)
        for p in pieces
        for i, token in enumerate(np.frombuffer(p.ids, "<u4").tolist())
    ]
    encoded = [(row[0], plain_ids(row[1]) + [1]) for row in rows]
    expected = [
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1], 5), word_tokenizer, 1, **options
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(pieces)


def test_sequences_are_assembled_in_order_and_padded(spark, word_tokenizer, plain_ids):
    docs_df = make_documents_df(spark, [(1, "a b c d"), (2, None)])

    (sequence,) = assemble_sequences(
        pack_documents(docs_df, word_tokenizer, 1, [8]), 300
    ).collect()

    assert np.frombuffer(sequence.ids, "<u4").tolist() == plain_ids("a b c d") + [
        1,
        1,
        300,
        300,
    ]
    assert sequence.lengths == [5, 1]


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert pack_documents(make_documents_df(spark, []), word_tokenizer, 1).count() == 0


def test_packed_pieces_query_packs_corpus_with_minimal_padding(
    spark, sample_corpus, plain_ids
):
    docs = queries.read_table(spark, sample_corpus, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array(plain_ids(doc.text) + [1], "<u4") for doc in docs
    }

    sequence_lengths = defaultdict(int)
    contexts = set()
    for piece in (
        queries.packed_pieces(spark, sample_corpus).orderBy("offset").collect()
    ):
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.offset, piece.ids_crc32) == (
            sequence_lengths[piece.sequence_id],
            zlib.crc32(piece_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        contexts.add(piece.context)

    assert sum(sequence_lengths.values()) == sum(map(len, ids_by_doc.values()))
    assert contexts == {512, 1024, 2048}
    assert sum(size not in contexts for size in sequence_lengths.values()) <= 1
