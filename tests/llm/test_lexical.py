import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.lexical import LexicalIndex, build_index, search, with_pair_lists
from pricelake.llm.max_score import (
    PairList,
    Postings,
    find_top_k_documents,
    compute_prefix_bounds,
)
from pricelake.session import session_setting
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    run_sql,
    with_conflicting_columns,
)


def terms_of(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def reference_impacts(texts):
    """Map each term to its IDF weight and its impact score in each document that contains it."""
    term_counts = [Counter(terms_of(text)) for text in texts]
    n_docs = sum(map(bool, term_counts))
    n_terms = sum(counts.total() for counts in term_counts)
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    impacts = {}
    for doc_idx, counts in enumerate(term_counts):
        norm = 10 + 90 * counts.total() * n_docs // n_terms
        for term, tf in counts.items():
            weight = math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            impact = weight * (10**9 * tf // (1000 * tf + 8 * norm))
            impacts.setdefault(term, (weight, {}))[1][doc_idx] = impact
    return impacts


def reference_ranking(rows, items, k):
    impacts = reference_impacts([row[1] for row in rows])
    for item_id in {item_id for item_id, _ in items}:
        scores = Counter()
        for term in {
            term
            for row_id, text in items
            if row_id == item_id
            for term in terms_of(text)
        }:
            scores += impacts.get(term, (0, {}))[1]
        hits = [(rows[doc_idx][0], score) for doc_idx, score in scores.items()]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1))


def postings(impacts):
    docs, values = zip(*sorted(impacts.items()))
    return Postings(np.array(docs, np.uint16), np.array(values), max(values))


def make_pair_lists(posting_lists):
    return [PairList.of(*pair) for pair in pairwise(posting_lists)]


def make_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id string, text string")
    )


def test_pair_lists_tighten_prefix_bounds():
    posting_lists = [
        postings(impacts) for impacts in ({0: 5, 1: 1}, {1: 6, 2: 2}, {3: 7}, {3: 8})
    ]

    assert compute_prefix_bounds(posting_lists, [None] * 3) == [0, 5, 11, 18, 26]
    assert compute_prefix_bounds(posting_lists, make_pair_lists(posting_lists)) == [
        0,
        5,
        7,
        12,
        20,
    ]


@settings(max_examples=400, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 9), st.integers(1, 4))
def test_pruning_preserves_top_k_including_ties(seed, n_terms, k):
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_terms, 200)) < rng.random((n_terms, 1)) ** 2
    impacts = (
        has_term * rng.integers(1, 4, has_term.shape) * rng.integers(1, 4, (n_terms, 1))
    )
    posting_lists = [
        postings({i: row[i] for i in np.flatnonzero(row)})
        for row in impacts
        if row.any()
    ]
    pairs = [
        pair if rng.random() < 0.8 else None for pair in make_pair_lists(posting_lists)
    ]

    docs, scores, _ = find_top_k_documents(posting_lists, pairs, k)

    totals = impacts.sum(axis=0)
    assert scores.tolist() == totals[docs].tolist()
    assert set(np.flatnonzero(totals >= max(np.sort(totals)[-k], 1))) <= set(docs)


def test_pair_bounds_prune_more_than_single_term_bounds(large_corpus):
    texts, items = (
        pq.read_table(f"{large_corpus}/{name}.parquet")["text"].to_pylist()
        for name in ("documents", "benchmark")
    )
    impacts = reference_impacts(texts)
    visited = Counter()

    for item in items[:50]:
        terms = sorted(
            set(terms_of(item)) & impacts.keys(), key=lambda t: (impacts[t][0], t)
        )
        posting_lists = [postings(impacts[term][1]) for term in terms]
        visited["all"] += sum(len(posting_list.docs) for posting_list in posting_lists)
        visited["single"] += find_top_k_documents(
            posting_lists, [None] * len(posting_lists), 10
        ).visited
        visited["pairs"] += find_top_k_documents(
            posting_lists, make_pair_lists(posting_lists), 10
        ).visited

    assert visited["pairs"] < visited["single"] < visited["all"] / 4


def test_nearly_disjoint_posting_lists_are_read_only_at_intersection():
    even, odd = ({doc: 6 for doc in range(start, 1000, 2)} for start in (0, 1))
    rare = {doc: 10 for doc in range(2000, 2050)}
    posting_lists = [postings(impacts) for impacts in (even, odd | {500: 6}, rare)]

    single, paired = (
        find_top_k_documents(posting_lists, pairs, 3)
        for pairs in ([None] * 2, make_pair_lists(posting_lists))
    )

    assert single.docs.tolist() == paired.docs.tolist() == [500, *rare]
    assert paired.visited < single.visited / 5


@pytest.mark.parametrize(
    "k, shard_postings, block_terms", [(3, 300, 20), (100, 10**6, 10**6)]
)
def test_search_matches_full_scan_for_edge_cases_and_unseen_queries(
    spark, k, shard_postings, block_terms
):
    rows = make_edge_case_rows() + [
        (100 + n, prose(n % 25, 40), "en", "web") for n in range(60)
    ]
    rows += [
        (doc_id, "Tied_TEXT, tied!", "en", "web")
        for doc_id in (203, None, 201, 202, 201)
    ]
    items = [(f"q{n}", prose(n, 15)) for n in range(6)] + [
        ("q0", "one"),
        ("long", prose(1, 3000)),
    ]
    items += [
        (None, "tied"),
        ("null", None),
        ("marks", "?!"),
        ("wide", "École 日本語 unheard"),
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        index = build_index(make_documents_df(spark, rows), shard_postings)
    index = with_pair_lists(index, make_items_df(spark, items[:4]), block_terms)

    actual_df = search(index, make_items_df(spark, items), k, 20 * block_terms)

    assert sort_rows(actual_df.collect()) == sort_rows(
        reference_ranking(rows, items, k)
    )
    assert index.pairs.where("joint_maximum > 0").count() > 0


def test_loaded_index_serves_queries_from_saved_files(spark, tmp_path):
    rows = [(n, prose(n % 25, 40)) for n in range(60)] + [
        (None, prose(3, 9)),
        (70, None),
    ]
    items = [(f"q{n}", prose(n, 15)) for n in range(6)]
    base_index = build_index(make_documents_df(spark, rows))
    paired_index = with_pair_lists(base_index, make_items_df(spark, items[:3]))
    base_index.save(f"{tmp_path}/plain")
    paired_index.save(f"{tmp_path}/paired")

    index = LexicalIndex.load(spark, f"{tmp_path}/paired")
    actual_df = search(index, make_items_df(spark, items), 5)

    assert sort_rows(actual_df.collect()) == sort_rows(
        reference_ranking(rows, items, 5)
    )
    assert (
        sort_rows(index.pairs.collect())
        == sort_rows(paired_index.pairs.collect())
        != []
    )
    assert all(
        "/paired/" in file
        for file in index.lists.inputFiles() + index.pairs.inputFiles()
    )
    assert LexicalIndex.load(spark, f"{tmp_path}/plain").pairs is None


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [("q", "a")]),
        ([(1, "a")], []),
        ([(n, "a") for n in range(600)], [("q", "a")]),
    ],
    ids=["no documents", "no items", "a term without weight"],
)
def test_search_returns_no_rows_for_empty_input_or_zero_weight_terms(
    spark, rows, items
):
    index = with_pair_lists(
        build_index(make_documents_df(spark, rows)), make_items_df(spark, items)
    )

    assert search(index, make_items_df(spark, items), 10).count() == 0


def test_benchmark_matches_query_matches_reference_sql(spark, sample_corpus):
    actual_df = queries.benchmark_matches(spark, sample_corpus)

    assert sort_rows(actual_df.collect()) == run_sql(sample_corpus, "benchmark_matches")
