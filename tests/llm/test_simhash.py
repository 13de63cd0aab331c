import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.bk_tree import BKForest
from pricelake.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
    build_shard_masks,
    find_spanning_edges,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(values, radius):
    values = np.array(values, np.uint64)
    return np.argwhere(
        np.tril(np.bitwise_count(values[:, None] ^ values) <= radius, -1)
    ).tolist()


def reference_component_labels(count, edges):
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(count))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_bit_flip_values(seed, count, flip_counts):
    """Generate distinct 64-bit values, deriving each new one by flipping bits in an earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts))
        )
        values = list(dict.fromkeys([*values, rng.choice(values) ^ flip_mask]))
    return values


@given(st.lists(st.none() | st.text("aAbÉ \n\t", max_size=30), min_size=1, max_size=5))
def test_fingerprints_match_reference(texts):
    actual = compute_fingerprints(pa.array(texts, pa.string()), 4).view(np.uint64)

    assert actual.tolist() == [reference_fingerprint(text) for text in texts]


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 1000), st.integers(0, 8))
def test_bk_forest_finds_all_close_pairs_within_each_tree(seed, radius):
    values = generate_bit_flip_values(seed, 120, [1, 2, 4, 9, 64])
    tree_ids = np.arange(120) // 50
    forest = BKForest(np.array(values, np.uint64), tree_ids, np.ones(120, bool))

    actual = [
        [a, b]
        for batch in forest.search(np.arange(120), radius)
        for a, b in zip(*batch)
    ]

    assert sorted(actual) == [
        [a, b]
        for a, b in find_close_pairs(values, radius)
        if tree_ids[a] == tree_ids[b]
    ]


def test_bk_forest_search_prunes_most_comparisons(monkeypatch):
    values = np.random.default_rng(0).integers(0, 2**63, 3000)
    forest = BKForest(values, np.zeros(3000, int), np.ones(3000, bool))
    comparison_counts = []
    distance_fn = forest._distance
    monkeypatch.setattr(
        forest,
        "_distance",
        lambda a, b: comparison_counts.append(len(a)) or distance_fn(a, b),
    )

    list(forest.search(np.arange(3000), 4))

    assert sum(comparison_counts) < 0.3 * 3000**2 / 2


@given(st.sampled_from([10, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=4))
def test_any_four_bits_are_excluded_by_some_shard_mask(count, bits):
    assert any(
        not any(mask >> bit & 1 for bit in bits)
        for mask in build_shard_masks(count, 4, 1024)
    )


def test_shard_mask_count_grows_with_corpus_size():
    assert [
        len(build_shard_masks(count, 4, 1024)) for count in (10**6, 10**8, 10**10)
    ] == [5, 15, 35]


@pytest.mark.parametrize("tree_size", [8, 1024])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, tree_size):
    values = generate_bit_flip_values(1, 400, [1, 1, 3, 4, 5])
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )

    edges = find_spanning_edges(fingerprints_df, 4, tree_size).collect()

    actual = reference_component_labels(
        400, [(signed_values.index(a), signed_values.index(b)) for a, b in edges]
    )
    assert actual == reference_component_labels(400, find_close_pairs(values, 4))
    assert 1 < len(set(actual)) < 200


def test_edge_case_rows_are_grouped_by_text_and_deduplicated(spark):
    long_text = make_edge_case_rows()[6][1]
    rows = make_edge_case_rows() + [
        (30, long_text.upper() + " more"),
        (None, prose(2, 80)),
    ]
    docs_df = make_documents_df(spark, rows)

    groups = find_near_duplicate_groups(docs_df).collect()
    deduped_df = drop_near_duplicates(docs_df)

    assert sort_rows((row.doc_id, row.component_id) for row in groups) == sort_rows(
        [
            (-2, -2),
            (-1, -2),
            (0, -2),
            (None, -2),
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (30, 4),
            (5, 5),
        ]
        + [(None, 5), (20, 20), (20, 20), (20, 20), (None, None), (2**62, 2**62)]
    )
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 7, 8, 10, 11, 13)]
    assert sort_rows(row[:4] for row in deduped_df.collect()) == sort_rows(expected)
    assert deduped_df.columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_simhash_groups_query_matches_all_pairs_reference(spark, sample_corpus):
    docs = (
        queries.read_table(spark, sample_corpus, "documents")
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    labels = reference_component_labels(len(docs), find_close_pairs(fingerprints, 4))

    actual = queries.simhash_groups(spark, sample_corpus).collect()

    expected = [
        (d.doc_id, f"{fp:016x}", docs[label].doc_id)
        for d, fp, label in zip(docs, fingerprints, labels)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "the same text", lang, "web") for lang in ("de", "en", "fr", None)]

    results = [
        drop_near_duplicates(make_documents_df(spark, ordering, 1)).collect()
        for ordering in (rows, rows[::-1])
    ]

    assert results[0] == results[1] and len(results[0]) == 1
