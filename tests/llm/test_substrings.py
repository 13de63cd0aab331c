import random
from collections import Counter

import pyarrow as pa
import pytest

from pricelake.llm import queries
from pricelake.llm.substrings import (
    Anchors,
    find_difference_cover,
    remove_repeated_passages,
    deduplicate_passages,
)
from pricelake.llm.words import Words
from pricelake.session import session_setting
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    run_sql,
    split_words,
)


def reference_substring_removal(rows, window):
    doc_words = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + d
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for d in range(window)
        }
        yield row[0], len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_removal_matches_reference(spark, rows, window, period):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, period
    ).collect()

    summaries = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in actual
    ]
    assert sort_rows(summaries) == sort_rows(reference_substring_removal(rows, window))
    assert all(
        sum(span.length for span in row.spans) == row.n_removed for row in actual
    )


@pytest.mark.parametrize(
    "period, size", [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_difference(period, size):
    cover = find_difference_cover(period)

    for difference in range(period):
        assert any((member + difference) % period in cover for member in cover)
    assert len(cover) == size


def test_anchor_density_is_below_one_quarter():
    assert Anchors(35, 21).starts(Words.of(pa.array([prose(1, 2100)]))).mean() < 0.24


def test_detects_window_length_passage_at_every_offset_pair(spark):
    rows = []
    for first_offset in range(21):
        for second_offset in range(21):
            length = 34 if (first_offset + second_offset) % 10 == 9 else 35
            passage = [f"p{first_offset}.{second_offset}.{n}" for n in range(length)]
            for offset in (first_offset, second_offset):
                filler = [f"f{len(rows)}.{n}" for n in range(offset + len(rows) % 3)]
                rows.append(
                    (len(rows), " ".join(filler[:offset] + passage + filler[offset:]))
                )

    assert_removal_matches_reference(spark, rows, 35, 21)


@pytest.mark.parametrize("window, period", [(12, 7), (13, 13), (10, 1)])
def test_random_texts_with_two_word_vocabulary_match_reference(spark, window, period):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(25)]

    assert_removal_matches_reference(spark, rows, window, period)


def test_edge_case_rows_and_within_document_repeats_match_reference(spark):
    assert_removal_matches_reference(
        spark, make_edge_case_rows() + [(40, "la " * 36), (41, "lo " * 35)], 35, 21
    )


def test_exact_duplicate_documents_match_reference(spark):
    copied_words, other_words = (
        [f"{prefix}{n}" for n in range(90)] for prefix in ("copied", "own")
    )
    rows = [(n, " ".join(copied_words)) for n in (5, 3, 3, None, 8)]
    rows += [
        (10, " ".join(other_words[:40] + copied_words[7:42] + other_words[40:])),
        (11, "\n".join(copied_words)),
    ]
    rows += [(n, " ".join(other_words[:34])) for n in (12, 13)]
    rows += [(n, " ".join(reversed(other_words))) for n in (14, 15)]

    assert_removal_matches_reference(spark, rows, 35, 21)


def test_match_extension_and_removal_reuse_text_shuffle(spark, tmp_path, capsys):
    docs_df = make_documents_df(spark, [(n, prose(n % 5, 60 + n)) for n in range(8)])
    docs_df.write.parquet(f"{tmp_path}/docs")

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = deduplicate_passages(spark.read.parquet(f"{tmp_path}/docs"))
        deduped_df.collect()

    deduped_df.explain()
    reused_exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ReusedExchange" in line
    ]
    assert any("text#" in line for line in reused_exchanges)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " one\ttwo  a b\nc\n\nthree\n"),
        (2, "x a  b c"),
        (3, "a b c"),
        (4, None),
        (5, " "),
    ]
    docs_df = make_documents_df(spark, rows)

    deduped_df = deduplicate_passages(docs_df, window=3, period=3)

    expected = [(1, " one\ttwo  three\n"), (2, "x "), (4, None), (5, " ")]
    assert sort_rows(deduped_df.collect()) == sort_rows(
        make_documents_df(spark, expected).collect()
    )
    assert deduped_df.columns == docs_df.columns
    assert remove_repeated_passages(docs_df, 3, 3).where(
        "doc_id = 1"
    ).first().spans == [(2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(make_documents_df(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference_sql(spark, sample_corpus):
    actual_df = queries.repeated_passages(spark, sample_corpus)

    assert sort_rows(actual_df.collect()) == run_sql(sample_corpus, "repeated_passages")
