from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from pricelake.llm import mcd, queries
from pricelake.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + d
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for d in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        len(lines),
    )


def lengthen_words(text):
    return " ".join(word * 3 for word in split_words(text))


def test_text_statistics_match_known_values():
    columns = text_statistics(pa.array(["a b c é#\n\n a b c\n \na b c é#\n<x>"]))

    assert [column[0] for column in columns] == [12, 16, 4, 1, 11, 4]


@given(
    st.lists(
        st.none() | st.text("ab é#\n\r\t\xa0", max_size=60), min_size=1, max_size=5
    )
)
def test_text_statistics_match_reference(texts):
    actual = zip(*text_statistics(pa.array(texts, pa.string())))

    assert list(actual) == [reference_quality_counts(text) for text in texts]


def test_chi_square_quantile_and_cdf_match_tabulated_values():
    assert mcd.chi_square_quantile(0.975) == pytest.approx(11.143, abs=1e-3)
    assert mcd.chi_square_cdf(12.592, 6) == pytest.approx(0.95, abs=1e-4)


def test_mcd_detects_outlier_cluster_masked_in_sample_covariance():
    rng = np.random.default_rng(0)
    scatter = np.array(
        [[100, 90, 0, 0], [90, 100, 0, 0], [0, 0, 25, 0], [0, 0, 0, 400]]
    )
    inliers = rng.multivariate_normal(np.zeros(4), scatter, 4000)
    outliers = rng.normal([20, -20, 0, 0], 1, (1000, 4))
    points = np.concatenate([inliers, outliers])

    robust_fit = mcd.fit_mcd(points, np.ones(5000), 0.75)

    cutoff = mcd.chi_square_quantile(0.999)
    empirical_fit = mcd.Ellipsoid(points.mean(axis=0), np.cov(points.T))
    assert (empirical_fit.squared_distances(outliers) < cutoff).all()
    assert (robust_fit.squared_distances(outliers) > cutoff).all()
    assert (robust_fit.squared_distances(inliers) < cutoff).mean() > 0.99
    assert np.diag(robust_fit.scatter) == pytest.approx(np.diag(scatter), rel=0.15)


@pytest.mark.parametrize("seed", range(8))
def test_mcd_matches_exhaustive_subset_search(seed):
    rng = np.random.default_rng(seed)
    points = np.concatenate([rng.normal(0, 3, (13, 4)), rng.normal(12, 3, (3, 4))])

    def fit_ellipsoid(subset, support_fraction):
        scatter = np.cov(subset.T, bias=True) * mcd._consistency_factor(
            support_fraction
        ) + np.eye(4)
        return mcd.Ellipsoid(subset.mean(axis=0), scatter)

    fits = [
        fit_ellipsoid(np.array(subset), 0.75) for subset in combinations(points, 12)
    ]
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit.scatter))
    is_inlier = best_fit.squared_distances(points) <= mcd.chi_square_quantile(0.975)

    actual = mcd.fit_mcd(points, np.ones(16), 0.75)

    assert actual.scatter == pytest.approx(
        fit_ellipsoid(points[is_inlier], 0.975).scatter
    )


def test_distance_increases_with_word_length(spark):
    rows = [(n, prose(n, 200)) for n in range(30)]
    rows += [
        (size, " ".join(f"{n:0{size}}" for n in range(60))) for size in (100, 1000)
    ]

    distances = dict(
        evaluate_quality(make_documents_df(spark, rows))
        .select("doc_id", "distance")
        .collect()
    )

    assert distances[1000] > 1.5 * distances[100] > 10 * distances[0]


def test_mcd_weights_are_equivalent_to_repeated_points():
    points = np.random.default_rng(1).normal(0, 3, (40, 4)).round()
    weights = np.arange(1, 41)

    weighted = mcd.fit_mcd(points, weights, 0.75)
    repeated = mcd.fit_mcd(points.repeat(weights, 0), np.ones(820), 0.75)

    assert weighted.scatter == pytest.approx(repeated.scatter)


def test_outliers_are_detected_per_language_and_source(spark):
    rows = [(n, prose(n, 200), "en", "web") for n in range(30)]
    rows += [(100 + n, lengthen_words(prose(n, 200)), "en", None) for n in range(30)]
    rows += [
        (200, lengthen_words(prose(50, 200)), "en", "web"),
        (201, prose(51, 200), "en", None),
    ]
    # Duplicates make up most of this group but must not dominate its fitted distribution.
    rows += [
        (300 + n, prose(52, 200).replace(" ", "$$ "), "en", "web") for n in range(100)
    ]

    rejected_df = evaluate_quality(make_documents_df(spark, rows)).where(
        "NOT kept AND NOT base_failed"
    )

    assert {row.doc_id for row in rejected_df.collect()} == {200, 201, *range(300, 400)}


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]

    actual_df = evaluate_quality(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).orderBy("doc_id")

    assert [row.base_failed for row in actual_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_edge_case_rows_are_evaluated_and_filtered_consistently(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())

    results = evaluate_quality(docs_df).collect()
    filtered_df = drop_low_quality(docs_df)

    expected = [
        (row[0], *reference_quality_counts(row[1])) for row in make_edge_case_rows()
    ]
    assert sort_rows(row[:7] for row in results) == sort_rows(expected)
    assert all(
        row.kept == (row.n_words >= 50) == (row.distance is not None) for row in results
    )
    valid_rows = [row for row in docs_df.collect() if len(split_words(row.text)) >= 50]
    assert sort_rows(filtered_df.collect()) == sort_rows(valid_rows)
    assert filtered_df.columns == docs_df.columns
    assert (
        evaluate_quality(docs_df.limit(0)).count()
        == drop_low_quality(docs_df.limit(0)).count()
        == 0
    )


def test_quality_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, large_corpus
):
    labels_df = queries.read_table(spark, large_corpus, "labels")
    results_df = queries.quality_verdicts(spark, large_corpus)
    labeled_df = results_df.where("NOT base_failed").join(labels_df, "doc_id")

    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )

    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
