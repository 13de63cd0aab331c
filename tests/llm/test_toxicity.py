"""Tests for the toxicity classifier. The insults in these texts are synthetic test data."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pricelake.llm import queries
from pricelake.llm.dictionaries import DictionaryTrainer, create_compressor
from pricelake.llm.toxicity import (
    sample_training_data,
    drop_toxic,
    fit_model,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose

INSULTS = ["grubwort", "snivelling", "dunderhead", "wazzock"]


def insulting(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split(" ")
    for _ in range(max(3, length // 30)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [(n, (prose if n % 4 else insulting)(n, 40 + n)) for n in range(240)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", lit("extra")
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in ROWS] + [(None, 1), (1, None), (4, 0)]
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return train_toxicity(make_documents_df(spark, ROWS), labels)


def test_only_toxic_dictionary_contains_insults(model):
    assert all(word.encode() in model.toxic for word in INSULTS)
    assert not any(word.encode() in model.ordinary for word in INSULTS)
    assert list(model.evidence) == sorted(model.evidence)


def test_classifies_unseen_texts(model):
    non_toxic_scores = model.scorer()(
        pa.array([prose(1000 + n, 10 + 20 * n) for n in range(40)])
    )
    toxic_scores = model.scorer()(
        pa.array([insulting(2000 + n, 10 + 20 * n).upper() for n in range(40)])
    )

    assert non_toxic_scores.max() < 0.5 <= toxic_scores.min()


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = prose(7, 20_000)

    clean_score, toxic_score = model.scorer()(
        pa.array([clean_text, f"{clean_text} {insulting(8, 200)}"])
    )

    assert clean_score < 0.5 <= toxic_score


def reference_score(text, model):
    words = re.findall(r"[^\W_]+", text.lower())
    compressors = (create_compressor(model.ordinary), create_compressor(model.toxic))
    evidence = []
    for word in words:
        window = f" {word} ".encode() + bytes(32)
        non_toxic_size, toxic_size = (
            len(compressor.compress(window)) for compressor in compressors
        )
        evidence.append(
            model.evidence[
                sum(non_toxic_size - toxic_size >= threshold for threshold in range(6))
            ]
        )
    offsets = range(len(evidence) + 1)
    max_span_sum = max(sum(evidence[start:end]) for start in offsets for end in offsets)
    total = max(sum(evidence), max_span_sum - 2 * math.log(len(offsets)))
    return 1 / (1 + math.exp(-model.slope * math.asinh(total) - model.intercept))


def test_scores_match_per_window_reference(model):
    texts = [
        "Ka",
        prose(1, 100),
        insulting(2, 61),
        f"{prose(3, 200)} {insulting(4, 20).upper()}",
    ]

    scores = model.scorer()(pa.array(texts))

    assert scores == pytest.approx([reference_score(text, model) for text in texts])


def test_training_includes_last_bytes_of_large_sample():
    texts = [prose(n, 10_000) for n in range(50)]
    assert sum(map(len, texts)) > 3_000_000

    dictionary = DictionaryTrainer(pa.array([*texts, "Farewell!", "farewell"])).train(2)

    assert b" farewell " in dictionary


def test_each_dictionary_depends_only_on_its_own_class():
    def fit_with_seeds(non_toxic_seed, toxic_seed):
        non_toxic_texts = [prose(non_toxic_seed + n, 300) for n in range(20)]
        toxic_texts = [insulting(toxic_seed + n, 300) for n in range(20)]
        return fit_model(
            pa.array(non_toxic_texts + toxic_texts), np.arange(40) >= 20, 0.5, 1
        )

    baseline = fit_with_seeds(0, 100)
    toxic_changed = fit_with_seeds(0, 200)
    non_toxic_changed = fit_with_seeds(300, 100)

    assert toxic_changed.ordinary == baseline.ordinary != non_toxic_changed.ordinary
    assert non_toxic_changed.toxic == baseline.toxic != toxic_changed.toxic
    assert min(len(baseline.ordinary), len(baseline.toxic)) > 1000


def test_training_is_deterministic_and_respects_sample_limits(spark, labels, model):
    assert (
        train_toxicity(make_documents_df(spark, ROWS[::-1] + ROWS[:9], 5), labels)
        == model
    )

    sample_df, toxic_fraction = sample_training_data(
        make_documents_df(spark, ROWS), labels, max_texts=10, max_bytes=10**6
    )
    assert (
        sample_df.count(),
        sample_df.where("toxic").count(),
        round(toxic_fraction, 2),
    ) == (20, 10, 0.25)
    sample_df, _ = sample_training_data(
        make_documents_df(spark, ROWS), labels, max_texts=1000, max_bytes=5000
    )
    assert 0 < sum(len(row.text) for row in sample_df.where("toxic").collect()) <= 5000


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows() + [(None, insulting(9, 50)), (20, insulting(10, 50))],
    )

    scores = score_toxicity(docs_df, model).collect()
    filtered_df = drop_toxic(docs_df, model)

    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (-2, -1, 0)] == [0, 0, 0]
    assert {row.doc_id for row in scores if row.predicted} == {None, 20}
    assert sort_rows(row[:4] for row in filtered_df.collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert filtered_df.columns == docs_df.columns


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 0), (4, 1)]])
def test_drops_no_documents_with_too_few_labels(spark, marks):
    docs_df = make_documents_df(spark, ROWS[:8])

    model = train_toxicity(docs_df, make_labels_df(spark, marks))

    assert drop_toxic(docs_df, model).count() == 8


def test_empty_input_returns_no_scores(spark, labels):
    docs_df = make_documents_df(spark, [])

    assert score_toxicity(docs_df, train_toxicity(docs_df, labels)).count() == 0


def test_precision_and_recall_on_held_out_labels(spark, large_corpus):
    labels_df = queries.read_table(spark, large_corpus, "labels")

    rows = (
        queries.toxicity_scores(spark, large_corpus).join(labels_df, "doc_id").collect()
    )

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n, _ in ROWS if zlib.crc32(str(n).encode()) % 5 == 0]
    models = []
    for flipped_ids in ([], held_out_ids):
        label_rows = [(n, int((n % 4 == 0) != (n in flipped_ids))) for n, _ in ROWS]
        data_dir = tmp_path / str(len(flipped_ids))
        make_labels_df(spark, label_rows).write.parquet(
            str(data_dir / "labels.parquet")
        )
        models.append(
            queries.fit_toxicity_model(make_documents_df(spark, ROWS), str(data_dir))
        )

    assert models[0] == models[1]
