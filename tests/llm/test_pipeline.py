from collections import Counter

import pytest

import corpus_pipeline
from pricelake.llm.rows import materialize
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.llm.test_toxicity import insulting

PASSAGE = prose(900, 60)
CLEAN_DOCS = {
    1000 + n: (prose if n % 4 else insulting)(1000 + n, 150) for n in range(160)
}
TOXIC_DOCS = {
    doc_id: CLEAN_DOCS.pop(doc_id) for doc_id in list(CLEAN_DOCS) if doc_id % 4 == 0
}
PLANTED_DOCS = {
    1: insulting(901, 120),
    2: prose(902, 20),
    3: prose(903, 120).replace(" ", "### "),
    4: prose(904, 3000),
    5: prose(904, 3000),
    6: prose(904, 3000) + " edited",
    7: f"{prose(905, 80)}\n{PASSAGE}",
    8: f"{PASSAGE}\n{prose(906, 80)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def run_stages(spark, df, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus_dir))
        yield df


def test_each_stage_removes_targeted_documents_and_keeps_clean_ones(
    spark, folder, plain_ids
):
    docs_df = make_documents_df(spark, (CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS).items())
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    *filtered_dfs, pieces_df = run_stages(spark, docs_df, folder)

    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    remaining_ids = [
        {row.doc_id for row in df.collect()} - CLEAN_DOCS.keys() for df in filtered_dfs
    ]
    assert remaining_ids == [
        {2, 3, 4, 5, 6, 7, 8},
        {4, 5, 6, 7, 8},
        {4, 7, 8},
        {4, 7, 8},
    ]
    texts = {
        row.doc_id: row.text
        for row in filtered_dfs[-1].where("n_chars = length(text)").collect()
    }
    assert texts == CLEAN_DOCS | {
        4: PLANTED_DOCS[4],
        7: prose(905, 80) + "\n",
        8: prose(906, 80),
    }
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in texts.items()
    }


EDGE_CASE_ROWS = make_edge_case_rows()
# None of these rows has a toxicity label. Texts with no words are near duplicates of each other,
# and the two copies of the duplicated row count as one long repeated passage.
EXPECTED_EDGE_CASE_ROWS = {
    "toxicity": EDGE_CASE_ROWS,
    "quality_rules": [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50],
    "simhash_near_dedup": {
        row for row in EDGE_CASE_ROWS if split_words(row[1]) or row[0] == -2
    },
    "substring_dedup": [
        row for row in EDGE_CASE_ROWS if EDGE_CASE_ROWS.count(row) == 1
    ],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, plain_ids, name, stage
):
    actual = stage(spark, make_documents_df(spark, EDGE_CASE_ROWS), folder).collect()

    if name in EXPECTED_EDGE_CASE_ROWS:
        assert sort_rows(row[:4] for row in actual) == sort_rows(
            EXPECTED_EDGE_CASE_ROWS[name]
        )
    else:
        token_counts = [(row[0], len(plain_ids(row[1])) + 1) for row in EDGE_CASE_ROWS]
        assert sort_rows(
            (p.doc_id, p.doc_tokens) for p in actual if p.start == 0
        ) == sort_rows(token_counts)
        assert sum(piece.length for piece in actual) == sum(
            count for _, count in token_counts
        )
    assert stage(spark, make_documents_df(spark, []), folder).count() == 0


def test_pipeline_deduplicates_edge_case_rows_and_drops_short_documents(spark, folder):
    make_documents_df(spark, make_edge_case_rows()).write.parquet(
        f"{folder}/documents.parquet"
    )

    pieces = corpus_pipeline.run(spark, folder).where("start = 0").collect()

    expected = Counter(
        row[0] for row in set(make_edge_case_rows()) if len(split_words(row[1])) >= 50
    )
    assert Counter(piece.doc_id for piece in pieces) == expected
