"""Pipeline that turns raw documents into packed training sequences.

Toxicity and quality filters run first, so deduplication never retains a copy that those filters
would reject. Near-duplicate removal runs before substring deduplication, which removes a repeated
passage from every document containing it and would otherwise empty both copies of a duplicate.

Each stage takes `(spark, docs, data_dir)`. Its output is materialized to the shared directory, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its
input columns. See each stage's underlying operator for how null, empty, long and duplicate rows
are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pricelake.llm import quality, queries, simhash, substrings, toxicity
from pricelake.llm.rows import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels` in `data_dir`. Null texts are kept."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(docs, data_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest id from each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.HAMMING_RADIUS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = substrings.deduplicate_passages(docs, queries.REPEAT_WINDOW_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per sequence segment with its ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
