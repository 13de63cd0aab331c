"""Queries that run the operators on a directory of corpus tables with production settings.

Each query takes `(spark, data_dir)`, processes a full table, and returns digests in place of the
texts and token ids produced by its operator. Vocabulary files are read from TOKENIZER_DIR.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
    transform,
    translate,
)

from pricelake.llm import (
    byte_bpe,
    html_text,
    lexical,
    merkle,
    packing,
    quality,
    records,
    simhash,
    substrings,
    top_k,
    toxicity,
    word_bpe,
)
from pricelake.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from pricelake.session import create_scratch_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TIERS = (512, 1024, 2048)
PACKING_END_ID = 1
RECORD_END_ID = 2
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
REPEAT_WINDOW_WORDS = 35
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MANIFEST_ARITY = 3
SEARCH_TOP_K = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    verdicts_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    stat_columns = [name for name in quality.STATISTIC_COLUMNS if name != "n_lines"]
    return verdicts_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE)
    encoded_df = byte_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), ranks_path
    )
    return byte_bpe.decode_ids(encoded_df, ranks_path).select(
        "doc_id",
        _token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records to a scratch directory, then read and checksum them."""
    scratch_dir = create_scratch_dir(spark)
    docs_df = read_table(spark, data_dir, "documents")
    records.write_records(
        docs_df, scratch_dir, get_tokenizer_path(WORD_TOKENIZER_FILE), RECORD_END_ID
    )
    return records.read_records(spark, scratch_dir).select(
        "doc_id",
        "start",
        _token_count().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. 20% of the labels are held out for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = toxicity.score_toxicity(docs_df, fit_toxicity_model(docs_df, data_dir))
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, SHINGLE_WORDS, HAMMING_RADIUS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the rest."""
    deduped_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS
    )
    space_separated = translate(coalesce("text", lit("")), "\t\n\v\f\r", " " * 5)
    normalized_text = array_join(array_remove(split(space_separated, " "), ""), " ")
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_search(
        vectors_df, col("vec_id") % QUERY_SAMPLE_INTERVAL == 0, NUM_NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def manifest_audit(docs_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Build a Merkle manifest of `docs_df` and check that each document is unchanged in `copy_df`."""
    audit_df = merkle.audit_copy(
        merkle.build_manifest(docs_df, arity=MANIFEST_ARITY), copy_df
    )
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step.left, step.right)), ""
    )
    proof_hash = sha2(sibling_hashes, 256).alias("proof_sha256")
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word BPE token count and digests of its ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    encoded_df = word_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return word_bpe.decode_ids(encoded_df, tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item using lexical search."""
    items_df = read_table(spark, data_dir, "benchmark")
    index = lexical.build_index(read_table(spark, data_dir, "documents"))
    return lexical.search(
        lexical.with_pair_lists(index, items_df), items_df, SEARCH_TOP_K
    )


def pack_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Pack `docs_df` and return each piece with its token ids and their CRC-32 checksum."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_path, PACKING_END_ID, CONTEXT_TIERS
    )
    location_columns = ["doc_tokens", "sequence_id", "offset", "context", "step_id"]
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *location_columns, "ids"
    )


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs_df` using the labels in `data_dir` that are not held out."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs_df, labels_df.where(~_is_held_out()))


def get_reference_sql(name: str) -> str:
    """Return the unoptimized DuckDB SQL that defines a query's expected result in tests."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()


def _token_count() -> Column:
    return expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}")


def _is_held_out() -> Column:
    """Flag held-out rows. Rows with a null id cannot have a label, so they are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
