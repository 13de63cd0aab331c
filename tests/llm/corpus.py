"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb

from pricelake.llm.queries import get_reference_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key_id key_hash hash place score group fingerprint component_id ids deal tie draw
    size toxic n_words kept distance x0 count shard tree spans blocks vector cutoff rank step kind
    json _salt leaf position width partition term block weight decoded""".split()

_SYLLABLES = "ka lo mi ne ru sa te vo ba de fi go hu ja pe ri so tu".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length):
    """Generate `length` random pseudo-words, with one ten-word sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, length, 10)
    )


def make_edge_case_rows():
    """Build rows with nulls in every column, empty/blank/long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "It's  they'LL 1234 ÉCOLE é ́x ΟΔΟΣ 日本語 🙂 a b c \x1c\x00 <|endoftext|> ",
        "x" * 5000,
        prose(1, 12_000),
        prose(2, 80),
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, start=-2)]
    duplicate_row = (20, prose(3, 70), "en", "web")
    return rows + [
        duplicate_row,
        duplicate_row,
        (20, prose(4, 90), None, "web"),
        (None, prose(5, 60), "en", None),
        (None, None, None, None),
        (2**62, prose(6, 55), "de", "books"),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame with extra conflicting columns. Rows may be `(doc_id, text)`."""
    rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def run_sql(folder, query_name):
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return sort_rows(connection.sql(get_reference_sql(query_name)).fetchall())
