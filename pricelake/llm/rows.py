"""Row key, materialization and partition sizing helpers for corpora with null or duplicate ids."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from pricelake.session import scratch_table, session_setting

ROW_KEY_COLUMNS = ["key_id", "key_hash"]

# Startup overhead dominates tasks smaller than the target size divided by this factor.
_MAX_SPLIT_FACTOR = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(*content_cols: Column | str) -> list[Column]:
    """Build the non-null `ROW_KEY_COLUMNS`, which match only if `doc_id` and `content_cols` do.

    This is the join key for attaching results computed on narrow tables back to the documents.
    """
    doc_id = col("doc_id").cast("long")
    key_hash = xxhash64(doc_id.isNull(), doc_id, *content_cols)
    return [coalesce(doc_id, lit(0)).alias("key_id"), key_hash.alias("key_hash")]


def build_row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table in shared storage and free its shuffle files immediately."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return scratch_table(df)


def estimate_num_tasks(docs: DataFrame, bytes_per_task: int) -> int:
    """Return a task count for about `bytes_per_task` of `text` each, or less if cores would idle."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 32
    tasks_by_size = (docs.agg(F.sum(row_bytes)).first()[0] or 1) / bytes_per_task
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(tasks_by_size),
        min(num_cores, math.ceil(tasks_by_size * _MAX_SPLIT_FACTOR)),
    )
