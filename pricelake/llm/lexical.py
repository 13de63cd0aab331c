"""Ranked lexical search over a sharded inverted index, using MaxScore with term-pair bounds.

A term is a run of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. Scores
are BM25 with k1 = 0.8 and b = 0.9, computed as integers so that summation order does not matter:

    weight = floor(1000 * ln((2 * documents + 2) / (2 * document frequency + 1)))
    norm   = 10 + (90 * document length * documents) div total terms
    impact = weight * ((10^9 * term frequency) div (1000 * term frequency + 8 * norm))

Each shard holds consecutive documents, so no text is shuffled and the posting list of a frequent
term is bounded within each shard. Queries are cogrouped with the shards in blocks, and each shard
returns its top k rows per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.batches import (
    slice_batches,
    build_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    map_slices,
)
from pricelake.llm.max_score import PairList, Postings, find_top_k_documents
from pricelake.llm.rows import select_id_and_text, materialize
from pricelake.llm.words import Words
from pricelake.operators.skew import skew_aware_join

_NUMBER, _COUNT = np.dtype("<u2"), np.dtype("<u4")
_MAX_DOCS_PER_SHARD = 2**16
# Each term row stores shard-local document numbers in `docs` and term frequencies in `counts`. The
# empty term's row holds shard metadata: all `doc_ids`, their lengths in `counts`, and the `total`.
_POSTING_LISTS_SCHEMA = """shard long, term binary, n_docs long, docs binary, counts binary, doc_ids array<long>,
    total long"""
_PAIR_LISTS_SCHEMA = (
    "shard long, term binary, partner binary, docs binary, joint_maximum long"
)

# Byte translation table: lowercases bytes that can be part of a term and maps the rest to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized posting `lists` and intersection lists of term `pairs`, with corpus totals."""

    lists: DataFrame
    n_docs: int
    n_terms: int
    pairs: DataFrame | None = None

    def save(self, folder: str) -> None:
        """Write the index as Parquet to a new `folder`. The summary is written last."""
        self.lists.write.parquet(f"{folder}/lists")
        if self.pairs is not None:
            self.pairs.write.parquet(f"{folder}/pairs")
        self.lists.sparkSession.range(1, numPartitions=1).select(
            lit(self.n_docs).alias("n_docs"),
            lit(self.n_terms).alias("n_terms"),
            lit(self.pairs is not None).alias("has_pairs"),
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        """Load a saved index, which can be searched without the source texts."""
        n_docs, n_terms, has_pairs = spark.read.parquet(f"{folder}/summary").first()
        pairs = (
            spark.read.schema(_PAIR_LISTS_SCHEMA).parquet(f"{folder}/pairs")
            if has_pairs
            else None
        )
        return cls(
            spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(f"{folder}/lists"),
            n_docs,
            n_terms,
            pairs,
        )


def build_index(docs: DataFrame, shard_postings: int = 2**21) -> LexicalIndex:
    """Build an inverted index over `text`, in shards of about `shard_postings` postings.

    Rows whose text is null or has no terms are not counted as documents. Texts may have any length.
    Every other row is a document, including duplicates and rows with a null `doc_id`. Other columns
    are ignored. Empty input produces an index that matches nothing.
    """
    schema = to_arrow_schema(StructType.fromDDL(_POSTING_LISTS_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _ShardBuilder()
        for batch in slice_batches(_limit_batch_rows(batches), "text"):
            if (
                builder.postings >= shard_postings
                or builder.size + len(batch) > _MAX_DOCS_PER_SHARD
            ):
                yield from builder.rows(schema)
                builder = _ShardBuilder()
            builder.add(batch)
        yield from builder.rows(schema)

    rows = select_id_and_text(docs).withColumn("place", monotonically_increasing_id())
    posting_lists = materialize(rows.mapInArrow(index_partition, _POSTING_LISTS_SCHEMA))
    n_docs, n_terms = (
        posting_lists.where(col("term") == b"")
        .agg(F.sum("n_docs"), F.sum("total"))
        .first()
    )
    return LexicalIndex(posting_lists, n_docs or 0, n_terms or 0)


def with_pair_lists(
    index: LexicalIndex, query_log: DataFrame, block_terms: int = 2**17
) -> LexicalIndex:
    """Precompute intersection lists that speed up queries similar to those in `query_log`.

    Lists are built for terms that are adjacent in weight order within a logged query. They make
    later searches cheaper and never change the results. `query_log` has the same schema as the
    `items` argument of `search`.
    """

    def intersect_term_pairs(shard: Shard, queries: list[dict]) -> Iterator[tuple]:
        pairs = {pair for query in queries for pair in pairwise(shard.terms_of(query))}
        for first, second in sorted(pairs):
            docs, max_impact = PairList.of(
                shard.postings(*first), shard.postings(*second)
            )
            yield shard.number, first[0], second[0], docs.tobytes(), max_impact

    base_index = replace(index, pairs=None)
    pairs = _map_shards(
        base_index,
        query_log,
        block_terms,
        intersect_term_pairs,
        StructType.fromDDL(_PAIR_LISTS_SCHEMA),
    )
    return replace(index, pairs=materialize(pairs))


def search(
    index: LexicalIndex, items: DataFrame, k: int, block_terms: int = 2**17
) -> DataFrame:
    """Return the top `k` documents for each item's `text`: `item_id`, `rank`, `doc_id` and `score`.

    Terms are deduplicated per item, and only positive scores are ranked. Ties are broken by
    ascending `doc_id`, nulls first. Rows with the same `item_id`, including null, form one item. A
    null text has no terms and matches nothing, and empty input produces no rows. Other columns are
    ignored. Items are hash-partitioned into blocks of about `block_terms` terms, which only affects
    performance.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_shard(shard: Shard, queries: list[dict]) -> Iterator[tuple]:
        for query in queries:
            yield from ((query["item_id"], *hit) for hit in shard.best(query, k))

    schema = StructType(
        [items.schema["item_id"], *StructType.fromDDL("doc_id long, score long")]
    )
    hits = _map_shards(index, items, block_terms, search_shard, schema)
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


def terms_of(texts: pa.Array) -> Words:
    """Tokenize each text into normalized terms, keeping duplicates."""
    data, offsets = flatten_binary_array(texts)
    return Words.of(
        build_binary_array(np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[data], offsets)
    )


class Shard:
    """The subset of one shard's index rows needed by a block of queries."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int) -> None:
        self._rows = {
            (row["term"], row.get("partner")): row for row in rows.to_pylist()
        }
        self._postings: dict[bytes, Postings] = {}
        metadata_row = self._rows[b"", None]
        self.number = metadata_row["shard"]
        self._doc_ids = metadata_row["doc_ids"]
        ids = pa.array(self._doc_ids, pa.int64())
        self._id_order = pc.rank(ids, null_placement="at_start").to_numpy()
        doc_lengths = np.frombuffer(metadata_row["counts"], _COUNT).tolist()
        self._norms = np.array(
            [10 + 90 * length * n_docs // n_terms for length in doc_lengths]
        )

    def terms_of(self, query: dict) -> list[tuple[bytes, int]]:
        """Return the query's (term, weight) pairs present in this shard, by ascending weight."""
        weighted_terms = zip(query["terms"], query["weights"])
        return [
            (term, weight)
            for term, weight in weighted_terms
            if (term, None) in self._rows
        ]

    def postings(self, term: bytes, weight: int) -> Postings:
        if term not in self._postings:
            row = self._rows[term, None]
            docs = np.frombuffer(row["docs"], _NUMBER)
            term_freqs = np.frombuffer(row["counts"], _COUNT).astype(np.int64)
            impacts = weight * (
                10**9 * term_freqs // (1000 * term_freqs + 8 * self._norms[docs])
            )
            self._postings[term] = Postings(docs, impacts, int(impacts.max()))
        return self._postings[term]

    def best(self, query: dict, k: int) -> Iterable[tuple[int | None, int]]:
        """Return the IDs and scores of this shard's top `k` documents for a query."""
        terms = self.terms_of(query)
        pairs = [
            self._pair(first, second) for (first, _), (second, _) in pairwise(terms)
        ]
        docs, scores, _ = find_top_k_documents(
            [self.postings(*term) for term in terms], pairs, k
        )
        order = np.lexsort((self._id_order[docs], -scores))[:k]
        return zip((self._doc_ids[doc] for doc in docs[order]), scores[order].tolist())

    def _pair(self, term: bytes, partner: bytes) -> PairList | None:
        row = self._rows.get((term, partner))
        return row and PairList(
            np.frombuffer(row["docs"], _NUMBER), row["joint_maximum"]
        )


class _ShardBuilder:
    """Accumulates term frequencies batch by batch, then sorts them into posting lists."""

    def __init__(self) -> None:
        self.size = self.postings = 0
        self._number = None
        self._terms = []
        self._doc_ids = []
        self._slices = []

    def add(self, batch: pa.RecordBatch) -> None:
        terms = terms_of(batch["text"])
        doc_lengths = terms.counts[terms.counts > 0]
        encoded = terms.array().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64) + sum(
            map(len, self._terms)
        )
        docs = np.repeat(
            np.arange(self.size, self.size + len(doc_lengths)), doc_lengths
        )
        posting_keys, term_freqs = np.unique(
            term_ids * _MAX_DOCS_PER_SHARD + docs, return_counts=True
        )
        term_ids, docs = np.divmod(posting_keys, _MAX_DOCS_PER_SHARD)
        postings = (
            term_ids.astype(np.int32),
            docs.astype(_NUMBER),
            term_freqs.astype(_COUNT),
        )
        self._slices.append((*postings, doc_lengths))
        self._terms.append(encoded.dictionary)
        self._doc_ids += batch["doc_id"].filter(terms.counts > 0).to_pylist()
        self._number = batch["place"][0].as_py()
        self.size, self.postings = self.size + len(doc_lengths), self.postings + len(
            posting_keys
        )

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        term_ids, docs, term_freqs, doc_lengths = map(
            np.concatenate, zip(*self._slices)
        )
        self._slices.clear()
        metadata_row = {
            "shard": self._number,
            "term": b"",
            "n_docs": self.size,
            "counts": doc_lengths.astype(_COUNT).tobytes(),
            "doc_ids": self._doc_ids,
            "total": doc_lengths.sum(),
        }
        yield pa.RecordBatch.from_pylist([metadata_row], schema)
        encoded = pa.concat_arrays(self._terms).dictionary_encode()
        term_ids = encoded.indices.to_numpy()[term_ids]
        order = np.argsort(term_ids, kind="stable")
        doc_freqs = np.bincount(term_ids)
        posting_columns = [
            build_binary_array(v[order], counts_to_offsets(doc_freqs) * v.itemsize)
            for v in (docs, term_freqs)
        ]
        shard_ids = np.full(len(doc_freqs), self._number)
        nulls = pa.nulls(len(doc_freqs))
        columns = [
            shard_ids,
            _strip_trailing_space(encoded.dictionary),
            doc_freqs,
            *posting_columns,
            nulls,
            nulls,
        ]
        yield from _limit_batch_rows(
            [pa.record_batch(columns, names=schema.names).cast(schema)]
        )


def _limit_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + _MAX_DOCS_PER_SHARD]
            for start in range(0, len(batch), _MAX_DOCS_PER_SHARD)
        )


def _strip_trailing_space(words: pa.Array) -> pa.Array:
    return pc.binary_slice(words, 0, -1).cast(pa.binary())


def _get_weighted_terms(index: LexicalIndex, items: DataFrame) -> DataFrame:
    """Return distinct (`item_id`, `term`) rows with the IDF `weight`, where it is positive."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        terms = terms_of(texts)
        return [
            pa.ListArray.from_arrays(terms.bounds, _strip_trailing_space(terms.array()))
        ]

    texts = items.select("item_id", "text")
    terms = map_slices(texts, "text", lambda: tokenize, "terms array<binary>")
    query_terms = materialize(
        terms.select("item_id", explode("terms").alias("term")).distinct()
    )
    matched_lists = skew_aware_join(
        index.lists, query_terms.select("term").distinct(), ["term"], "left_semi"
    )
    idf_ratio = lit(2.0 * index.n_docs + 2) / (2 * F.sum("n_docs") + 1)
    weights = matched_lists.groupBy("term").agg(
        floor(1000 * log(idf_ratio)).alias("weight")
    )
    return materialize(
        skew_aware_join(
            query_terms, weights.where(col("weight") > 0), ["term"], "inner"
        )
    )


def _map_shards(
    index: LexicalIndex,
    items: DataFrame,
    block_terms: int,
    shard_fn: Callable[[Shard, list[dict]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply `shard_fn` to every combination of shard and block of `items`, and return its rows."""
    corpus_stats = (index.n_docs, index.n_terms)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        results = shard_fn(Shard(rows, *corpus_stats), query_rows.to_pylist())
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in results], arrow_schema
        )

    query_terms = _get_weighted_terms(index, items)
    n_blocks = max(1, math.ceil(query_terms.count() / block_terms))
    query_terms = query_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks)).cast("int")
    )
    required_terms = query_terms.select(
        "block", explode(array("term", lit(b""))).alias("term")
    ).distinct()
    rows = index.lists
    if index.pairs is not None:
        rows = rows.unionByName(index.pairs, allowMissingColumns=True)
    shard_rows = skew_aware_join(
        rows.drop("n_docs", "total"), required_terms, ["term"], "inner"
    )

    sorted_terms = sort_array(collect_list(struct("weight", "term")))
    queries = query_terms.groupBy("block", "item_id").agg(
        sorted_terms["term"].alias("terms"), sorted_terms["weight"].alias("weights")
    )
    shards = materialize(index.lists.where(col("term") == b"").select("shard"))
    n_shards = shards.count()
    # Replicate queries per hash bucket (`lane`), then per shard, so no task fans out to all shards.
    n_buckets = math.isqrt(n_shards) + 1
    bucketed_shards = shards.withColumn(
        "lane", pmod(xxhash64("shard"), lit(n_buckets)).cast("int")
    )
    bucket_ids = explode(sequence(lit(0), lit(n_buckets - 1)))
    replicated_queries = queries.withColumn("lane", bucket_ids).repartition(
        n_buckets * n_blocks, "lane", "block"
    )
    shard_queries = replicated_queries.join(bucketed_shards, "lane").drop("lane")

    parallelism = items.sparkSession.sparkContext.defaultParallelism
    group_keys = ["shard", "block"]
    n_partitions = max(parallelism, n_shards * n_blocks // 2)
    shard_rows, shard_queries = (
        df.repartition(n_partitions, *group_keys).groupBy(group_keys)
        for df in (shard_rows, shard_queries)
    )
    return shard_rows.cogroup(shard_queries).applyInArrow(process_cogroup, schema)
