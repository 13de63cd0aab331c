"""Hierarchical packing of training sequences at several context sizes into load-balanced steps."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from pricelake.llm.batches import slice_batches, build_binary_array, counts_to_offsets
from pricelake.llm.rows import select_id_and_text, estimate_num_tasks
from pricelake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context long, step_id long, ids binary"
)


class Span(NamedTuple):
    """A contiguous range of one document's token ids. Spans sort by length."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackedSequence:
    """A training sequence, defined by its context size and the spans packed into it."""

    context: int
    spans: list[Span]

    @property
    def attention_cost(self) -> int:
        """The number of attending token pairs, assuming attention does not cross span boundaries."""
        return sum(span.length**2 for span in self.spans)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    tokens_per_step: int = 2**16,
    pool_tokens: int = 2**23,
    bytes_per_task: int = 2**26,
) -> DataFrame:
    """Tokenize `text`, append `end_id` to each document, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`; `start`, `length` and `ids` (32-bit, little-endian) within
    the document's `doc_tokens`; `sequence_id` and the `offset` in that sequence; the sequence's
    `context`, which is one of `tiers`; and `step_id`. A step has up to `tokens_per_step` tokens, in
    sequences of the same context size and similar attention cost, to avoid straggler devices.

    Documents are hash-partitioned, which mixes sources and spreads out duplicates, and are packed in
    pools of about `pool_tokens` tokens. Every sequence except the last in a pool is completely full.
    The output depends only on the input rows, so a retried task produces the same pieces.

    A null or empty text yields only `end_id`. A long text is split into full context windows plus a
    remainder. Rows with a null or duplicate `doc_id` are all packed. Other columns are ignored, and
    an empty input returns an empty result.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be positive context sizes")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(tokenizer_json, end_id)
        next_sequence_id = next_step_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _iter_token_pools(batches, encoder, pool_tokens):
            sequences = pack_sequences([len(ids) for ids in tokens], tiers)
            for step in balance_steps(sequences, tokens_per_step):
                yield _build_pieces_batch(
                    step, next_step_id, next_sequence_id, doc_ids, tokens
                )
                next_sequence_id += len(step)
                next_step_id += 1

    texts_df = select_id_and_text(docs_df).withColumn(
        "deal", xxhash64("doc_id", "text")
    )
    partitioned_df = texts_df.repartition(
        estimate_num_tasks(texts_df, bytes_per_task), "deal"
    )
    return partitioned_df.sortWithinPartitions("deal", "doc_id").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its `ids` padded to `context` and its piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad(
        concatenated_ids,
        (col("context") * TOKEN_ID_DTYPE.itemsize).cast("int"),
        padding,
    )
    group_keys = ["step_id", "sequence_id", "context"]
    sequences_df = pieces_df.groupBy(group_keys).agg(sorted_pieces)
    return sequences_df.select(
        *group_keys, col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Assign documents of the given lengths to `tiers` (sorted ascending) and bin-pack them.

    A span belongs to the smallest tier it fits in. The longest pending span starts a new sequence in
    its tier, so tiers are packed from longest to shortest. The remaining capacity is filled greedily
    with the longest spans that fit, which come from the same or a shorter tier. The shortest span is
    split only when none fits.
    """
    pending_spans = sorted(
        Span(min(tiers[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    sequences = []
    while pending_spans:
        sequence = PackedSequence(
            tiers[bisect_left(tiers, pending_spans[-1].length)], []
        )
        remaining = sequence.context
        while remaining and pending_spans:
            span = pending_spans.pop(
                max(bisect_left(pending_spans, (remaining + 1,)) - 1, 0)
            )
            if span.length > remaining:
                insort(
                    pending_spans,
                    Span(
                        span.length - remaining, span.document, span.start + remaining
                    ),
                )
                span = span._replace(length=remaining)
            sequence.spans.append(span)
            remaining -= span.length
        sequences.append(sequence)
    return sequences


def balance_steps(
    sequences: Iterable[PackedSequence], tokens_per_step: int
) -> Iterator[list[PackedSequence]]:
    """Group same-tier sequences of similar attention cost into steps of `tokens_per_step` tokens."""
    sorted_sequences = sorted(
        sequences, key=lambda sequence: (-sequence.context, -sequence.attention_cost)
    )
    for context, group in groupby(
        sorted_sequences, key=lambda sequence: sequence.context
    ):
        tier_sequences, batch_size = list(group), max(1, tokens_per_step // context)
        yield from (
            tier_sequences[i : i + batch_size]
            for i in range(0, len(tier_sequences), batch_size)
        )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, pool_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, tokens, n_tokens = [], [], 0
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            tokens.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= pool_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def _build_pieces_batch(
    step: list[PackedSequence],
    step_id: int,
    first_sequence_id: int,
    doc_ids: list[int | None],
    tokens: list[np.ndarray],
) -> pa.RecordBatch:
    spans = [span for sequence in step for span in sequence.spans]
    span_counts = [len(sequence.spans) for sequence in step]
    offsets = counts_to_offsets([span.length for span in spans])
    ids = np.concatenate(
        [
            tokens[doc_index][start : start + length]
            for length, doc_index, start in spans
        ]
    )
    int_columns = {
        "doc_id": [doc_ids[span.document] for span in spans],
        "start": [span.start for span in spans],
        "length": np.diff(offsets),
        "doc_tokens": [len(tokens[span.document]) for span in spans],
        "sequence_id": np.repeat(first_sequence_id + np.arange(len(step)), span_counts),
        "offset": offsets[:-1]
        - np.repeat(offsets[counts_to_offsets(span_counts)[:-1]], span_counts),
        "context": np.full(len(spans), step[0].context),
        "step_id": np.full(len(spans), step_id),
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    columns["ids"] = build_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize).cast(
        pa.binary()
    )
    return pa.RecordBatch.from_pydict(columns)
