"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every
residue. For any two positions, some shift smaller than the period therefore moves both into the
cover. An anchor is the sequence of `window - period + 1` words starting at a cover position, so two
identical windows always share an anchor even though only a small fraction of positions is hashed.
Each repeated anchor is then extended to its enclosing windows, which are compared by a 96-bit hash.

Both stages look for *unique* hashes. This is a plain aggregation with a map-side combine, so even a
passage shared by a third of the corpus creates no hot key, and no pairs are generated. Identical
texts are extended only once and weighted by their count. The texts themselves are shuffled once.
"""

import re
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.batches import slice_batches, counts_to_offsets, sum_segments
from pricelake.llm.rows import ROW_KEY_COLUMNS, row_key, materialize, build_row_struct
from pricelake.llm.words import WORD_PATTERN, Words

MAX_PERIOD = 31

_REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, length: long>>, text binary"
_BLOCK_SIZE = 64


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one text, and windows are compared on the
    original input. Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` (in words) and the
    remaining `text` for each row. Words are removed with their trailing whitespace; everything else
    is preserved. `period` only affects performance: a longer period hashes fewer anchors, but they
    are shorter and repeat more often.

    Null text stays null and has zero words. Text length is unlimited. Repeated rows count as
    duplicates regardless of their ids, and each produces an output row. Other columns are ignored,
    and empty input produces empty output.
    """
    id_struct = struct(col("doc_id").cast("long").alias("doc_id")).alias("row")
    cleaned_df = _remove_repeated_spans(
        docs, docs.select(id_struct, "text", *row_key("text")), window, period
    )
    return cleaned_df.select("row.doc_id", "n_words", "n_removed", "spans", "text")


def deduplicate_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Apply `remove_repeated_passages`, keeping all columns and dropping documents it empties."""
    row_struct = build_row_struct().withField("text", lit("")).alias("row")
    cleaned_df = _remove_repeated_spans(
        docs, docs.select(row_struct, "text", *row_key("text")), window, period
    )
    retained_df = cleaned_df.where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return retained_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences produce every residue modulo `period`."""
    if not 1 <= period <= MAX_PERIOD:
        raise ValueError(f"the period must be from 1 to {MAX_PERIOD}")
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


class Anchors:
    """Locates anchors in a text and extends repeated ones to candidate duplicate windows."""

    def __init__(self, window: int, period: int) -> None:
        if window < period:
            raise ValueError("the window must be at least as long as the period")
        self.window = window
        self.period = period
        self.length = window - period + 1
        self._in_cover = np.isin(np.arange(period), find_difference_cover(period))

    def starts(self, words: Words) -> np.ndarray:
        """Return a per-word mask of anchor start positions."""
        doc_idx, positions = words.positions()
        doc_lengths = words.counts[doc_idx]
        in_cover = self._in_cover[positions % self.period]
        return (
            in_cover
            & (positions + self.length <= doc_lengths)
            & (doc_lengths >= self.window)
        )

    def extend(self, words: Words, unique_mask: np.ndarray) -> np.ndarray:
        """Return a per-word mask of the starts of windows with an anchor not in `unique_mask`."""
        cumulative_repeats = counts_to_offsets(self.starts(words) & ~unique_mask)
        range_ends = np.minimum(
            np.arange(len(unique_mask)) + self.period, len(unique_mask)
        )
        return (
            cumulative_repeats[range_ends] > cumulative_repeats[:-1]
        ) & words.window_starts(self.window)


def _remove_repeated_spans(
    docs: DataFrame, keyed_df: DataFrame, window: int, period: int
) -> DataFrame:
    """Remove repeated spans. `keyed_df` has a pass-through `row` struct, `text` and the row key."""
    anchors = Anchors(window, period)
    texts_df = docs.select("text", *row_key("text"))

    def hash_anchors(words: Words, _: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        starts = np.flatnonzero(anchors.starts(words))
        digests = b"".join(
            map(xxhash.xxh3_64_digest, words.spans(starts, anchors.length))
        )
        return starts, {"hash": np.frombuffer(digests, np.int64)}

    def hash_windows(words: Words, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        starts = np.flatnonzero(
            anchors.extend(words, _bitmaps_to_word_mask(words, batch["lone_anchors"]))
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, words.spans(starts, window)))
        halves = np.frombuffer(digests, np.int64)
        return starts, {
            "hash": halves[0::2],
            "more_hash": halves[1::2].astype(np.int32),
        }

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            candidates = anchors.extend(
                words, _bitmaps_to_word_mask(words, batch["lone_anchors"])
            )
            removed_mask = words.covered(
                candidates & ~_bitmaps_to_word_mask(words, batch["lone_windows"]),
                window,
            )
            spans = _find_removed_spans(words, removed_mask)
            cleaned_texts = map(
                _remove_word_spans, batch["text"].cast(pa.binary()).to_pylist(), spans
            )
            columns = [
                words.counts,
                sum_segments(removed_mask, words.bounds),
                spans,
                list(cleaned_texts),
            ]
            result = batch.select(["row"])
            for field, values in zip(arrow_schema, columns):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    weighted_df = texts_df.withColumn("copies", lit(1).cast("long"))
    unique_anchors_df = _find_unique_positions(
        weighted_df, hash_anchors, "hash long", "lone_anchors"
    )
    bitmaps_df = materialize(
        _deduplicate_texts(texts_df).join(unique_anchors_df, ROW_KEY_COLUMNS, "left")
    )
    # Both joins read the same columns of `keyed_df` so that they reuse one shuffle of the texts.
    distinct_df = keyed_df.join(bitmaps_df, ROW_KEY_COLUMNS)
    unique_windows_df = _find_unique_positions(
        distinct_df, hash_windows, "hash long, more_hash int", "lone_windows"
    )
    annotated_df = (
        keyed_df.join(bitmaps_df, ROW_KEY_COLUMNS, "left")
        .join(unique_windows_df, ROW_KEY_COLUMNS, "left")
        .drop(*ROW_KEY_COLUMNS, "copies")
    )
    result_schema = StructType.fromDDL(_REMOVAL_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)
    result_df = annotated_df.mapInArrow(
        remove_spans, StructType([keyed_df.schema["row"], *result_schema])
    )
    return result_df.withColumn("text", col("text").cast("string"))


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Return the minimum row key and the number of `copies` for each distinct text."""
    groups = texts_df.groupBy(unhex(sha2("text", 256)))
    counts_df = groups.agg(
        F.min(struct(*ROW_KEY_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    return counts_df.select("first.*", "copies")


def _find_unique_positions(
    texts_df: DataFrame,
    hash_fn: Callable[[Words, pa.RecordBatch], tuple[np.ndarray, dict]],
    hash_schema: str,
    output_col: str,
) -> DataFrame:
    """Return, per row key, a bitmap in `output_col` of the positions with a globally unique hash.

    Each row of `texts_df` is weighted by its `copies` column.
    """

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            starts, hashes = hash_fn(words, batch)
            doc_idx, positions = (values[starts] for values in words.positions())
            locations = {
                key: batch[key].take(doc_idx) for key in ["copies", *ROW_KEY_COLUMNS]
            } | {"place": positions}
            yield pa.RecordBatch.from_pydict(hashes | locations)

    location_cols = [*ROW_KEY_COLUMNS, "place"]
    schema = f"{hash_schema}, copies long, key_id long, key_hash long, place long"
    groups = texts_df.mapInArrow(emit_hashes, schema).groupBy(
        StructType.fromDDL(hash_schema).names
    )
    counts_df = groups.agg(
        F.sum("copies").alias("copies"), *(F.min(c).alias(c) for c in location_cols)
    )
    unique_df = (
        counts_df.where(col("copies") == 1)
        .select(location_cols)
        .repartition(*ROW_KEY_COLUMNS)
    )
    bits = bit_or(expr(f"shiftleft(1L, int(place % {_BLOCK_SIZE}))")).alias("bits")
    blocks_df = unique_df.groupBy(
        *ROW_KEY_COLUMNS, expr(f"place div {_BLOCK_SIZE}").alias("block")
    ).agg(bits)
    return blocks_df.groupBy(ROW_KEY_COLUMNS).agg(
        collect_list(struct("block", "bits")).alias(output_col)
    )


def _bitmaps_to_word_mask(words: Words, bitmaps: pa.ListArray) -> np.ndarray:
    """Expand per-text bitmaps into a boolean mask with one entry per word."""
    blocks = bitmaps.flatten()
    doc_idx = pc.list_parent_indices(bitmaps).to_numpy()
    packed = blocks.field("bits").to_numpy().astype("<i8").view(np.uint8)
    block_idx, bit_idx = np.nonzero(
        np.unpackbits(packed, bitorder="little").reshape(-1, _BLOCK_SIZE)
    )
    block_starts = (
        words.bounds[doc_idx] + blocks.field("block").to_numpy() * _BLOCK_SIZE
    )
    mask = np.zeros(words.bounds[-1], bool)
    mask[block_starts[block_idx] + bit_idx] = True
    return mask


def _find_removed_spans(
    words: Words, removed_mask: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Return the (start, length) of each run of removed words, per text."""
    runs = [[] for _ in words.counts]
    for doc_idx in np.flatnonzero(sum_segments(removed_mask, words.bounds)):
        doc_mask = removed_mask[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        runs[doc_idx] = [
            (start, end - start)
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]
    return runs


def _remove_word_spans(text: bytes | None, runs: list[tuple[int, int]]) -> bytes | None:
    if not runs:
        return text
    word_offsets = [
        match.start() for match in re.finditer(WORD_PATTERN.encode(), text)
    ] + [len(text)]
    boundaries = [
        0,
        *(word_offsets[i] for start, length in runs for i in (start, start + length)),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
